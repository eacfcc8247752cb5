"""Line removal against all pairs of lines, and URL verdicts against plain string handling."""

from __future__ import annotations

import random

import pytest

from keyline.llm import line_dedup, url_filter

from . import made_up


def tokens(line: str) -> frozenset:
    words = line.split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_removed(rows: list[tuple]) -> dict[int, list[int]]:
    seen, out = [], {}
    for doc, text in sorted(rows):
        out[doc] = []
        for place, line in enumerate((text or "").split("\n")):
            own = tokens(line)
            if own and any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in seen):
                out[doc].append(place)
            seen.append(own)
    return out


def line_rows(seed: int, n: int) -> list[tuple]:
    """Made-up documents of lines: fresh ones, copies, and copies with a word changed or added."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    pool = [" ".join(r.choice(vocabulary) for _ in range(r.choice([1, 3, 6, 12, 30, 60]))) for _ in range(25)]
    rows = []
    for i in range(n):
        lines = []
        for _ in range(r.randint(0, 6)):
            words = r.choice(pool).split()
            change = r.random()
            if change < 0.3:
                words[r.randrange(len(words))] = r.choice(vocabulary)
            elif change < 0.5:
                words += r.choices(vocabulary, k=r.randint(1, 8))
            elif change < 0.7:
                words = r.choices(vocabulary, k=len(words))
            lines.append(r.choice([" ", "  ", "\t"]).join(words))
        rows.append((i, "\n".join(lines)))
    return rows


@pytest.mark.parametrize(("seed", "broadcast_bytes"), [(1, 1 << 25), (2, 0)])
def test_lines_equal_all_pairs(spark, monkeypatch, seed, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    rows = line_rows(seed, 60) + [(100, None), (101, ""), (102, "\n\n \n")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, at int, doc string").repartition(4)
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    expected = plain_removed([(i, t) for i, t in rows])
    assert {i: r.removed_lines for i, r in found.items()} == expected
    for i, text in rows:
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in expected[i])
        assert found[i].text == kept
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_odd_documents(spark):
    rows = made_up.documents(seed=9)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, made_up.SCHEMA))
    assert {r.doc_id: r.removed_lines for r in found.collect()} == plain_removed([(r[0], r[1]) for r in rows])


def plain_rule(url: str | None) -> tuple:
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, path = rest[:end].lower(), rest[end:]
    path = path[: min([i for i in map(path.find, "?#") if i >= 0], default=len(path))]
    best = max(
        (r for r in url_filter.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)),
        key=lambda r: len(r.host + r.path), default=None,
    )
    return host, path, best and best.host + best.path, best and best.verdict


def test_url_verdicts(spark):
    odd = [None, "", "no scheme", "http://", "http://ORG", "http://a.ORG/", "x://example.org/es/1?a=/b#c", "http://notexample.org/es/x",
           "http://example.org?x=://b.org/", "http://example.org/en/12", "http://a.com/fr/", "https://b.com/de/2#t", "https://c.net/1", "s://com/\nfr/"]
    urls = odd + [f"https://h{i}.example.{('org', 'com', 'net')[i % 3]}/{('de', 'fr', 'en', 'es')[i % 4]}/{i * 37 % 3000}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = {r.id: r for r in url_filter.judge(pages).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_rule(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_trees_learn_from_ruled_urls(spark):
    """Shop pages with long numbers are blocked by rule on known hosts and by the trees elsewhere."""
    rules = (url_filter.Rule("allow", "known.org"), url_filter.Rule("block", "known.org", "/shop/"))
    urls = [f"https://{h}/{'shop/' + str(10**9 + i * 7919) if i % 2 else 'text/ab'}" for i in range(150) for h in ("known.org", "fresh.net")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for r in url_filter.judge(pages, rules).collect():
        assert r.verdict == ("block" if r.path.startswith("/shop/") else "allow")
