"""The quality model against a plain loop and on texts it never saw; the audits against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from keyline.llm import filter_audit, quality, source_divergence

from . import made_up


def test_scores_equal_a_plain_loop():
    r = np.random.default_rng(1)
    model = quality.Model(*(r.normal(0, 0.3, x.shape).astype(np.float32) for x in quality._blank()))
    texts = [None, "", "a", "short one", "é" * 60 + " X!", "Some words, again. " * 40, "x" * 120, "y" * 121, "z" * 128 + "!", "q " * 70000]

    def expected(text: str | None) -> float:
        data = (text or "").encode()
        best = None
        for start in range(0, max(1, len(data) - quality.WIDTH + 1), quality.STEP):
            codes = quality.CODES[list(data[start : start + quality.CHUNK].ljust(quality.CHUNK, b"\0"))]
            answers = [codes[i : i + quality.WIDTH].reshape(-1) @ model.filters for i in range(quality.STEP)]
            units = np.tanh(np.maximum(np.max(answers, axis=0) + model.filter_bias, 0) @ model.units + model.unit_bias)
            best = units if best is None else np.maximum(best, units)
        return float(1 / (1 + np.exp(-(best @ model.out + model.bias[0]))))

    found = quality.rate(model, pa.array(texts))
    assert np.allclose(found, [expected(t) for t in texts], atol=1e-4)


def test_held_out_quality_and_odd_rows(spark):
    # Invented prose is good; the same words with symbols, or one word over and over, are bad.
    r = random.Random(2)
    vocabulary = ["".join(r.choice("abcdeghilmnorstu") for _ in range(r.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(500):
        words = [r.choice(vocabulary) for _ in range(r.randint(30, 300))]
        bad = i % 5 == 0
        if bad:
            words = [w + "%%%" for w in words] if i % 2 else [w for w in words[::12] for _ in range(12)]
        rows.append((i, " ".join(words), "en", "s", 0, "", ""))
        labels.append((i, int(not bad)))
    odd = [(1000 + i, t, None, None, 0, "", "") for i, t in enumerate([None, "", "word%%% " * 50000])]
    docs = spark.createDataFrame(rows + odd, made_up.SCHEMA).repartition(4)
    known = spark.createDataFrame([x for x in labels if x[0] < 350] + [(None, 1), (5000, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(docs, known)
    scored = quality.score(docs, model)
    assert scored.columns == ["row", "quality"]
    found = {x.row.doc_id: x.quality for x in scored.collect()}
    assert len(found) == 503 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= quality.THRESHOLD) == bool(good) for i, good in labels if i >= 350) >= 142
    assert found[1000] == found[1001] and found[1002] < quality.THRESHOLD
    again = quality.fit(docs.repartition(2), known)
    assert all((a == b).all() for a, b in zip(again, model))


def test_quality_without_labels(spark):
    docs = spark.createDataFrame(made_up.documents(), made_up.SCHEMA)
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {x.quality for x in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0


def test_filter_audit_equals_brute_force(spark):
    rows = made_up.documents(seed=4, n=80)
    rows += [(None, rows[0][1], "en", None, 0, "x", None), (5, "A lone text | with ID 5", None, None, 0, "x", None), (5, "LOUD " * 120, "", None, 0, "x", None)]
    rows += [(900 + i, "LOUD " * 120, "de", None, 0, "x", None) for i in range(6)]
    labels = [(i, i % 3 and 1, i % 4 == 0 and 1 or 0) for i in range(0, 906, 2)] + [(4, 1, None), (None, 1, 1), (6, None, 1)]
    known: dict = {}
    for i, good, toxic in labels:
        known[i] = [max(a, int(b == 1)) for a, b in zip(known.get(i, [0, 0]), (good, toxic))]
    first: dict = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    tested = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text), "E": i is not None and first[text] < i}.items() if failed}
        tested.append((lang or "", fails, *(known.get(i, [0, 0]) if i is not None else [0, 0])))
    expected = {}
    removed_in_all: Counter = Counter()
    for part in {t[0] for t in tested}:
        for order in permutations("ABCDE"):
            left = [t for t in tested if t[0] == part]
            for step, name in enumerate(order, 1):
                gone = [t for t in left if name in t[1]]
                every = [t for t in tested if t[0] == part and name in t[1]]
                left = [t for t in left if name not in t[1]]
                removed_in_all[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(every) - len(gone), sum(t[1] == {name} for t in every), sum(t[2] for t in gone), sum(t[3] for t in gone))
    expected = {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    docs = spark.createDataFrame(rows, made_up.SCHEMA)
    found = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(x[:3]): tuple(x[3:]) for x in found.collect()} == expected
    assert filter_audit.audit(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 9)  # so that the vocabulary falls into many blocks
    rows = [(i, (t or "") + " Zu2zu ÉZU", "en" if i % 3 else None, s, n, a, b) for i, t, _, s, n, a, b in made_up.documents(seed=6, n=70)]
    rows += [(500, None, "en", "silent", 0, "x", None), (501, "few words", "fr", "lone", 0, "x", None), (502, "", "fr", None, 0, "x", None)]
    uses, seen, groups = Counter(), Counter(), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        uses.update((lang, source, t) for t in terms)
        seen.update((lang, t) for t in set(terms))
    expected = set()

    def ranked(lang, source, part, values, most=None):
        best = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:most]
        expected.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(best, 1))

    for lang in {x for x, _ in groups}:
        kept = [t for (x, t), n in seen.items() if x == lang and n >= 5]
        sources = [s for x, s in groups if x == lang]

        def shares(counts):
            total = sum(counts) + 5 * len(kept)
            return [1 + 10**9 * (n + 5) // total for n in counts]

        p = {s: shares([uses[lang, s, t] for t in kept]) for s in sources}
        q = shares([sum(uses[lang, s, t] for s in sources) for t in kept])
        for s in sources:
            ranked(lang, s, "pair", [(o, sum(abs(a - b) for a, b in zip(p[s], p[o]))) for o in sources if o != s])
            ranked(lang, s, "term", [(t, a - b) for t, a, b in zip(kept, p[s], q) if uses[lang, s, t] and a > b], 7)
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(3)
    found = source_divergence.divergence(docs, least_documents=5, top_terms=7)
    assert {tuple(x) for x in found.collect()} == expected
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_source_terms_travel_in_one_row_for_each_chunk_and_part(spark, monkeypatch):
    docs = spark.range(90).selectExpr(
        "if(id % 3 = 0, 'en', 'fr') AS lang", "concat('s', id % 4) AS source",
        "concat_ws(' ', transform(sequence(0, 400 + id), x -> translate(string(x * (1 + id % 2)), '0123456789', 'abcdefghiÉ'))) AS text",
    ).coalesce(1)
    # Some 1,300 terms in 8 groups, dealt over 5 parts.
    assert sorted(r.part for r in source_divergence.term_counts(docs, 5).select("part").collect()) == [0, 1, 2, 3, 4]
    whole = set(source_divergence.divergence(docs).collect())
    monkeypatch.setattr(source_divergence, "PART_BYTES", 5000)  # so that the terms fall into many parts
    assert set(source_divergence.divergence(docs).collect()) == whole
    assert {r.part for r in whole} == {"pair", "term"}
