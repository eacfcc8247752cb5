"""Source mixing and benchmark search against plain forms."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from keyline.llm import decontamination, mixing

from . import made_up

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text: str | None, items: list[tuple]) -> tuple:
    found, hit, names = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(found) - size + 1):
            if size and tuple(found[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names |= set() if item is None else {str(item)}
    return len(found), sorted(hit), sorted(names)


@pytest.mark.parametrize("pass_bytes", [1 << 25, 200])
def test_benchmark_windows(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rows = made_up.documents(seed=4, n=80)
    by_id = {r[0]: r[1] for r in rows}
    items = [
        (1, " ".join(words(by_id[11])[3:20])), (2, " ".join(words(by_id[12])[:10]).upper()), (2, "one"), (10, "ONE, two!"),
        (None, " ".join(words(by_id[20])[1:13])), (5, None), (6, " - "), (7, "not in any text at all, whatever it may say"),
        (1, " ".join(words(by_id[11])[3:20])),
    ]
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in decontamination.find_contamination(docs, benchmark).collect()}
    expected = {i: plain_hits(t, items) for i, t in by_id.items()}
    assert found == expected
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hits, _) in expected.items() if not hits}
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_mix_meets_its_targets(spark):
    rows = made_up.documents(seed=6, n=200) + [(1000 + i, "w " * (i % 5), "en", "big", 0, "", "") for i in range(900)]
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(5)
    mixed = mixing.mix(docs).collect()
    assert Counter(r.id for r in mixed) == Counter(r[0] for r in rows)
    sizes = {r[0]: len(re.findall(mixing.WORD, r[1] or "")) for r in rows}
    own, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert r["size"] == sizes[r.id] and 0 <= r.repeats <= 3
        own[r.source] += r["size"]
        taken[r.source] += r["size"] * r.repeats
        target[r.source] = r.target
    total = sum(sizes.values())
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(own, key=lambda s: (s is None, s or "")))}
    expected, free = {}, set(own)
    while True:
        level = (total - sum(expected.values())) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 3 * own[s]}
        if not over:
            break
        expected |= {s: 3.0 * own[s] for s in over}
        free -= over
    expected |= {s: weights[s] * level for s in free}
    for s in own:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 2
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(2)).collect()), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_knapsack_fills_exactly(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(mixing, "KNAPSACK_WORDS", 500)
    for _ in range(30):
        lengths = rng.choice(np.arange(1, 400), 40, replace=False)
        counts = rng.integers(1, 30, 40)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        take = mixing.fill(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert 0 <= budget - (take * lengths).sum() <= 3


def test_rows_without_an_id_or_with_a_repeated_one_are_taken_by_their_own_count(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"t{i} " * (i % 6 + 1), "en", "ab"[i % 2], 0, str(i), "") for i in range(90)]
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(4)
    own = Counter({r.row: r.repeats for r in mixing.mix(docs.withColumn("row", docs["id"]), keep=["row"]).collect() if r.repeats})
    taken = Counter(r.id for r in mixing.take_mix(docs).collect())
    assert sum(taken[r[5]] * (i % 6 + 1) for i, r in enumerate(rows)) == sum(own[r[5]] * (i % 6 + 1) for i, r in enumerate(rows))
    assert max(taken.values()) <= mixing.MAX_REPEATS
    assert {r[0] for r in rows if taken[r[5]]} >= {None, 7}


def test_taken_rows_repeat(spark):
    docs = spark.createDataFrame(made_up.documents(), made_up.SCHEMA)
    repeats = {r.id: r.repeats for r in mixing.mix(docs).collect() if r.repeats}
    taken = mixing.take_mix(docs)
    assert taken.columns == [*docs.columns, "repeat"]
    assert Counter(r.doc_id for r in taken.collect()) == repeats
