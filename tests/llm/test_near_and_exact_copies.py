"""SimHash groups and exact copies against row-by-row forms of their definitions."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from keyline.llm import exact_dedup, simhash

from . import made_up


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(marks: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable over pairs within the radius."""
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= radius and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_groups_equal_all_pairs(spark):
    rows = made_up.documents()
    found = {r.id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, made_up.SCHEMA).repartition(5)).collect()}
    marks = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == marks
    assert {i: r.component for i, r in found.items()} == plain_components(marks, simhash.RADIUS)


def test_every_close_pair_agrees_under_a_mask():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        apart = sum(1 << b for b in bits)
        assert any(mask & apart == 0 for mask in masks)


def test_large_bucket_is_split_and_loses_no_link(monkeypatch):
    r = random.Random(5)
    marks = {0}
    while len(marks) < 300:
        mark = r.choice(sorted(marks))
        for _ in range(r.randint(1, 5)):
            mark ^= 1 << r.randrange(64)
        marks.add(mark)
    marks = sorted(marks)
    expected = plain_components(dict(enumerate(marks)), 3)
    monkeypatch.setattr(simhash, "SEARCH_ROWS", 20)
    label = list(range(len(marks)))
    pairs = [(int(x), int(y)) for a, b in simhash.spanning_links(np.array(marks, np.uint64), 3) for x, y in zip(a, b)]
    for _ in marks:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert label == [expected[i] for i in range(len(marks))]


def test_near_copies_leave_one_row_and_its_columns(spark):
    docs = spark.createDataFrame(made_up.documents(), made_up.SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    marks = {r[0]: plain_fingerprint(r[1]) for r in made_up.documents()}
    assert {r.doc_id for r in kept.collect()} == set(plain_components(marks, 3).values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_that_repeat_an_id_leave_one_row(spark):
    text = "some made-up words that stand in each of these rows"
    rows = [(4, text), (4, text), (4, text.upper()), (4, "another text under the same id, unlike the others"), (9, text), (None, text), (None, text)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == sorted([("4", text), ("4", rows[3][1]), ("None", text), ("None", text)])


def test_exact_copies(spark):
    rows = made_up.documents()
    groups: dict[str, list[int]] = {}
    for row in rows:
        low = "".join(c.lower() if c.isascii() else c for c in row[1] or "")
        groups.setdefault(hashlib.sha256(low.encode()).hexdigest(), []).append(row[0])
    expected = {i: (max(g), len(g), i == max(g), sha) for sha, g in groups.items() for i in g}
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(4)
    found = {r.id: (r.keep_id, r.group_size, r.kept, r.sha256) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == expected
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_exact_copies_without_an_id(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (3, "b"), (5, "B"), (None, "c"), (6, "d")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(None, None, 2, True)] * 2 + [(None, 5, 3, False), (3, 5, 3, False), (5, 5, 3, True), (None, None, 1, True), (6, 6, 1, True)]
    assert sorted(((r.id, r.keep_id, r.group_size, r.kept) for r in found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("block_rows", [1 << 20, 1])
def test_filters_merge_without_loss(spark, monkeypatch, block_rows):
    monkeypatch.setattr(exact_dedup, "BLOCK_ROWS", block_rows)
    assert exact_dedup.block_bits(550) == (8 if block_rows > 1 else 10)
    r = random.Random(3)
    marks = [r.getrandbits(64) - 2**63 for _ in range(500)]
    rows = [(m,) for m in marks + marks[:40] + marks[:10]]
    found = exact_dedup.repeated_marks(spark.createDataFrame(rows, "mark long").repartition(7))
    assert sorted(x.mark for x in found.collect()) == sorted(marks[:40])
