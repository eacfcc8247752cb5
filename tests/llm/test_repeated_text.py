"""Removal of repeated passages against a window-by-window form."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from keyline.llm import substring_dedup
from keyline.llm.packing import unpack

from . import made_up


def plain_removal(rows: list[tuple[int, str | None]], width: int = 50) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        windows = [data[p : p + width] for p in range(len(data) - width + 1)]
        for p, window in enumerate(windows):
            if window in seen:
                covered[p : p + width] = b"\1" * width
        seen.update(windows)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        spans = sum(1 for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1]))
        out[doc_id] = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(6)
    found = {r.id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_dedup.remove_repeats(docs).collect()}
    expected = plain_removal([(r[0], r[1]) for r in rows])
    assert found == expected
    assert any(n[1] for n in expected.values())


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_repeats_across_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", block_bytes // 10)
    check(spark, made_up.documents(seed=2, n=120))


def test_anchor_with_many_different_passages_is_dealt_over_tasks(spark, monkeypatch):
    """A shared notice is followed by other text in each document, so the passages across its end all differ."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "CROWDED", 20)
    notice = "All rights reserved; this made-up notice opens every text of the test, and then they part: "
    rows = [(i, notice + hashlib.sha256(b"%d" % (i // 2)).hexdigest() * 2, "en", "a", 0, "", "") for i in range(300)]
    shares = []
    grouped = type(spark.range(1)).groupBy

    def group(self, *keys):
        if keys == ("part",) and "packed" in self.columns:
            sent = Counter()
            for row in self.where("not settled").collect():
                sent[row.part] += len(unpack(row.packed, substring_dedup._PACKED)[0])
            shares.append(max(sent.values()) / sent.total())
        return grouped(self, *keys)

    monkeypatch.setattr(type(spark.range(1)), "groupBy", group)
    check(spark, rows)
    assert shares[0] < 0.1


def test_texts_longer_than_a_piece(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    texts = ["word %d " % i * 9 for i in range(40)]
    long = "".join(texts)
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 300)
    found = {}
    for data, offsets, ids, base in substring_dedup._pieces(pa.array(["short", long]), np.array([1, 2])):
        for first, last, _ in zip(*substring_dedup.anchored_runs(data, offsets)):
            text = int(np.searchsorted(offsets, first, side="right")) - 1
            for window in range(first, last + 1):
                at = window - int(offsets[text]) + base
                assert at not in found
                found[at] = data[window : window + 50].tobytes()
    assert found == {p: long.encode()[p : p + 50] for p in range(len(long) - 49)}


def test_texts_without_an_id_stay_whole_and_out_of_the_blocks(spark, monkeypatch):
    text = "The same made-up sentence stands in every one of these texts, with or without an id."
    rows = [(i if i < 3 else None, text if i % 9 else None, "en", "a", 0, "", "") for i in range(1, 40)]
    docs, grouped, ids = spark.createDataFrame(rows, made_up.SCHEMA), type(spark.range(1)).groupBy, []

    def group(self, *keys):
        if "text" in self.columns:
            ids.extend(r.id for r in self.select("id").collect())
        return grouped(self, *keys)

    monkeypatch.setattr(type(docs), "groupBy", group)
    found = Counter((r.id, bytes(r.kept).decode(), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_dedup.remove_repeats(docs).collect())
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    n = len(text)
    assert found == {(1, text, n, 0, 0, sha(text)): 1, (2, "", n, n, 1, sha("")): 1, (None, text, n, 0, 0, sha(text)): 33, (None, "", 0, 0, 0, sha("")): 4}
    assert set(ids) == {1, 2}


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], made_up.SCHEMA)).count() == 0
