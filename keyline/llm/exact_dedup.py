"""Exact duplicate texts, found with counting quotient filters.

Every text gets a 64-bit fingerprint. Its high bits (the quotient) choose a
filter block and the low bits (the remainder) are kept there in order, with a
count. Tasks build the blocks of their own rows; blocks of one quotient range merge
without loss by sorting remainders and adding counts. Only texts whose
fingerprint counts more than once are compared byte by byte.

Texts are equal when they are identical after lower-casing A-Z. Defined results: a
null text counts as empty; rows that repeat an id are marked alike; a row without an id
counts in its group and stays only if no copy has an id; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.session import materialize

#: A filter block holds about so many fingerprints; there are at least 256 blocks.
BLOCK_ROWS = 1 << 20


def block_bits(rows: int) -> int:
    """How many top bits of a fingerprint choose its filter block, for a table of so many rows."""
    return max(8, (rows // BLOCK_ROWS).bit_length())


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, mark, sha256`` of every lower-cased text; ``mark`` is the 64-bit fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, shas = np.zeros(batch.num_rows, np.uint64), []
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                low = (text.as_py() or b"").lower()
                marks[i] = xxh64_intdigest(low)
                shas.append(hashlib.sha256(low).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64)), pa.array(shas, pa.string())], ["id", "mark", "sha256"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, mark long, sha256 string")


def merge_filter(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort remainders and add the counts of equal ones."""
    if not len(remainders):
        return remainders, counts
    order = np.argsort(remainders, kind="stable")
    remainders = remainders[order]
    starts = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
    return remainders[starts], np.add.reduceat(counts[order], starts)


def repeated_marks(marks: DataFrame) -> DataFrame:
    """``mark`` of every fingerprint that ``marks (mark)`` holds more than once."""
    low_bits = 64 - block_bits(marks.count())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column("mark").to_numpy(zero_copy_only=False).view(np.uint64)
            h, n = merge_filter(h, np.ones(len(h), np.int64))
            blocks = (h >> np.uint64(low_bits)).astype(np.int32)
            cuts = np.append(np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])), len(h)) if len(h) else [0]
            rest = h & np.uint64((1 << low_bits) - 1)
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array([int(blocks[a]) for a, _ in spans], pa.int32()),
                pa.array([rest[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([n[a:b].tobytes() for a, b in spans], pa.binary()),
            ], ["block", "remainders", "counts"])

    def merge(key: tuple, parts: pa.Table) -> pa.Table:
        rest, n = merge_filter(
            np.concatenate([np.frombuffer(x, np.uint64) for x in parts["remainders"].to_pylist()]),
            np.concatenate([np.frombuffer(x, np.int64) for x in parts["counts"].to_pylist()]),
        )
        again = rest[n > 1] | (np.uint64(key[0].as_py()) << np.uint64(low_bits))
        return pa.table({"mark": again.view(np.int64)})

    filters = marks.select("mark").mapInArrow(build, "block int, remainders binary, counts binary")
    return filters.groupBy("block").applyInArrow(merge, "mark long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, sha256`` for every row; the largest id of equal texts stays."""
    every = materialize(digests(docs, id_col, text_col), "text-digests")
    # Both sides hold only ids and hashes here; texts move once, and only to be compared.
    again = every.join(repeated_marks(every), "mark", "left_semi").select(F.col("id").alias(id_col)).distinct()
    low = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    texts = docs.select(id_col, text_col)
    # Rows without an id match no join on it, so all of them are compared.
    groups = (
        texts.join(again.hint("shuffle_hash"), id_col, "left_semi").unionByName(texts.where(F.col(id_col).isNull()))
        .select(F.col(id_col).alias("id"), low.alias("low")).groupBy("low")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").select(F.sha2("low", 256).alias("sha256"), "keep_id", "group_size")
    )
    return every.join(groups, "sha256", "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"), "sha256",
    )
