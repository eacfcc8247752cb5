"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

Each text becomes 64 bits: a bit is set if more than half of the hashes of its
word shingles have it set. Two fingerprints link if they differ in at most
``radius`` bits. ``2 ** (radius + 1) - 1`` masks each keep about half of the
bits, and are built so that for any ``radius`` positions some mask avoids them
all: every pair within the radius agrees under at least one mask, so none is missed.

Defined results: a null text, or one without words, has fingerprint zero and links
like any other; repeated rows share a fingerprint; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyline.llm.components import connected_components
from keyline.session import materialize, numbered

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

#: Buckets above this size are split by further masks before they are searched.
SEARCH_ROWS = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words between ASCII white space."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    width = min(shingle_words, len(found))
    stops = ends[width - 1 :].tolist()
    begins = [0, *(ends[: len(found) - width] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            marks = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, fingerprint long")


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Masks of which at least one avoids any given ``radius`` bit positions.

    Each bit gets a non-zero vector of ``radius + 1`` bits, and mask ``v`` holds
    the bits whose vector has an odd overlap with ``v``. The vectors of ``radius``
    positions never span the whole space, so some ``v`` overlaps all of them
    evenly. ``turn`` deals the vectors differently.
    """
    size = 1 << (radius + 1)
    vectors = 1 + np.random.Generator(np.random.PCG64(turn)).permutation(64) % (size - 1)
    return [sum(1 << i for i, f in enumerate(vectors.tolist()) if (f & v).bit_count() & 1) for v in range(1, size)]


def spanning_links(marks: np.ndarray, radius: int, turn: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect distinct ``marks`` exactly as all pairs within ``radius`` would.

    A breadth-first search takes each mark once and emits one link for each new
    mark it reaches. Large inputs are first split by another set of masks.
    """
    out = []
    if len(marks) > SEARCH_ROWS and turn < 8:
        for mask in covering_masks(radius, turn):
            key = marks & np.uint64(mask)
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order])) + 1
            for part in np.split(order, cuts):
                if len(part) > 1:
                    out += [(part[a], part[b]) for a, b in spanning_links(marks[part], radius, turn + 1)]
        return out
    left = np.arange(len(marks))
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count(marks[left] ^ marks[at]) <= radius
        if near.any():
            new = left[near]
            out.append((np.full(len(new), at), new))
            queue += new.tolist()
            left = left[~near]
    return out


def _links(table: np.ndarray, key: np.ndarray, marks: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Pairs of ids within the radius, from rows sorted by table and key."""
    new = np.append(True, (table[1:] != table[:-1]) | (key[1:] != key[:-1]))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(new)))
    bucket = np.repeat(np.arange(len(starts)), sizes)
    few = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):
        a = np.flatnonzero(few[:-step] & (bucket[step:] == bucket[:-step])) if len(few) > step else np.zeros(0, np.int64)
        a = a[np.bitwise_count(marks[a] ^ marks[a + step]) <= radius]
        yield np.stack([ids[a], ids[a + step]])
    for start, size in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
        for a, b in spanning_links(marks[start : start + size], radius):
            yield np.stack([ids[start + a], ids[start + b]])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """``id, fingerprint, component``: the smallest id reachable over links, for every row.

    Only distinct fingerprints are compared, so exact copies cost nothing, and a
    bucket of many close fingerprints yields one link per fingerprint, not all pairs.
    Ids must be integers; rows with a null id get the component of their fingerprint.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")), "fingerprint-nodes")
    tables = F.array(*[
        F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    ])
    bucketed = (
        nodes.where(F.col("node").isNotNull()).select("node", "fingerprint", F.explode(tables).alias("k"))
        .select("k.t", "k.key", "fingerprint", "node").repartition("t", "key").sortWithinPartitions("t", "key")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            waiting.append(columns)
            if cut:
                held = [np.concatenate(c) for c in zip(*waiting)]
                done = len(held[0]) - (len(columns[0]) - cut)
                yield from linked([c[:done] for c in held])
                waiting = [[c[done:] for c in held]]
        if waiting:
            yield from linked([np.concatenate(c) for c in zip(*waiting)])

    def linked(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        table, key, marks, ids = columns
        pairs = np.concatenate([*_links(table, key, marks.view(np.uint64), ids, radius)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    components = connected_components(bucketed.mapInArrow(run, "a long, b long"))
    named = nodes.join(components, nodes["node"] == components["node"], "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("component", nodes["node"]).alias("component")
    )
    return marked.join(named, F.col("fingerprint") == F.col("f")).select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, which has its smallest id; rows without an id stay.

    Ids may repeat: of rows that repeat an id and are near copies, one stays.
    """
    columns, docs = docs.columns, numbered(docs, "numbered-documents")
    found = near_duplicates(docs, "__row", text_col).select(F.col("id").alias("__row"), "component")
    named = docs.select("__row", F.col(id_col).alias("id")).where("id is not null").join(found, "__row")
    first = named.groupBy("component").agg(F.min(F.struct("id", "__row")).alias("first")).select("first.__row")
    kept = first.unionByName(docs.where(F.col(id_col).isNull()).select("__row"))
    return docs.join(kept.hint("shuffle_hash"), "__row", "left_semi").select(columns)
