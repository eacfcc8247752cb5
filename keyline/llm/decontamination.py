"""Find benchmark text inside training documents with Wu-Manber multi-pattern search.

Patterns are all windows of ``WINDOW`` consecutive words of each benchmark item; a
shorter item is one pattern. Over the words of a document, a shift table on pairs of words
tells how far the search can jump without passing an occurrence. Where it can't
jump, the pair picks a bucket of patterns that end in it, and their words are compared.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
lower-cased. Defined results: null and empty texts have no words and match nothing;
repeated items count once; an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.packing import batch
from keyline.llm.text_arrays import Words, chunks, mix, span_hashes, words

WINDOW = 10
#: Benchmark text that is searched for in one pass; larger sets take several passes.
PASS_BYTES = 32 << 20
_TABLE_BITS = 20
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)


class Search:
    """Patterns of one length in words, with their shift table and suffix buckets."""

    def __init__(self, length: int, patterns: dict[bytes, set[str]]):
        self.length = length
        self.block = min(2, length)
        self.shift = np.full(1 << _TABLE_BITS, length - self.block + 1, np.uint8)
        self.buckets: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        for text, items in patterns.items():
            column = pa.array([text.decode()], pa.string())
            found = words(next(chunks(column)))
            blocks = self.blocks(span_hashes(found.lowered, found.starts, found.ends))
            for end, h in enumerate(blocks.tolist(), self.block):
                at = h >> (64 - _TABLE_BITS)
                self.shift[at] = min(int(self.shift[at]), length - end)
            self.buckets[int(blocks[-1])][text] = items

    def blocks(self, hashes: np.ndarray) -> np.ndarray:
        """Hash of the block that begins at each word."""
        return hashes if self.block == 1 else mix(hashes[:-1] * _NEXT + hashes[1:])

    def find(self, found: Words, hashes: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """First and last word (exclusive) of each occurrence in ``texts``, and the items it stands in."""
        if len(hashes) < self.length:
            return
        blocks = self.blocks(hashes)
        shift = self.shift[(blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)].tobytes()
        for i in texts.tolist():
            at, last = int(found.first[i]) + self.length - self.block, int(found.first[i + 1]) - self.block
            while at <= last:
                if shift[at]:
                    at += shift[at]
                    continue
                if bucket := self.buckets.get(int(blocks[at])):
                    a, b = at + self.block - self.length, at + self.block
                    if (items := bucket.get(_joined(found, a, b))) is not None:
                        yield a, b, items
                at += 1


def _joined(found: Words, a: int, b: int) -> bytes:
    return b" ".join(found.lowered[s:e].tobytes() for s, e in zip(found.starts[a:b].tolist(), found.ends[a:b].tolist()))


def searches(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> list[Search]:
    """One search for each pattern length among ``items`` (id, text)."""
    patterns: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        for chunk in chunks(pa.array([text], pa.string())):
            found = words(chunk)
            n = len(found.starts)
            size = min(window, n)
            for a in range(n - size + 1 if n else 0):
                patterns[size][_joined(found, a, a + size)] |= set() if item is None else {str(item)}
    return [Search(size, dict(p)) for size, p in sorted(patterns.items())]


def _passes(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[list[Search]]:
    """The benchmark's searches, for at most about ``PASS_BYTES`` of its text at a time; one empty pass if it has none.

    Take them one by one: the next pass is built only when it is asked for.
    """
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    n = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    for k in range(n):
        yield searches(((r.id, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()), window)


def _scan(column: pa.Array, held: list[Search]) -> Iterator[tuple[int, list[int], set[str]]]:
    """Number of words, words inside an occurrence, and items found, for each text."""
    for chunk in chunks(column):
        found = words(chunk)
        hashes = span_hashes(found.lowered, found.starts, found.ends)
        texts = np.arange(len(chunk.offsets) - 1)
        spans, names = defaultdict(set), defaultdict(set)
        for search in held:
            for a, b, items in search.find(found, hashes, texts):
                i = int(np.searchsorted(found.first, a, side="right")) - 1
                spans[i].update(range(a - int(found.first[i]), b - int(found.first[i])))
                names[i] |= items
        for i, n in enumerate(np.diff(found.first).tolist()):
            yield n, sorted(spans[i]) if i in spans else [], names.get(i, set())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """``id, n_words, hits, items`` for every row: the places of words inside an occurrence, and item ids as text.

    ``id`` must be unique if the benchmark is so large that it takes several passes.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    out = None
    for held in _passes(benchmark, item_col, item_text_col, window):
        shared = docs.sparkSession.sparkContext.broadcast(held)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                found = [*_scan(rows.column("text"), shared.value)]
                yield batch(
                    id=rows.column("id"), n_words=pa.array([n for n, _, _ in found], pa.int64()),
                    hits=pa.array([h for _, h, _ in found], pa.list_(pa.int32())),
                    items=pa.array([sorted(i) for _, _, i in found], pa.list_(pa.string())),
                )

        part = given.mapInArrow(run, f"id {kind}, n_words long, hits array<int>, items array<string>")
        out = part if out is None else out.join(
            part.select(F.col("id").alias("i"), F.col("hits").alias("h"), F.col("items").alias("t")), F.col("id").eqNullSafe(F.col("i"))
        ).select("id", "n_words", F.array_union("hits", "h").alias("hits"), F.array_union("items", "t").alias("items"))
    return out


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """``docs`` without the texts that hold a benchmark window."""
    for held in _passes(benchmark, item_col, item_text_col, window):
        shared = docs.sparkSession.sparkContext.broadcast(held)
        given = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                clean = pa.array([not hits for _, hits, _ in _scan(rows.column("text"), shared.value)], pa.bool_())
                yield batch(row=rows.column("row")).filter(clean)

        docs = given.mapInArrow(run, f"row {given.schema['row'].dataType.simpleString()}").select("row.*")
    return docs
