"""Score texts by how well the rest of the corpus predicts their words (stupid backoff).

Every n-gram of up to ``order`` words is counted over all documents. A word after its
context scores ``count(n-gram) / count(context)``; if the n-gram occurs in no other
document, the context loses its first word and the score is multiplied by ``BACKOFF``.
A document's own occurrences don't count as evidence for a word; its contexts are counted
over all documents, its own too. Its score is the mean
natural logarithm over its words: higher is more like the rest of the corpus.

Documents are dealt into blocks. Each block sends its distinct n-grams with their counts
to tables partitioned by hash, so a phrase that stands in every document costs one
entry per block. The totals come back to the block and are joined to the n-grams of
each document.

Defined results: null and empty texts have no words and a null score; repeated rows count
as further documents; rows with a null id are scored too; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.packing import cuts, pack, pack_keys, unpack, unpack_all
from keyline.llm.text_arrays import chunks, mix, sorted_distinct, span_hashes, words

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
#: A word found in no other document counts as so many occurrences.
UNSEEN = 0.5
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
#: The table entry that counts all words.
_ALL = np.uint64(0)


def ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Text of each word, and for n = 1 to ``order`` the hash of the n-gram that ends there, with 0 where there is none."""
    texts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for chunk in chunks(column):
        found = words(chunk)
        texts.append(np.repeat(np.arange(len(chunk.offsets) - 1) + chunk.first_row, np.diff(found.first)))
        hashes.append(span_hashes(found.lowered, found.starts, found.ends) | np.uint64(1))
    text, h = np.concatenate(texts), np.concatenate(hashes)
    grams = [h]
    for n in range(1, order):
        longer = np.zeros_like(h)
        inside = text[n:] == text[:-n]
        longer[n:][inside] = (mix(grams[-1][:-1][n - 1 :] * _NEXT + h[n:]) | np.uint64(1))[inside]
        grams.append(longer)
    return text, grams


def _block_keys(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, with counts; the first entry counts all words."""
    every = np.sort(np.concatenate([g[g != 0] for g in grams]))
    at = cuts(every)
    return np.append(_ALL, every[at[:-1]]), np.append(len(grams[0]), np.diff(at))


def lm_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``id, n_words, score`` for every row."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        """The block's n-grams and counts, one packed row for each part of the tables."""
        keys, n = _block_keys(ngrams(rows["text"].combine_chunks(), order)[1])
        sent = [(part, pack([steps, n[a:b]])) for part, a, b, steps in pack_keys(keys, blocks)]
        return pa.table({
            "part": pa.array([p for p, _ in sent], pa.int64()), "block": pa.array([key[0].as_py()] * len(sent), pa.int64()),
            "counts": pa.array([c for _, c in sent], pa.binary()),
        })

    def add_up(rows: pa.Table) -> pa.Table:
        """For every block, the totals of its n-grams, in the order in which it sent them."""
        sent = [unpack(row, [np.uint64, np.int64]) for row in rows["counts"].to_pylist()]
        keys = [np.cumsum(steps, dtype=np.uint64) for steps, _ in sent]
        every = sorted_distinct(np.concatenate(keys))
        places = [np.searchsorted(every, k) for k in keys]
        totals = np.bincount(np.concatenate(places), np.concatenate([n for _, n in sent]), len(every)).astype(np.int64)
        return pa.table({"part": rows["part"], "block": rows["block"], "totals": pa.array([pack([totals[p]]) for p in places], pa.binary())})

    def rate(rows: pa.Table, totals: pa.Table) -> pa.Table:
        text, grams = ngrams(rows["text"].combine_chunks(), order)
        keys = _block_keys(grams)[0]
        counts = unpack_all(totals.sort_by("part")["totals"].to_pylist(), [np.int64])[0]
        score, open_ = np.zeros(len(text)), np.ones(len(text), bool)
        for n in range(order, 0, -1):
            own = grams[n - 1]
            at = np.searchsorted(keys, own)
            pair = text * len(keys) + at
            distinct = np.sort(pair)
            edges = cuts(distinct)
            mine = np.diff(edges)[np.searchsorted(distinct[edges[:-1]], pair)] if len(pair) else pair
            others = (counts[at] - mine).astype(float)
            if n > 1:
                context = np.append(np.zeros(1, np.uint64), grams[n - 2][:-1])
                seen = open_ & (own != 0) & (others > 0)
                score[seen] += np.log(others[seen] / counts[np.searchsorted(keys, context[seen])])
                score[open_ & ~seen & (own != 0)] += np.log(BACKOFF)
                open_ &= ~seen
            else:
                score[open_] += np.log(np.maximum(others[open_], UNSEEN) / counts[0])
        n_words = np.bincount(text, minlength=len(rows))
        mean = np.bincount(text, score, len(rows)) / np.maximum(n_words, 1)
        return pa.table({"id": rows["id"], "n_words": n_words, "score": pa.array(mean, mask=n_words == 0)})

    counted = texts.groupBy("block").applyInArrow(count, "part long, block long, counts binary")
    totals = counted.groupBy("part").applyInArrow(add_up, "part long, block long, totals binary")
    kind = texts.schema["id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(rate, f"id {kind}, n_words long, score double")
