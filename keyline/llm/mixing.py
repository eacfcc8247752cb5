"""Mix sources to target weights, to the word.

Each source gets a share of the total by weight, up to ``max_repeats`` times its
own size; what it can't take is shared again among the others. Whole passes over a
source cover most of its target. For the rest, documents are counted by exact
length: an even part of each length is taken, and a bounded knapsack picks
the last few, so the sum meets the target as closely as lengths allow. Which
documents of a length are picked follows a seeded hash, so reruns agree.

Defined results: null and empty texts have size 0 and are never taken; a null
source is a source of its own; repeated rows are counted and picked one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.session import materialize, numbered

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
#: Documents of one length are ranked in so many slices, so no length lands in one task.
SLICES = 256
#: The knapsack fills at most so many words; longer documents are taken first down to it.
KNAPSACK_WORDS = 1 << 15


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating over the sources by code point, null last (one row per source)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: ``level * weight``, or the source's limit if lower."""
    limit = F.col("source_size") * max_repeats
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        free = F.col("weight") * level <= limit
        weight, full = sources.agg(F.sum(F.when(free, F.col("weight"))), F.sum(F.when(~free, limit))).first()
        higher = (total - (full or 0)) / weight if weight else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * level, limit.cast("double")))
        level = higher


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length sum up to ``budget`` words, or as near below as can be.

    ``lengths`` are distinct and above zero; their documents hold at least ``budget`` words.
    """
    held = int((lengths * counts).sum())
    take = (counts * (budget / held)).astype(np.int64) if held else np.zeros_like(counts)
    left = budget - int((lengths * take).sum())
    for i in np.argsort(-lengths):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - take[i]), (left - KNAPSACK_WORDS // 2) // int(lengths[i]))
        if more > 0:
            take[i] += more
            left -= more * int(lengths[i])
    if left <= 0:
        return take
    # Bit s of `sums` says that s words can be reached; `last[s]` is the pack that first reached them.
    sums, full, packs, last = 1, (1 << (left + 1)) - 1, [], {}
    for i in np.flatnonzero((take < counts) & (lengths <= left)).tolist():
        spare, pack = min(int(counts[i] - take[i]), left // int(lengths[i])), 1
        while spare and not sums >> left & 1:
            pack = min(pack, spare)
            new = (sums << (pack * int(lengths[i]))) & full & ~sums
            sums |= new
            packs.append((i, pack))
            while new:
                bit = new.bit_length() - 1
                last[bit] = len(packs) - 1
                new ^= 1 << bit
            spare -= pack
            pack *= 2
    at = sums.bit_length() - 1
    while at:
        i, pack = packs[last[at]]
        take[i] += pack
        at -= pack * int(lengths[i])
    return take


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and further documents for each length of one source."""
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // size + 1e-9) if size else 0
    rest = min(size, max(0, round(target - passes * size)))
    rows = rows.sort_values("size")
    some = rows["size"].to_numpy() > 0
    rows = rows.assign(passes=np.where(some, passes, 0).astype(np.int32), extra=0)
    rows.loc[some, "extra"] = fill(rows["size"].to_numpy()[some], rows["n"].to_numpy()[some], rest)
    return rows[["source", "size", "passes", "extra"]]


def mix(
    docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycling_weights, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source", seed: int = 42, max_repeats: int = MAX_REPEATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``id, source, size, source_size, target, repeats`` for every row: how often the mix takes it.

    ``weigh`` adds a positive ``weight`` to the rows ``source, source_size``. The columns in ``keep`` are passed on.
    """
    # Rows without an id are told apart by their text.
    place: Column = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    docs = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(place, F.lit(SLICES)).alias("slice"), place.alias("place"), *keep,
    ), "sized-documents")
    slices = materialize(docs.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    sources = slices.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).cast("long").alias("source_size"))
    sources = materialize(with_targets(materialize(weigh(sources), "source-weights"), max_repeats), "source-targets")

    same = lambda a, b, *keys: [a[k].eqNullSafe(b[k]) for k in keys]
    lengths = slices.groupBy("source", "size").agg(F.sum("n").alias("n"))
    fitted = lengths.join(sources, same(lengths, sources, "source")).select(lengths["*"], "source_size", "target")
    fitted = fitted.groupBy("source").applyInPandas(
        _fit_source, f"source {docs.schema['source'].dataType.simpleString()}, size long, passes int, extra long"
    )
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice")) - F.col("n")
    slices = slices.withColumn("before", before)
    cuts = slices.join(fitted, same(slices, fitted, "source", "size")).select(
        slices["source"], slices["size"], "slice", "n", "passes", (F.col("extra") - F.col("before")).alias("open")
    )
    cuts = cuts.join(sources, same(cuts, sources, "source")).select(cuts["*"], "source_size", "target")
    found = docs.join(cuts, same(docs, cuts, "source", "size", "slice")).select(
        docs["id"], docs["source"], docs["size"], docs["slice"], "place", "n", "passes", "open", "source_size", "target", *keep
    )
    # Only slices that are taken in part need a rank.
    part = (F.col("open") > 0) & (F.col("open") < F.col("n"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("place", "id"))
    picked = found.where(part).withColumn("more", (rank <= F.col("open")).cast("int")).unionByName(
        found.where(~part).withColumn("more", (F.col("open") >= F.col("n")).cast("int"))
    )
    return picked.select("id", "source", "size", "source_size", "target", (F.col("passes") + F.col("more")).alias("repeats"), *keep)


def take_mix(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with ``repeat`` counting from 1.

    Ids may be null or repeat: every row is taken by its own count.
    """
    docs = numbered(docs.drop("repeat"), "numbered-documents")
    taken = mix(docs, id_col=id_col, keep=["__row"], **how).where("repeats > 0").select("__row", F.col("repeats").alias("__repeats"))
    every = docs.join(taken.hint("shuffle_hash"), "__row")
    return every.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("__repeats")))).drop("__repeats", "__row")
