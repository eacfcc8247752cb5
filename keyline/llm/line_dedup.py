"""Remove lines that repeat an earlier line, or nearly do, by exact set-similarity join.

A line's tokens are its distinct runs of ``SHINGLE_WORDS`` words (a shorter line is one
token). Two lines match if their token sets have a Jaccard similarity of ``SIMILARITY``
or more. A line goes if any earlier line matches it; lines are ordered by document
id and place. Everything here is DataFrame functions.

1. Equal lines are found by hash, and only the first of each is compared further.
2. Matching lines share a token among the first few of each under any fixed order. Hash
   order, which needs no statistics, screens out the lines that share none.
3. The tokens of the rest are counted and ordered by rarity. Lines are joined
   on the rare tokens in their prefixes, pairs that lengths or positions rule out are
   dropped, and Jaccard is computed for what remains.
4. A line is first compared with the earliest line of each token it joins on. Only lines
   without a match so far meet the others, so a large group of near copies costs
   one pair per line and token and not all pairs.

Defined results: a null text stays null; lines without words are never removed.
:func:`remove_repeated_lines` needs unique ids, and rows without one keep all lines;
:func:`cut_repeated_lines` takes any rows, in the order in which they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.session import materialize, numbered

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Tables of places up to this size are sent to all executors, so that texts need not be shuffled.
BROADCAST_BYTES = 32 << 20
WHITE = r"[\x20\x09-\x0D]+"


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``words`` and ``tokens`` to the rows whose ``text`` has words.

    Each column is a step of its own, so that Spark computes it once for a line and not
    wherever it is used.
    """
    lines = lines.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("words", F.array_remove(F.split("text", WHITE), ""))
    return lines.withColumn("tokens", _tokens(F.col("words")))


def _tokens(words: Column) -> Column:
    """Distinct hashes of the word runs, in hash order."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])
    return F.sort_array(F.array_distinct(F.transform(starts, run)))


def _least_overlap(total: Column, similarity: float) -> Column:
    """Shared tokens that two lines with ``total`` tokens between them need."""
    return F.ceil(total * F.lit(similarity / (1 + similarity)) - 1e-9)


def _prefix_length(n: Column, similarity: float) -> Column:
    return (n - F.ceil(n * F.lit(similarity) - 1e-9) + 1).cast("int")


def _joinable(table: DataFrame, row_bytes: Column) -> DataFrame:
    """A written table with the join that suits its measured size: broadcast if it is small, else hashed by key."""
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table.hint("shuffle_hash")


def removed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc, removed``: the places (from 0) of the lines to remove, for documents that have any."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.split(text_col, "\n").alias("lines"))
    every = (
        _with_tokens(texts.select("doc", F.posexplode("lines").alias("line", "text")))
        .select(
            F.struct("doc", "line").alias("at"), F.xxhash64("words").alias("key"), F.hash("words").alias("check"),
            F.slice("tokens", F.lit(1), _prefix_length(F.size("tokens"), similarity)).alias("prefix"),
        )
    )
    every = materialize(every, "lines")
    firsts = materialize(every.groupBy("key", "check").agg(F.min("at").alias("first")), "first-lines")

    # Shuffled rows carry the hash of a line, which is shorter than its place.
    same = Window.partitionBy("token")
    screened = (
        every.select("key", F.explode("prefix").alias("token"))
        .withColumn("shared", F.min("key").over(same) != F.max("key").over(same)).where("shared")
        .select("key").distinct()
    )
    wanted = firsts.join(screened, "key", "left_semi").groupBy("first.doc").agg(F.collect_list("first.line").alias("wanted"))
    wanted = materialize(wanted, "screened-places")
    wanted = _joinable(wanted, F.size("wanted") * 4 + 64)
    lines = materialize(
        _with_tokens(
            texts.join(wanted, "doc").select("doc", "wanted", F.posexplode("lines").alias("line", "text"))
            .where(F.array_contains("wanted", F.col("line")))
        ).select(F.xxhash64("words").alias("key"), F.struct("doc", "line").alias("at"), F.size("tokens").alias("n"), "tokens"),
        "screened-lines",
    )

    # A token of one line only can't match, and comes before all others in the order: such tokens are only counted.
    own = Window.partitionBy("key")
    ranked = (
        lines.select("key", F.explode("tokens").alias("token")).withColumn("lines", F.count(F.lit(1)).over(same)).where("lines > 1")
        .withColumn("rank", F.row_number().over(own.orderBy("lines", "token"))).withColumn("shared", F.count(F.lit(1)).over(own))
        .select("key", "token", "rank", "shared")
    )
    postings = (
        ranked.join(lines.select("key", "at", "n"), "key").withColumn("place", F.col("n") - F.col("shared") + F.col("rank"))
        .where(F.col("place") <= _prefix_length(F.col("n"), similarity)).withColumn("head", F.min("at").over(same))
    )
    postings = materialize(postings.select("token", "at", "n", "place", "head"), "rare-tokens")

    def matched(later: DataFrame, head_only: bool) -> DataFrame:
        """``at`` of the lines in ``later`` that match an earlier line."""
        earlier = postings.select(
            "token", F.col("at").alias("other"), F.col("n").alias("m"), F.col("place").alias("other_place")
        ).where((F.col("other") == F.col("head")) if head_only else (F.col("other") != F.col("head")))
        need = _least_overlap(F.col("n") + F.col("m"), similarity)
        pairs = (
            later.join(earlier, "token").where(F.col("other") < F.col("at"))
            .where(F.least("n", "m") >= F.greatest("n", "m") * F.lit(similarity) - 1e-9)
            .where(F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place")) + 1 >= need)
            .select("at", "other").distinct()
        )
        pairs = materialize(pairs, "line-pairs")
        paired = materialize(pairs.select("at").union(pairs.select("other")).distinct(), "paired-lines")
        known = lines.select("at", "tokens").join(_joinable(paired, F.lit(64)), "at", "left_semi")
        shared = F.size(F.array_intersect("tokens", "other_tokens"))
        return (
            pairs.join(known, "at")
            .join(known.select(F.col("at").alias("other"), F.col("tokens").alias("other_tokens")), "other")
            .where(shared >= _least_overlap(F.size("tokens") + F.size("other_tokens"), similarity)).select("at").distinct()
        )

    near = materialize(matched(postings, True), "near-lines")
    rest = matched(postings.where(F.col("at") != F.col("head")).join(near, "at", "left_anti"), False)
    near = near.unionByName(rest).select(F.col("at").alias("first"), F.lit(True).alias("near"))

    marked = firsts.join(near, "first", "left")
    gone = every.select("at", "key", "check").join(marked, ["key", "check"]).where("near or at != first")
    return gone.groupBy("at.doc").agg(F.sort_array(F.collect_list("at.line")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with its own columns and the remaining lines as text, plus ``removed_lines`` (their places)."""
    removed = removed_lines(docs, id_col, text_col, similarity).select(F.col("doc").alias("__doc"), F.col("removed").alias("__removed"))
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("__removed", i))
    joined = docs.drop("removed_lines").join(removed.hint("shuffle_hash"), F.col(id_col) == F.col("__doc"), "left")
    return joined.withColumn(
        text_col, F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    ).withColumn("removed_lines", F.coalesce("__removed", F.array().cast("array<int>"))).drop("__doc", "__removed")


def cut_repeated_lines(docs: DataFrame, text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with its own columns and the remaining lines as text.

    Ids play no part, so they may be null or repeat: each row is a document of its own.
    """
    return remove_repeated_lines(numbered(docs, "numbered-documents"), "__row", text_col, similarity).select(docs.columns)
