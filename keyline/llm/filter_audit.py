"""How quality filters overlap, and what each one costs when they run one after another.

Every document is tested by every filter, whatever the others say, and its failures become bits. The copy
filter is an existential self-join: a document fails it if an equal text has a smaller id. Hashes
that stand under two ids or more choose the candidates, and a left semi join on hash, exact text and
smaller id decides. Its failures are united with those of the other filters, and documents are counted by
combination of bits. There are few combinations, so every order of the filters is worked out from the counts.

Defined results: a null text counts as empty and a null part as the empty string; a row without an id
is no copy and has none; rows that repeat an id are counted one by one and share its labels;
an id with several labels has each that any of them gives; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.line_dedup import WHITE
from keyline.session import materialize

#: What a document fails on, over ``text`` and its ``words``. Names are single letters.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * length(regexp_replace(text, '[^A-Z]+', '')) > 10L * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The name of the filter for texts that an earlier document has.
COPY = "E"
#: Hashes up to this size are sent to all executors, so that only texts that may repeat are shuffled.
BROADCAST_BYTES = 32 << 20

FILTER_AUDIT_SQL = r"""
WITH tested AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), known AS (
    SELECT doc_id, max(CASE WHEN quality = 1 THEN 1 ELSE 0 END) AS good, max(CASE WHEN toxic = 1 THEN 1 ELSE 0 END) AS toxic
    FROM labels GROUP BY doc_id
), failed AS (
    SELECT part, coalesce(good, 0) AS good, coalesce(toxic, 0) AS toxic, concat(
        CASE WHEN len(words) < 100 THEN 'A' ELSE '' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END,
        CASE WHEN 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 10 * length(body) THEN 'C' ELSE '' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' ELSE '' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' ELSE '' END) AS fails
    FROM tested LEFT JOIN known USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS own, filter_order[1:step - 1] AS earlier FROM orders, unnest(range(1, 6)) AS s(step)
), counted AS (SELECT part, fails, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM failed GROUP BY ALL
), placed AS (
    SELECT *, contains(fails, own) AS fails_own, translate(fails, earlier, '') <> fails AS fails_earlier FROM counted, steps
), audited AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, own,
        sum(CASE WHEN NOT fails_own AND NOT fails_earlier THEN n ELSE 0 END) AS kept,
        sum(CASE WHEN fails_own AND NOT fails_earlier THEN n ELSE 0 END) AS removed,
        sum(CASE WHEN fails_own AND fails_earlier THEN n ELSE 0 END) AS redundant,
        sum(CASE WHEN fails = own THEN n ELSE 0 END) AS unique_fails,
        sum(CASE WHEN fails_own AND NOT fails_earlier THEN good ELSE 0 END) AS good_lost,
        sum(CASE WHEN fails_own AND NOT fails_earlier THEN toxic ELSE 0 END) AS toxic_lost
    FROM placed GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM audited
"""


def _joinable(hashes: DataFrame) -> DataFrame:
    """Broadcast a written table of hashes if its measured size is small."""
    return F.broadcast(hashes) if hashes.count() * 16 <= BROADCAST_BYTES else hashes.hint("shuffle_hash")


def failures(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang", filters: Mapping[str, str] = FILTERS,
) -> DataFrame:
    """``id, part, hash, n, fails``: what the ``n`` rows with this id and text fail on, one bit for each filter, copies last."""
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    bits = sum((F.when(F.expr(test), 1 << i).otherwise(0) for i, test in enumerate(filters.values())), F.lit(0))
    tested = texts.withColumn("words", F.array_remove(F.split("text", WHITE), "")).select("id", "part", "hash", bits.alias("fails"))
    tested = materialize(tested, "filter-failures")

    repeated = tested.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    candidates = texts.join(_joinable(materialize(repeated.select("hash"), "repeated-hashes")), "hash", "left_semi")
    # The smallest id of a text stands for all of them, so a text with many copies is one row here.
    earliest = materialize(candidates.groupBy("hash", "text").agg(F.min("id").alias("first")), "earliest-texts")
    copies = candidates.alias("later").join(
        earliest.alias("earlier"),
        (F.col("later.hash") == F.col("earlier.hash")) & (F.col("later.text") == F.col("earlier.text")) & (F.col("earlier.first") < F.col("later.id")),
        "left_semi",
    )
    found = tested.withColumn("n", F.lit(1)).unionByName(
        copies.select("id", "part", "hash", F.lit(1 << len(filters)).alias("fails"), F.lit(0).alias("n"))
    )
    return found.groupBy("id", "part", "hash").agg(F.sum("n").alias("n"), F.bit_or("fails").alias("fails"))


def audit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
    filters: Mapping[str, str] = FILTERS, copy_name: str = COPY,
) -> DataFrame:
    """One row for each part, order of the filters and step, with counts of documents within the part.

    ``kept`` passed this step and all before it, ``removed`` goes here, ``redundant`` fails here but went
    earlier, ``unique_fails`` fails here only. ``good_lost`` and ``toxic_lost`` are removed here and labelled so.
    ``shapley`` is what the filter removes over all orders together: its fair share of all removals, times their number.
    """
    names = [*filters, copy_name]
    flag = lambda name: F.max((F.col(name) == 1).cast("long")).alias(name)
    known = labels.groupBy(F.col(id_col).alias("id")).agg(flag("quality"), flag("toxic")).where("quality = 1 or toxic = 1")
    failed = materialize(failures(docs, id_col, text_col, part_col, filters), "failures")
    none = F.lit(0).cast("long")
    # Labels are joined to the rows that have one; the others need no shuffle by id.
    labelled = failed.join(known, "id").select(
        "part", "fails", none.alias("n"), *[(F.col("n") * F.coalesce(c, none)).alias(c) for c in ("quality", "toxic")]
    )
    counts = failed.select("part", "fails", "n", none.alias("quality"), none.alias("toxic")).unionByName(labelled)
    counts = counts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "quality", "toxic")])

    orders = F.split(F.lit(",".join(map("".join, permutations(names)))), ",")
    placed = (
        counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("own", _bits(F.expr("substring(filter_order, step, 1)"), names))
        .withColumn("earlier", _bits(F.expr("substring(filter_order, 1, step - 1)"), names))
    )
    fails, before = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("earlier")) != 0
    total = lambda what, test: F.sum(F.when(test, F.col(what)).otherwise(0))
    # Of the orders, one in as many as a document has failures begins with this filter among them.
    share = F.lit(len(list(permutations(names)))) / F.greatest(F.bit_count("fails"), F.lit(1))
    return placed.groupBy("part", "filter_order", "step").agg(
        total("n", ~fails & ~before).alias("kept"), total("n", fails & ~before).alias("removed"), total("n", fails & before).alias("redundant"),
        total("n", F.col("fails") == F.col("own")).alias("unique_fails"), total("quality", fails & ~before).alias("good_lost"),
        total("toxic", fails & ~before).alias("toxic_lost"), F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).alias("shapley"),
    )


def _bits(letters: Column, names: list[str]) -> Column:
    """The bits of the filters named in ``letters``."""
    return sum((F.when(F.instr(letters, name) > 0, 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
