"""Compare what a live producer sent with the change log, and replay it as it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import wire as W
from keyline.operators import messages as M


def published_changes(messages: DataFrame) -> DataFrame:
    """One row per action_id that a message carries as a JSON integer, with the time it was first sent."""
    sent = M.decode(messages).select(W.fvalue("action_id", "decimal(38,0)").try_cast("bigint").alias("__id"), "timestamp")
    firsts = sent.groupBy("__id").agg(F.min("timestamp").alias("first_published"))
    return firsts.where(F.col("__id").isNotNull()).withColumnRenamed("__id", "action_id")


def missed_changes(changes: DataFrame, published: DataFrame) -> DataFrame:
    """Change-log rows that the producer's position has passed without sending them.

    The position is the largest action_id that is in the log and was published. ``superseded``
    tells that a later change of the same employee was published, so a consumer that applies
    changes as they arrive would go back to older data.
    """
    marked = changes.select(*spec.CHANGELOG_COLUMNS).join(
        published.select("action_id", F.lit(True).alias("__sent")), "action_id", "left"
    )
    sent = marked.where(F.col("__sent"))
    position = sent.agg(F.max("action_id")).first()[0]
    missed = marked.where(F.col("__sent").isNull() & (F.col("action_id") < F.lit(position).cast("bigint"))).drop("__sent")
    newest = sent.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.max("action_id").alias("__newest"))
    return missed.join(newest, "emp_id", "left").select(
        *spec.CHANGELOG_COLUMNS, F.coalesce(F.col("__newest") > F.col("action_id"), F.lit(False)).alias("superseded")
    )


def last_arrivals(routed: DataFrame) -> DataFrame:
    """Per key the acting message that arrived last, however old its change, and the newest change seen.

    Later means a higher offset, then timestamp, partition and topic. Delete markers are
    included (``action``). One aggregation with map-side partial results, so a hot key costs
    one row per task before the shuffle.
    """
    acting = F.col("outcome").isin(*M.ACTING_OUTCOMES) & F.col("r_emp_id").isNotNull()
    image = F.struct(
        F.col("r_emp_id").alias("emp_id"),
        *[F.col(f"r_{c}").alias(c) for c in spec.ATTRS],
        F.col("r_action_id").alias("action_id"),
        F.col("outcome").alias("action"),
    )
    keyed = routed.select(
        F.when(acting, F.col("r_emp_id")).alias("__key"),
        F.when(acting, F.struct("offset", "timestamp", "partition", "topic")).alias("__order"),
        F.when(acting, F.col("r_action_id")).alias("__id"),
        image.alias("__row"),
    )
    last = keyed.groupBy("__key").agg(F.max_by("__row", "__order").alias("__row"), F.max("__id").alias("newest_action_id"))
    return last.where(F.col("__row").isNotNull()).select("__row.*", "newest_action_id")


def replica_in_arrival_order(arrivals: DataFrame) -> DataFrame:
    """The replica of :func:`last_arrivals`: a row is outdated where newest_action_id exceeds its action_id."""
    return arrivals.where(F.col("action") != spec.DELETE_ACTION).select(
        *spec.TABLE_COLUMNS, "action_id", "newest_action_id"
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
MISSED_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT CAST(json_extract(decode(value), '$.action_id') AS BIGINT) AS action_id
           FROM live_topic WHERE json_valid(decode(value))),
     s AS (SELECT l.* FROM emp_changelog l JOIN p USING (action_id))
SELECT action_id, coalesce(CAST(emp_id AS VARCHAR), 'None') AS key,
       EXISTS (SELECT 1 FROM s WHERE s.emp_id = l.emp_id AND s.action_id > l.action_id) AS superseded
FROM emp_changelog l
WHERE action_id < (SELECT max(action_id) FROM s) AND action_id NOT IN (SELECT action_id FROM p WHERE action_id IS NOT NULL)
"""
