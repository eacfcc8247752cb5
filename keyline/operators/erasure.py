"""Find and remove the records of employees who left, in tables and in topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions import wire as W
from keyline.operators import messages as M


def departed(before: DataFrame, now: DataFrame) -> DataFrame:
    """Keys of ``before`` that ``now`` lacks."""
    return before.select("emp_id").where(F.col("emp_id").isNotNull()).distinct().join(now.select("emp_id"), "emp_id", "left_anti")


def message_owners(messages: DataFrame) -> DataFrame:
    """Messages with the employees they belong to: ``owner_1`` by key text, ``owner_2`` by the value's emp_id."""
    key_text = F.col("key").cast("string")
    key_id = key_text.try_cast("bigint")
    read = M.decode(messages)
    return read.select(
        *messages.columns,
        F.when(key_id.cast("string") == key_text, key_id).alias("owner_1"),
        W.storable_exact("emp_id").try_cast("bigint").alias("owner_2"),
    )


def mark_owned(owned: DataFrame, leavers: DataFrame) -> DataFrame:
    """Keep in ``owner_1`` and ``owner_2`` only those who left; a record with neither stays."""
    for owner in ("owner_1", "owner_2"):
        gone = leavers.select(F.col("emp_id").alias("__gone"))
        owned = owned.join(gone, F.col(owner) == F.col("__gone"), "left")
        owned = owned.withColumn(owner, F.col("__gone")).drop("__gone")
    return owned


def without_owned(marked: DataFrame) -> DataFrame:
    """The records that stay, unchanged."""
    return marked.where(F.col("owner_1").isNull() & F.col("owner_2").isNull()).drop("owner_1", "owner_2")


def removed_per_owner(marked: DataFrame, store: str) -> DataFrame:
    """Records that go, per employee; a record of two leavers counts once for each."""
    owners = F.array_distinct(F.array_compact(F.array("owner_1", "owner_2")))
    return marked.select(F.explode(owners).alias("emp_id")).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("removed")
    ).select(F.lit(store).alias("store"), "emp_id", "removed")


# Reference SQL (DuckDB dialect, tables registered as views under their names).
def _messages_sql(store: str) -> str:
    value_id = "json_extract(decode(value), '$.emp_id')"
    return f"""
SELECT '{store}' AS store, emp_id, count(*) AS removed FROM (
  SELECT DISTINCT topic, partition, "offset", d.emp_id FROM {store} m JOIN d
  ON (m.key IS NOT NULL AND decode(m.key) = CAST(d.emp_id AS VARCHAR))
  OR (json_valid(decode(m.value)) AND regexp_matches(CAST({value_id} AS VARCHAR), '^("\\s*[+-]?[0-9]+\\s*"|-?[0-9]+)$')
      AND TRY_CAST(trim(CAST({value_id} AS VARCHAR), '" ') AS BIGINT) = d.emp_id)) x
GROUP BY emp_id"""


ERASE_DEPARTED_STAFF_SQL = f"""
WITH d AS (SELECT emp_id FROM staff_base WHERE emp_id NOT IN (SELECT emp_id FROM staff_now))
SELECT 'emp_changelog' AS store, emp_id, count(*) AS removed FROM emp_changelog JOIN d USING (emp_id) GROUP BY emp_id
UNION ALL {_messages_sql("live_topic")}
"""
