"""Apply accepted changes to an existing table, set at a time.

Each operator is one equi-join between the table and the per-key latest
changes. Both sides grow with the data, so the join is left to Catalyst and
adaptive execution (sort-merge by default, broadcast only when the runtime
size of a side is below the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.operators import ordering
from keyline.operators.changelog import LATEST_CHANGE_PER_KEY_SQL, latest_change_per_key
from keyline.operators.quality import ACCEPTED_CHANGES_SQL, accepted_changes


def accepted_deletes(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    return accepted_changes(changes, rules).where(F.col("action") == spec.DELETE_ACTION).select("emp_id")


def latest_upserts(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Per key, the accepted non-delete change with the highest action_id."""
    ups = accepted_changes(changes, rules).where(F.col("action") != spec.DELETE_ACTION)
    ups = ups.select("emp_id", "action_id", *spec.ATTRS)
    return ordering.latest_per_key(ups, ["emp_id"], "action_id")


def apply_deletes(target: DataFrame, deletes: DataFrame) -> DataFrame:
    """Rows of ``target`` whose key no delete names; repeated deletes act once."""
    # One row per key before the join, so that a key deleted many times does not fill one task.
    return target.join(deletes.select("emp_id").distinct(), "emp_id", "left_anti").select(*spec.TABLE_COLUMNS)


def apply_updates(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Every target row; matched rows take all five attributes of the upsert, NULLs included."""
    t = target.alias("t")
    u = upserts.select("emp_id", "action_id", *spec.ATTRS).alias("u")
    j = t.join(u, F.col("t.emp_id") == F.col("u.emp_id"), "left")
    matched = F.col("u.emp_id").isNotNull()
    return j.select(
        F.col("t.emp_id").alias("emp_id"),
        *[F.when(matched, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in spec.ATTRS],
        F.col("u.action_id").alias("applied_action_id"),
    )


def insert_missing(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upserts whose key the target lacks, under their own key."""
    return upserts.join(target.select("emp_id"), "emp_id", "left_anti").select(
        *spec.TABLE_COLUMNS, "action_id"
    )


def apply_latest(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge per-key latest changes (action 'delete' or an upsert image) into ``target``."""
    t = target.alias("t")
    c = latest.select("emp_id", "action", *spec.ATTRS).alias("c")
    j = t.join(c, F.col("t.emp_id") == F.col("c.emp_id"), "full_outer")
    has_change = F.col("c.emp_id").isNotNull()
    out = j.where(~has_change | (F.col("c.action") != spec.DELETE_ACTION))
    return out.select(
        F.coalesce(F.col("c.emp_id"), F.col("t.emp_id")).alias("emp_id"),
        *[F.when(has_change, F.col(f"c.{col}")).otherwise(F.col(f"t.{col}")).alias(col) for col in spec.ATTRS],
    )


def apply_changes(target: DataFrame, changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Apply a mixed batch: the last accepted change per key decides delete or upsert."""
    return apply_latest(target, latest_change_per_key(changes, rules))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_LATEST_UPSERTS_SQL = f"""
SELECT emp_id, action_id, first_name, last_name, dob, city, salary
FROM ({ACCEPTED_CHANGES_SQL}) a WHERE action <> 'delete'
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1
"""

APPLY_DELETES_SQL = f"""
SELECT b.* FROM staff_base b
WHERE b.emp_id NOT IN (SELECT emp_id FROM ({ACCEPTED_CHANGES_SQL}) a WHERE action = 'delete')
"""

APPLY_UPDATES_SQL = f"""
SELECT b.emp_id,
       CASE WHEN u.emp_id IS NULL THEN b.first_name ELSE u.first_name END AS first_name,
       CASE WHEN u.emp_id IS NULL THEN b.last_name ELSE u.last_name END AS last_name,
       CASE WHEN u.emp_id IS NULL THEN b.dob ELSE u.dob END AS dob,
       CASE WHEN u.emp_id IS NULL THEN b.city ELSE u.city END AS city,
       CASE WHEN u.emp_id IS NULL THEN b.salary ELSE u.salary END AS salary,
       u.action_id AS applied_action_id
FROM staff_base b LEFT JOIN ({_LATEST_UPSERTS_SQL}) u ON b.emp_id = u.emp_id
"""

INSERT_MISSING_SQL = f"""
SELECT u.emp_id, u.first_name, u.last_name, u.dob, u.city, u.salary, u.action_id
FROM ({_LATEST_UPSERTS_SQL}) u WHERE u.emp_id NOT IN (SELECT emp_id FROM staff_base)
"""

APPLY_CHANGES_SQL = f"""
SELECT coalesce(l.emp_id, b.emp_id) AS emp_id,
       CASE WHEN l.emp_id IS NULL THEN b.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.emp_id IS NULL THEN b.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.emp_id IS NULL THEN b.dob ELSE l.dob END AS dob,
       CASE WHEN l.emp_id IS NULL THEN b.city ELSE l.city END AS city,
       CASE WHEN l.emp_id IS NULL THEN b.salary ELSE l.salary END AS salary
FROM staff_base b FULL OUTER JOIN ({LATEST_CHANGE_PER_KEY_SQL}) l ON b.emp_id = l.emp_id
WHERE l.emp_id IS NULL OR l.action <> 'delete'
"""
