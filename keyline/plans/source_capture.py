"""Jobs that capture changes from the source table and keep a replica in step.

Capture writes new change-log rows as an appended part of the log (numbered
after the log's largest action_id), dead letters for changes that fail a
rule, and the replica the accepted changes produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R
from keyline.operators import apply as AP
from keyline.operators import capture as CP
from keyline.operators import ordering
from keyline.plans.replication import _out
from keyline.session import materialize
from keyline.sources import roster, tables
from keyline.sources import topic as TS


def append_to_log(spark: SparkSession, changes: DataFrame, data_dir: str, order_col: str, out: str) -> DataFrame:
    """Number ``changes`` after the log's maximum and append them to the log; returns the numbered changes.

    Earlier captures in ``out`` count as part of the log. With ``out`` set to the folder of the
    tables, every later reader of the log sees the changes.
    """
    log = tables.changelog(spark, data_dir, also_in=out)
    numbered = CP.sequence_changes(changes, CP.max_key(log, "action_id"), order_col)
    numbered = materialize(numbered.select(*spec.CHANGELOG_COLUMNS), "numbered-changes")
    numbered.write.mode("append").parquet(tables.appended_log_path(out))
    return numbered


def _with_reason(changes: DataFrame, rules: spec.Rules) -> DataFrame:
    return changes.withColumn("reason", R.first_failure(F.col("emp_id"), F.col("salary"), F.col("dob"), rules))


def capture_snapshot_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes from staff_base to staff_now."""
    return CP.capture_snapshot_diff(tables.staff_base(spark, data_dir), tables.staff_now(spark, data_dir)).select(
        "emp_id", "action", *spec.ATTRS
    )


def sequence_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the snapshot diff after the log's maximum, in emp_id order, and append it."""
    out = _out(spark, out_dir, "sequence-changes")
    diff = CP.capture_snapshot_diff(tables.staff_base(spark, data_dir), tables.staff_now(spark, data_dir))
    return append_to_log(spark, diff, data_dir, "emp_id", out).select("action_id", "emp_id", "action", *spec.ATTRS)


def assign_surrogate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return CP.assign_surrogate_keys(tables.staff_base(spark, data_dir), tables.staff_edits(spark, data_dir))


def capture_inserts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return CP.capture_inserts(tables.staff_base(spark, data_dir), tables.staff_edits(spark, data_dir))


def capture_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return CP.capture_updates(tables.staff_base(spark, data_dir), tables.staff_edits(spark, data_dir))


def capture_deletes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return CP.capture_deletes(tables.staff_base(spark, data_dir), tables.staff_edits(spark, data_dir))


def capture_source_edits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the statement batch; write the edited table and append the logged changes."""
    out = _out(spark, out_dir, "capture-source-edits")
    base = tables.staff_base(spark, data_dir)
    rep = CP.replay_statements(base, tables.staff_edits(spark, data_dir), {"INSERT", "UPDATE", "DELETE"}, True)
    rep = materialize(rep, "capture-replay")
    changes = TS.write_table(CP.changes_from_replay(rep).select(*CP.CAPTURE_COLUMNS), f"{out}/changes")
    TS.write_table(CP.table_after_replay(base, rep), f"{out}/source_table")
    append_to_log(spark, changes, data_dir, "edit_seq", out)
    return changes


def bootstrap_replica_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Log every source row as an INSERT and build the first replica from the valid ones."""
    out = _out(spark, out_dir, "bootstrap-replica")
    base = tables.staff_base(spark, data_dir)
    changes = _with_reason(CP.bootstrap_changes(base), rules)
    changes = changes.withColumn(
        "cause", R.refusal_cause(F.col("emp_id"), [F.col(c) for c in spec.TEXT_ATTRS], F.col("action"))
    )
    numbered = ordering.number_rows(changes, "emp_id", name="action_id")
    numbered.select("action_id", "emp_id", *spec.ATTRS, "action").write.mode("overwrite").parquet(f"{out}/changelog")
    TS.write_batch(numbered.where(F.col("reason") != ""), f"{out}/dead_letters", 0)
    replica = numbered.where((F.col("reason") == "") & F.col("cause").isNull()).select(*spec.TABLE_COLUMNS)
    return TS.write_table(replica, f"{out}/replica")


def bootstrap_replica_frame(base: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """The first replica without writing anything: valid, storable source rows."""
    changes = _with_reason(CP.bootstrap_changes(base), rules)
    cause = R.refusal_cause(F.col("emp_id"), [F.col(c) for c in spec.TEXT_ATTRS], F.col("action"))
    return changes.where((F.col("reason") == "") & cause.isNull()).select(*spec.TABLE_COLUMNS)


def edits_to_replica_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Bootstrap the replica, capture the statement batch, validate and apply it in order."""
    out = _out(spark, out_dir, "edits-to-replica")
    base = tables.staff_base(spark, data_dir)
    rep = CP.replay_statements(base, tables.staff_edits(spark, data_dir), {"INSERT", "UPDATE", "DELETE"}, True)
    changes = materialize(_with_reason(CP.changes_from_replay(rep), rules), "captured-changes")
    append_to_log(spark, changes.drop("reason"), data_dir, "edit_seq", out)
    TS.write_batch(changes.where(F.col("reason") != ""), f"{out}/dead_letters", 0)
    accepted = changes.where(F.col("reason") == "").withColumn("action", R.normalize_action(F.col("action")))
    latest = ordering.latest_per_key(accepted.drop("reason"), ["emp_id"], "edit_seq")
    replica = AP.apply_latest(bootstrap_replica_frame(base, rules), latest)
    return TS.write_table(replica, f"{out}/replica")


def sync_replica_frame(base: DataFrame, now: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """staff_base with the accepted net changes towards staff_now applied."""
    diff = _with_reason(CP.capture_snapshot_diff(base, now), rules)
    accepted = diff.where(F.col("reason") == "").withColumn("action", R.normalize_action(F.col("action")))
    return AP.apply_latest(base, accepted.drop("reason"))


def sync_replica_from_snapshots_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Diff the snapshots, append the changes to the log, dead-letter rejects, apply the rest."""
    out = _out(spark, out_dir, "sync-from-snapshots")
    base = tables.staff_base(spark, data_dir)
    now = tables.staff_now(spark, data_dir)
    diff = materialize(_with_reason(CP.capture_snapshot_diff(base, now), rules), "snapshot-diff")
    append_to_log(spark, diff.drop("reason"), data_dir, "emp_id", out)
    TS.write_batch(diff.where(F.col("reason") != ""), f"{out}/dead_letters", 0)
    accepted = diff.where(F.col("reason") == "").withColumn("action", R.normalize_action(F.col("action")))
    return TS.write_table(AP.apply_latest(base, accepted.drop("reason")), f"{out}/replica")


def reconcile_replica_query(spark: SparkSession, data_dir: str, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Explain every difference between staff_now and the snapshot-synced replica."""
    base = tables.staff_base(spark, data_dir)
    now = tables.staff_now(spark, data_dir)
    s = now.alias("s")
    r = sync_replica_frame(base, now, rules).alias("r")
    j = s.join(r, F.col("s.emp_id") == F.col("r.emp_id"), "full_outer")
    status = (
        F.when(F.col("r.emp_id").isNull(), F.lit("missing"))
        .when(F.col("s.emp_id").isNull(), F.lit("extra"))
        .when(R.attrs_differ("s", "r"), F.lit("different"))
    )
    from_replica = F.col("s.emp_id").isNull()

    def pick(c: str):
        return F.when(from_replica, F.col(f"r.{c}")).otherwise(F.col(f"s.{c}"))

    reason = R.first_failure(pick("emp_id"), pick("salary"), pick("dob"), rules)
    return j.select(
        F.coalesce(F.col("s.emp_id"), F.col("r.emp_id")).alias("emp_id"), status.alias("status"), reason.alias("reason")
    ).where(F.col("status").isNotNull())


def load_seed_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the seed CSV lines; quarantine bad lines and report ids on several lines."""
    out = _out(spark, out_dir, "load-seed-csv")
    classified = materialize(roster.classify_lines(tables.roster_lines(spark, data_dir)), "roster-lines")
    parsed = classified.where(F.col("cause").isNull()).select("line_no", *spec.TABLE_COLUMNS)
    TS.write_table(classified.where(F.col("cause").isNotNull()).select("line_no", "line", "cause"), f"{out}/quarantine")
    TS.write_table(roster.repeated_ids(parsed), f"{out}/repeated_ids")
    return TS.write_table(parsed, f"{out}/roster")


def roster_vs_base_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster employees (first parsed line per id) against staff_base: absent, same or different."""
    parsed = roster.load_seed_csv(tables.roster_lines(spark, data_dir))
    first = ordering.latest_per_key(parsed.withColumn("__neg", -F.col("line_no")), ["emp_id"], "__neg").drop("__neg")
    f = first.alias("f")
    b = tables.staff_base(spark, data_dir).alias("b")
    j = f.join(b, F.col("f.emp_id") == F.col("b.emp_id"), "left")
    status = (
        F.when(F.col("b.emp_id").isNull(), F.lit("absent"))
        .when(R.attrs_differ("f", "b"), F.lit("different"))
        .otherwise(F.lit("same"))
    )
    return j.select(F.col("f.emp_id").alias("emp_id"), F.col("f.line_no").alias("line_no"), status.alias("status"))


def detect_key_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that moved a row to a new key, with the old key that a replica of the log keeps.

    A key move logs only the new image under the new key. Such an update
    targets a key that is neither in staff_base nor created by an earlier
    change in the log. The old key is a staff_base row whose five attributes
    equal the update's image (NULLs equal). Updates without such a row, or
    with no attribute at all, name no old key and are left out.
    """
    log = tables.changelog(spark, data_dir).where(F.col("emp_id").isNotNull())
    base = tables.staff_base(spark, data_dir)
    first = log.groupBy("emp_id").agg(F.min_by(F.struct("action_id", "action", *spec.ATTRS), "action_id").alias("r"))
    first = first.select("emp_id", "r.*").where(R.normalize_action(F.col("action")) == "update")
    fresh = first.join(base.select("emp_id"), "emp_id", "left_anti").where(F.coalesce(*[F.col(c).cast("string") for c in spec.ATTRS]).isNotNull())
    u, b = fresh.alias("u"), base.alias("b")
    same_image = [F.col(f"u.{c}").eqNullSafe(F.col(f"b.{c}")) for c in spec.ATTRS]
    return u.join(b, same_image).select(
        F.col("u.action_id").alias("action_id"),
        F.col("u.emp_id").alias("new_emp_id"),
        F.col("b.emp_id").alias("old_emp_id"),
        *[F.col(f"u.{c}").alias(c) for c in spec.ATTRS],
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_DIFF_WITH_REASON_SQL = f"""
SELECT d.*, CASE WHEN emp_id < 0 THEN 'negative emp_id' WHEN salary <= 10000 THEN 'salary <= 10000'
                 WHEN dob < DATE '2007-01-01' THEN 'dob < 2007-01-01' ELSE '' END AS reason
FROM ({CP.CAPTURE_SNAPSHOT_DIFF_SQL}) d
"""

SYNC_REPLICA_FROM_SNAPSHOTS_SQL = f"""
WITH acc AS (SELECT * FROM ({_DIFF_WITH_REASON_SQL}) d WHERE reason = '')
SELECT coalesce(a.emp_id, b.emp_id) AS emp_id,
       CASE WHEN a.emp_id IS NULL THEN b.first_name ELSE a.first_name END AS first_name,
       CASE WHEN a.emp_id IS NULL THEN b.last_name ELSE a.last_name END AS last_name,
       CASE WHEN a.emp_id IS NULL THEN b.dob ELSE a.dob END AS dob,
       CASE WHEN a.emp_id IS NULL THEN b.city ELSE a.city END AS city,
       CASE WHEN a.emp_id IS NULL THEN b.salary ELSE a.salary END AS salary
FROM staff_base b FULL OUTER JOIN acc a ON a.emp_id = b.emp_id
WHERE a.emp_id IS NULL OR a.action <> 'DELETE'
"""

BOOTSTRAP_REPLICA_SQL = """
SELECT * FROM staff_base
WHERE NOT coalesce(emp_id < 0, false) AND NOT coalesce(salary <= 10000, false)
  AND NOT coalesce(dob < DATE '2007-01-01', false)
  AND emp_id BETWEEN -2147483648 AND 2147483647
  AND coalesce(length(first_name), 0) <= 100 AND coalesce(length(last_name), 0) <= 100
  AND coalesce(length(city), 0) <= 100
"""

RECONCILE_REPLICA_SQL = f"""
WITH r AS ({SYNC_REPLICA_FROM_SNAPSHOTS_SQL})
SELECT coalesce(s.emp_id, r.emp_id) AS emp_id,
       CASE WHEN r.emp_id IS NULL THEN 'missing' WHEN s.emp_id IS NULL THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN s.emp_id IS NULL THEN
              CASE WHEN r.emp_id < 0 THEN 'negative emp_id' WHEN r.salary <= 10000 THEN 'salary <= 10000'
                   WHEN r.dob < DATE '2007-01-01' THEN 'dob < 2007-01-01' ELSE '' END
            ELSE
              CASE WHEN s.emp_id < 0 THEN 'negative emp_id' WHEN s.salary <= 10000 THEN 'salary <= 10000'
                   WHEN s.dob < DATE '2007-01-01' THEN 'dob < 2007-01-01' ELSE '' END
       END AS reason
FROM staff_now s FULL OUTER JOIN r ON s.emp_id = r.emp_id
WHERE s.emp_id IS NULL OR r.emp_id IS NULL
   OR s.first_name IS DISTINCT FROM r.first_name OR s.last_name IS DISTINCT FROM r.last_name
   OR s.dob IS DISTINCT FROM r.dob OR s.city IS DISTINCT FROM r.city OR s.salary IS DISTINCT FROM r.salary
"""

