"""Read-only queries over a folder of tables, one function per report.

Every function takes ``(spark, data_dir)`` plus optional parameters, reads
the tables it needs with pruned columns and returns a DataFrame; nothing is
written and nothing is collected except a few scalars (a median cursor) that
parameterise a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline import spec
from keyline.operators import apply as AP
from keyline.operators import changelog as CL
from keyline.operators import messages as M
from keyline.operators import profile as PR
from keyline.operators import quality as Q
from keyline.operators import topics as TP
from keyline.plans.replication import BACKFILL_TOPIC, CHANGE_TOPIC
from keyline.sources import tables

# ------------------------------------------------------------------ change log


def scan_changes_since(spark: SparkSession, data_dir: str, cursor: int = 0, lookback: int = 0) -> DataFrame:
    return CL.scan_changes_since(tables.changelog(spark, data_dir), cursor, lookback)


def high_water_mark(spark: SparkSession, data_dir: str, cursor: int = 0) -> DataFrame:
    return CL.high_water_mark(tables.changelog(spark, data_dir), cursor)


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.order_changes(tables.changelog(spark, data_dir))


def changelog_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in the change log's sequence numbers, to size the look-back of cursor scans."""
    return CL.sequence_gaps(tables.changelog(spark, data_dir))


def changelog_gap_fill_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late commits in the change log and how many scan positions each hole stayed open."""
    return CL.late_commits(tables.read_in_scan_order(spark, data_dir, "emp_changelog"))


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the replica consumed from the change topic lags the change log, per key."""
    state = M.latest_acting(M.route(M.decode_to_route(tables.cdc_topic(spark, data_dir)))).select("emp_id", "action_id")
    return CL.replica_freshness(tables.changelog(spark, data_dir), state)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_events(tables.changelog(spark, data_dir))


def reject_negative_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reject_negative_id(tables.changelog(spark, data_dir))


def reject_low_salary(spark: SparkSession, data_dir: str, salary_floor: int = 10000) -> DataFrame:
    return Q.reject_low_salary(tables.changelog(spark, data_dir), spec.Rules(salary_floor=salary_floor))


def reject_early_dob(spark: SparkSession, data_dir: str, cutoff: str = "2007-01-01") -> DataFrame:
    return Q.reject_early_dob(tables.changelog(spark, data_dir), spec.Rules(dob_cutoff=cutoff))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.enforce_constraints(tables.changelog(spark, data_dir))


def rule_violation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rule_violation_matrix(tables.changelog(spark, data_dir))


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.latest_change_per_key(tables.changelog(spark, data_dir))


def replicate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-log replica without writing it (see the replication jobs for the writing form)."""
    return CL.replicate_changelog(tables.changelog(spark, data_dir))


def replica_as_of(spark: SparkSession, data_dir: str, upto: int | None = None) -> DataFrame:
    """Replica right after ``upto`` (default: the lower median action_id)."""
    log = tables.changelog(spark, data_dir)
    a = CL.lower_median(log) if upto is None else upto
    return CL.replica_as_of(log, a)


def net_changes_between(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Net changes between two cursors (default: lower and upper tercile of action_id)."""
    log = tables.changelog(spark, data_dir)
    a = CL.quantile_value(log, "action_id", 1 / 3) if start is None else start
    b = CL.quantile_value(log, "action_id", 2 / 3) if end is None else end
    return CL.net_changes_between(log, a, b)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.scd2_history(tables.changelog(spark, data_dir))


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.column_change_audit(tables.changelog(spark, data_dir))


def noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.noop_updates(tables.changelog(spark, data_dir))


def resurrected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.resurrected_keys(tables.changelog(spark, data_dir))


def orphan_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.orphan_deletes(tables.changelog(spark, data_dir))


def hot_keys_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return PR.hot_keys_top_k(tables.changelog(spark, data_dir), k)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_hot_keys(tables.changelog(spark, data_dir))


def approx_changes_per_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_changes_per_key_quantiles(tables.changelog(spark, data_dir))


def changelog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.changelog_column_profile(tables.changelog(spark, data_dir))


def replica_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.replica_city_summary(CL.replicate_changelog(tables.changelog(spark, data_dir)))


def project_to_wire(spark: SparkSession, data_dir: str, null_date_text: str | None = None) -> DataFrame:
    return M.project_to_wire(tables.changelog(spark, data_dir), null_date_text)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.encode_messages(M.project_to_wire(tables.changelog(spark, data_dir)))


# ------------------------------------------------------------------ apply


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.changelog(spark, data_dir)
    return AP.apply_deletes(tables.staff_base(spark, data_dir), AP.accepted_deletes(log))


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.changelog(spark, data_dir)
    return AP.apply_updates(tables.staff_base(spark, data_dir), AP.latest_upserts(log))


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.changelog(spark, data_dir)
    return AP.insert_missing(tables.staff_base(spark, data_dir), AP.latest_upserts(log))


def replica_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.replica_checksums(tables.staff_now(spark, data_dir))


# ------------------------------------------------------------------ topics


def subscribe_topics(
    spark: SparkSession, data_dir: str, topics: tuple[str, ...] = (CHANGE_TOPIC, BACKFILL_TOPIC)
) -> DataFrame:
    return TP.subscribe_topics(tables.cdc_topic(spark, data_dir), list(topics))


def skip_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.skip_empty_messages(tables.cdc_topic(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_messages(tables.cdc_topic(spark, data_dir))


def project_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.project_from_wire(tables.cdc_topic(spark, data_dir))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.normalize_events(tables.cdc_topic(spark, data_dir))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.route_events(tables.cdc_topic(spark, data_dir))


def annotate_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.annotate_dead_letters(tables.cdc_topic(spark, data_dir))


def replicate_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic replica without writing it (see the replication jobs for the writing form)."""
    return M.replicate_topic(tables.cdc_topic(spark, data_dir))


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.dedupe_replayed_messages(tables.cdc_topic(spark, data_dir))


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.out_of_order_deliveries(tables.cdc_topic(spark, data_dir))


def late_arrival_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.late_arrival_depth(tables.cdc_topic(spark, data_dir))


def topic_retention_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, the lowest offset a reading group still needs and what could be expired."""
    return TP.retention_floor(
        tables.consumer_offsets(spark, data_dir), tables.cdc_topic(spark, data_dir), tables.dlq_topic(spark, data_dir)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.consumer_lag(
        tables.consumer_offsets(spark, data_dir), tables.cdc_topic(spark, data_dir), tables.dlq_topic(spark, data_dir)
    )


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.topic_partition_profile(tables.cdc_topic(spark, data_dir))


def wire_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.wire_schema_profile(tables.cdc_topic(spark, data_dir))


def dlq_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.dlq_reason_summary(tables.dlq_topic(spark, data_dir))


def replay_dead_letters(
    spark: SparkSession, data_dir: str, salary_floor: int = 10000, cutoff: str = "2007-01-01"
) -> DataFrame:
    return TP.replay_dead_letters(
        tables.dlq_topic(spark, data_dir), spec.Rules(salary_floor=salary_floor, dob_cutoff=cutoff)
    )


def dlq_replay_into_replica(
    spark: SparkSession, data_dir: str, salary_floor: int = 5000, cutoff: str = "1990-01-01"
) -> DataFrame:
    """Topic replica plus the stored dead letters that pass the relaxed thresholds given here."""
    return TP.merge_passing_dead_letters(
        tables.cdc_topic(spark, data_dir),
        tables.dlq_topic(spark, data_dir),
        spec.Rules(salary_floor=salary_floor, dob_cutoff=cutoff),
    )


def approx_distinct_keys_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.approx_distinct_keys_per_hour(tables.cdc_topic(spark, data_dir))
