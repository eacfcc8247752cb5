"""End-to-end replication jobs over a folder of tables.

Each job reads its inputs from ``data_dir``, writes every output the job owns
(replica, dead letters, quarantine, topics, cursors) under ``out_dir`` (a
fresh folder under the session's checkpoint root when not given) and returns
the main result, read back from storage when it was written.

Write order follows the recovery rule of the pipeline: side outputs first
(dead letters, quarantine), the replica next, read positions last. Every
write is a whole-batch overwrite of its own folder, so a job that fails and
is run again leaves no partial or doubled output.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import wire as W
from keyline.operators import changelog as CL
from keyline.operators import messages as M
from keyline.operators import ordering
from keyline.operators import quality as Q
from keyline.operators import topics as TP
from keyline.session import checkpoint_root, materialize, output_dir, write_text
from keyline.sources import tables
from keyline.sources import topic as TS
from keyline.sources.buckets import BucketedTable

CHANGE_TOPIC = "hr.staff.cdc"
BACKFILL_TOPIC = "hr.staff.cdc.backfill"
DLQ_TOPIC = "hr.staff.cdc.dlq"
TOPIC_PARTITIONS = 3


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    checkpoint_root(spark)
    return out_dir or output_dir(spark, name)


def _store_json(spark: SparkSession, path: str, record: dict) -> None:
    """Store a small record (a cursor, a commit) as a one-row JSON table."""
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("overwrite").text(path)


# --------------------------------------------------------------- change log


def replicate_changelog_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Replay the whole change log into a replica; rule failures become dead letters."""
    out = _out(spark, out_dir, "replicate-changelog")
    log = tables.changelog(spark, data_dir)
    TS.write_batch(Q.rejected_changes(log, rules), f"{out}/dead_letters", 0)
    return TS.write_table(CL.replicate_changelog(log, rules), f"{out}/replica")


def write_replica_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the change-log replica to a destination table in two batches and read it back.

    The table stands in buckets of keys, and a batch rewrites only those that it touches. Run again with the same ``out_dir``, the
    job merges the same changes and the table stays as it is.
    """
    out = _out(spark, out_dir, "write-replica")
    log = tables.changelog(spark, data_dir)
    middle = F.lit(CL.lower_median(log))
    table = BucketedTable(spark, f"{out}/replica", spec.CHANGELOG_DDL, "emp_id", F.col("action_id"))
    for batch_id, part in enumerate([F.col("action_id") <= middle, F.col("action_id") > middle]):
        table.merge(CL.latest_change_per_key(log.where(part)), batch_id)
    return CL.replica_from_latest(table.read())


def compact_changelog_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key-compact the change log (delete markers kept) into a new table."""
    out = _out(spark, out_dir, "compact-changelog")
    return TS.write_table(CL.compact_changelog(tables.changelog(spark, data_dir)), f"{out}/compacted")


def purge_delete_markers_job(
    spark: SparkSession, data_dir: str, horizon: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Drop delete markers at or below ``horizon`` (default: the lower median action_id)."""
    out = _out(spark, out_dir, "purge-delete-markers")
    log = tables.changelog(spark, data_dir)
    h = CL.lower_median(log) if horizon is None else horizon
    return TS.write_table(CL.purge_delete_markers(CL.latest_change_per_key(log), h), f"{out}/state")


def apply_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole change log as one batch to staff_base and write the result."""
    from keyline.operators.apply import apply_changes

    out = _out(spark, out_dir, "apply-changes")
    result = apply_changes(tables.staff_base(spark, data_dir), tables.changelog(spark, data_dir))
    return TS.write_table(result, f"{out}/table")


def apply_in_batches_job(
    spark: SparkSession, data_dir: str, batches: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Apply the log in ``batches`` consecutive action_id batches; write the replica after each.

    The replica keeps each key's latest accepted change, delete markers
    included, so a batch merges into it with one per-key ``max_by`` and a
    late or repeated change can never win over a newer one.
    """
    out = _out(spark, out_dir, "apply-in-batches")
    log = tables.changelog(spark, data_dir)
    n = log.count()
    numbered = ordering.number_rows(log, "action_id", name="__pos")
    size, extra = divmod(n, batches)
    # The first ``extra`` batches take one more row.
    cut = F.lit(extra * (size + 1))
    batch_of = F.when(
        F.col("__pos") <= cut, F.ceil(F.col("__pos") / F.lit(size + 1))
    ).otherwise(F.lit(extra) + F.ceil((F.col("__pos") - cut) / F.lit(max(size, 1))))
    staged = materialize(numbered.withColumn("__batch", batch_of.cast("int")).drop("__pos"), "batched-log")
    state_path = None
    for b in range(1, batches + 1):
        batch = staged.where(F.col("__batch") == b).drop("__batch")
        latest = CL.latest_change_per_key(batch)
        if state_path is not None:
            latest = ordering.latest_per_key(
                spark.read.parquet(state_path).unionByName(latest), ["emp_id"], "action_id"
            )
        state_path = f"{out}/state/batch={b}"
        latest.write.mode("overwrite").parquet(state_path)
        CL.replica_from_latest(spark.read.parquet(state_path)).write.mode("overwrite").parquet(
            f"{out}/replica/batch={b}"
        )
    return spark.read.parquet(f"{out}/replica/batch={batches}")


# --------------------------------------------------------------- publishing


def publish_changelog_job(
    spark: SparkSession,
    data_dir: str,
    cursor: int = 0,
    out_dir: str | None = None,
    null_date_text: str | None = None,
) -> DataFrame:
    """Publish rows past ``cursor`` to the change topic, then store the new cursor."""
    out = _out(spark, out_dir, "publish-changelog")
    log = CL.scan_changes_since(tables.changelog(spark, data_dir), cursor)
    # The cursor names the batch, so publishing again from the same cursor replaces the earlier attempt. Its messages
    # come after those of all other batches, later ones too, so no two messages ever share a position.
    base = TS.end_offsets(spark, f"{out}/topic", but=cursor)
    msgs = materialize(TS.changes_to_messages(log, CHANGE_TOPIC, TOPIC_PARTITIONS, null_date_text, base), "messages")
    TS.write_messages(msgs, f"{out}/topic/batch={cursor}", mode="overwrite")
    mark = CL.high_water_mark(log, cursor).first()
    _store_json(spark, f"{out}/cursor", {"cursor": mark["cursor"], "rows": mark["rows"]})
    published = msgs.select(
        "action_id", F.col("key").cast("string").alias("key"), W.decode_utf8(F.col("value")).alias("value")
    )
    return ordering.number_rows(published, "action_id", name="position")


def publish_keyed_job(
    spark: SparkSession, data_dir: str, partitions: int = TOPIC_PARTITIONS, out_dir: str | None = None
) -> DataFrame:
    """Write every change as a message to a ``partitions``-way topic; report key, partition, offset."""
    out = _out(spark, out_dir, "publish-keyed")
    base = TS.end_offsets(spark, f"{out}/topic")
    msgs = materialize(TS.changes_to_messages(tables.changelog(spark, data_dir), CHANGE_TOPIC, partitions, base_offsets=base), "messages")
    TS.write_messages(msgs, f"{out}/topic")
    written = TS.read_topic(spark, f"{out}/topic")
    return written.select(
        F.get_json_object(F.col("value").cast("string"), "$.action_id").cast("bigint").alias("action_id"),
        F.col("key").cast("string").alias("key"),
        "partition",
        "offset",
    )


def drain_changelog_in_batches_job(
    spark: SparkSession, data_dir: str, cursor: int = 0, batch_size: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """Catch up on the backlog in rounds of ``batch_size`` rows past the cursor.

    Every row gets its round, partition and offset, and the messages of all rounds are written, in one parallel pass. Then
    each round is published, by moving its folder into the topic, before its cursor is stored. Neither takes a Spark job,
    so thousands of rounds take seconds. Run again with the same ``out_dir`` after a stop, the job goes on at the round after the
    last stored cursor; a round that was published without its cursor is published anew in place of the first attempt.
    """
    out = _out(spark, out_dir, "drain-changelog")
    done_columns = ["round", "rows", "first_action_id", "last_action_id"]
    columns = ", ".join(f"{c} BIGINT" for c in done_columns)
    done = tables.read_if_present(spark, f"{out}/cursor_log", columns, "json")
    last = None if done is None else done.agg(F.max("round"), F.max("last_action_id")).first()
    finished, cursor = (last[0], last[1]) if last and last[0] else (0, cursor)

    log = CL.scan_changes_since(tables.changelog(spark, data_dir), cursor)
    base = TS.end_offsets(spark, f"{out}/topic", before=cursor)
    msgs = materialize(TS.changes_to_messages(log, CHANGE_TOPIC, TOPIC_PARTITIONS, base_offsets=base), "messages")
    cuts = ordering.cut_points(msgs, "action_id")

    def in_rounds(rows: DataFrame) -> DataFrame:
        ranked = ordering.number_rows(rows, "action_id", name="__rank", cuts=cuts)
        return ranked.withColumn("round", finished + F.ceil(F.col("__rank") / F.lit(batch_size)).cast("bigint"))

    staged = output_dir(spark, "rounds")
    ranked = in_rounds(msgs).select("round", *TS.TOPIC_COLUMNS).repartitionByRange("round", "partition", "offset")
    ranked.sortWithinPartitions("round", "partition", "offset").write.partitionBy("round").parquet(staged)
    rounds = in_rounds(msgs.select("action_id")).groupBy("round").agg(
        F.count(F.lit(1)).alias("rows"), F.min("action_id").alias("first"), F.max("action_id").alias("last")
    )
    for row in rounds.orderBy("round").toLocalIterator():
        TS.write_batch(f"{staged}/round={row['round']}", f"{out}/topic", cursor)
        write_text(spark, f"{out}/cursor_log/{row['round']}.json", json.dumps(dict(zip(done_columns, row))))
        cursor = row["last"]
    stored = tables.read_if_present(spark, f"{out}/cursor_log", columns, "json")
    return spark.createDataFrame([], columns) if stored is None else stored


# --------------------------------------------------------------- consuming


def routed_messages(
    messages: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES, need_sequence: bool = True
) -> DataFrame:
    """Routed messages with what the outputs need: outcome, detail and image, and texts only of refused ones."""
    routed = M.with_dlq_payload(M.route(M.decode_to_route(messages), rules, need_sequence))
    return routed.select(
        *M.POSITION_COLS, "timestamp", "outcome", "detail",
        *[F.when(F.col("outcome") == "quarantine", F.col(c)).alias(c) for c in ("key", "value")],
        F.when(F.col("outcome") == "dlq", F.col("payload")).alias("payload"),
        *[c for c in routed.columns if c.startswith("r_")],
    )


def write_refused_messages(routed: DataFrame, out: str, batch_id: int) -> None:
    """Write a batch's dead letters with their reason and its quarantined messages with their cause."""
    dlq = routed.where(F.col("outcome") == "dlq").select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
        F.lit(DLQ_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("detail").alias("reason"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.current_timestamp().alias("timestamp"),
    )
    TS.write_batch(dlq, f"{out}/dead_letters", batch_id)
    quarantine = routed.where(F.col("outcome") == "quarantine").select(
        *M.POSITION_COLS, "key", "value", F.col("detail").alias("cause")
    )
    TS.write_batch(quarantine, f"{out}/quarantine", batch_id)


def _consume(
    spark: SparkSession, messages: DataFrame, out: str, rules: spec.Rules = spec.DEFAULT_RULES, batch_id: int = 0
) -> DataFrame:
    """Route messages, write dead letters and quarantine, then the replica. Returns routed rows."""
    routed = materialize(routed_messages(messages, rules), "routed")
    write_refused_messages(routed, out, batch_id)
    state = M.latest_acting(routed)
    TS.write_table(state, f"{out}/state")
    replica = spark.read.parquet(f"{out}/state").where(F.col("action") != spec.DELETE_ACTION)
    TS.write_table(replica.select(*spec.TABLE_COLUMNS, "action_id"), f"{out}/replica")
    positions = routed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    positions.write.mode("overwrite").parquet(f"{out}/positions")
    return routed


def replicate_topic_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Consume both change topics into a replica, dead letters and quarantine."""
    out = _out(spark, out_dir, "replicate-topic")
    _consume(spark, tables.cdc_topic(spark, data_dir), out, rules)
    return spark.read.parquet(f"{out}/replica")


def publish_then_replicate_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, null_date_text: str | None = None
) -> DataFrame:
    """Publish the whole log to a topic, then replicate from that topic."""
    out = _out(spark, out_dir, "publish-then-replicate")
    log = tables.changelog(spark, data_dir)
    msgs = TS.changes_to_messages(log, CHANGE_TOPIC, TOPIC_PARTITIONS, null_date_text)
    TS.write_messages(msgs, f"{out}/topic")
    _consume(spark, TS.read_topic(spark, f"{out}/topic"), f"{out}/consumer")
    return spark.read.parquet(f"{out}/consumer/replica")


def replicate_with_none_dates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As publish-then-replicate, with NULL dates sent as the text 'None'."""
    return publish_then_replicate_job(spark, data_dir, out_dir, null_date_text="None")


def replay_producer_restart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the whole log twice (a restart that lost its cursor) and replicate.

    Returns dead letters written per reason; the replica equals the
    single-publish replica because the highest action_id wins per key.
    """
    out = _out(spark, out_dir, "replay-producer-restart")
    log = tables.changelog(spark, data_dir)
    topic_path = f"{out}/topic"
    TS.write_messages(TS.changes_to_messages(log, CHANGE_TOPIC, TOPIC_PARTITIONS), topic_path)
    base = materialize(TS.end_offsets(spark, topic_path), "end-offsets")
    again = TS.changes_to_messages(log, CHANGE_TOPIC, TOPIC_PARTITIONS, base_offsets=base)
    TS.write_messages(again, topic_path)
    _consume(spark, TS.read_topic(spark, topic_path), f"{out}/consumer")
    dead = TS.read_batches(spark, f"{out}/consumer/dead_letters")
    return dead.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("dead_letters"))


def write_dead_letters_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the topic's dead letters to a fresh output twice (a retry) and read them back."""
    out = _out(spark, out_dir, "write-dead-letters")
    routed = M.route(M.decode_to_route(tables.cdc_topic(spark, data_dir)))
    dlq = M.select_where(
        M.with_dlq_payload(routed),
        F.col("outcome") == "dlq",
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
        *M.POSITION_COLS,
    )
    dlq = materialize(dlq, "dead-letters")
    TS.write_batch(dlq, f"{out}/dead_letters", 0)
    TS.write_batch(dlq, f"{out}/dead_letters", 0)
    stored = TS.read_batches(spark, f"{out}/dead_letters")
    return stored.select(
        *M.POSITION_COLS,
        F.get_json_object(F.col("value").cast("string"), f"$.{spec.DLQ_REASON_FIELD}").alias("reason"),
    )


def quarantine_bad_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the topic's quarantined messages with their causes and read them back."""
    out = _out(spark, out_dir, "quarantine")
    q = M.quarantine_bad_records(tables.cdc_topic(spark, data_dir))
    return TS.write_table(q, f"{out}/quarantine")


def resume_from_committed_offsets_job(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "replica-loader",
    topics: tuple[str, ...] = (CHANGE_TOPIC, BACKFILL_TOPIC),
    out_dir: str | None = None,
) -> DataFrame:
    """Read what ``group_id`` has left, process it, then commit the next offsets."""
    out = _out(spark, out_dir, "resume-offsets")
    todo = TP.resume_from_committed_offsets(
        tables.cdc_topic(spark, data_dir), tables.consumer_offsets(spark, data_dir), group_id, list(topics)
    )
    written = TS.write_table(todo, f"{out}/read")
    TP.next_committed_offsets(written, group_id).write.mode("overwrite").parquet(f"{out}/commits")
    return written
