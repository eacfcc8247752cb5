"""Jobs around a live system: what its producer sent, missed or delayed, and what must be erased.

Each job takes the folder of tables and an optional ``out_dir`` for what it writes; the tables
themselves are never changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import spec
from keyline.operators import changelog as CL
from keyline.operators import commits as CM
from keyline.operators import erasure as ER
from keyline.operators import live_topic as LT
from keyline.operators import quality as Q
from keyline.operators import sent_ids as SI
from keyline.plans.replication import _out, routed_messages, write_refused_messages
from keyline.session import materialize
from keyline.sources import tables
from keyline.sources import topic as TS
from keyline.sources.versions import VersionedTable
from keyline.streaming.jobs import publish_batch_handler


def city_required_rules() -> list[tuple[Column, str]]:
    """A stricter list to preview: ids and salaries as now, no birth-date rule, and a city is required."""
    return [
        (F.col("emp_id") < 0, "negative emp_id"),
        (F.col("salary") <= 10000, "salary <= 10000"),
        (F.col("city").isNull(), "missing city"),
    ]


def preview_rule_change(
    spark: SparkSession, data_dir: str, new_rules: Sequence[tuple[Column, str]] | None = None
) -> DataFrame:
    """Replica rows that a new rule list would add, remove or alter, and why."""
    return CL.preview_rule_change(tables.changelog(spark, data_dir), new_rules or city_required_rules())


def daily_headcount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and payroll per city at the end of every day with a commit."""
    return CM.daily_headcount_by_city(tables.changelog(spark, data_dir), tables.change_commits(spark, data_dir))


def capture_to_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long committed changes took to reach the live topic, per hour of commit."""
    published = LT.published_changes(tables.live_topic(spark, data_dir))
    return CM.capture_to_publish_latency(tables.change_commits(spark, data_dir), published)


def replicate_by_transaction_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Q.RuleSet = spec.DEFAULT_RULES
) -> DataFrame:
    """Build the replica from whole transactions; every change of a refused one becomes a dead letter."""
    out = _out(spark, out_dir, "replicate-by-transaction")
    judged = CM.judge_transactions(tables.changelog(spark, data_dir), tables.change_commits(spark, data_dir), rules)
    judged = materialize(judged, "judged-transactions")
    refused = judged.where(F.col("refused_by").isNotNull()).drop("action_norm")
    TS.write_batch(refused.withColumnRenamed("refused_by", "reason"), f"{out}/dead_letters", 0)
    return TS.write_table(CM.replica_of_whole_transactions(judged), f"{out}/replica")


def replicate_in_arrival_order_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Build the replica that a consumer without sequence checks leaves behind, with the newest change it saw."""
    out = _out(spark, out_dir, "arrival-order")
    routed = materialize(routed_messages(tables.live_topic(spark, data_dir), rules, need_sequence=False), "routed")
    write_refused_messages(routed, out, 0)
    return TS.write_table(LT.replica_in_arrival_order(LT.last_arrivals(routed)), f"{out}/replica")


def republish_missed_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send the changes the live producer missed, after the topic's present offsets, keys in their old partition.

    The new messages are written to ``out_dir/live_topic``, in the topic's own layout.
    """
    out = _out(spark, out_dir, "republish-missed")
    topic = tables.live_topic(spark, data_dir)
    missed = LT.missed_changes(tables.changelog(spark, data_dir), LT.published_changes(topic))
    missed = materialize(missed, "missed-changes")
    size = topic.agg(F.max("partition") + 1, F.max("topic")).first()
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("__base"))
    places = topic.groupBy(F.col("key").cast("string").alias("key_text")).agg(
        F.max_by("partition", F.struct("timestamp", "offset")).alias("__place")
    )
    msgs = TS.changes_to_messages(missed, size[1] or "", size[0] or 1, base_offsets=ends, places=places)
    msgs = materialize(msgs, "missed-messages")
    TS.write_messages(msgs, f"{out}/live_topic", mode="overwrite")
    return msgs.join(missed.select("action_id", "superseded"), "action_id").select(
        "action_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "superseded"
    )


class CommitPublisher:
    """Publishes changes as they are committed: each once, however late and under whatever number.

    A run is named by its number. Its messages are written before its sent numbers are remembered, so a run that was stopped
    in between replaces its own messages when it is repeated, and a finished run does nothing.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.sent = VersionedTable(spark, f"{out}/sent")
        self.publish = publish_batch_handler(spark, f"{out}/topic")

    def run(self, committed: DataFrame, number: int) -> None:
        """Send the changes of ``committed`` that no earlier run sent."""
        last = self.sent.current()
        if last is not None and last[0] >= number:
            return
        sent = None if last is None else last[1]
        todo = SI.unsent(committed, sent)
        self.publish(todo, number)
        self.sent.write(SI.bitmaps(todo, sent), number)


_FIRST_DAY = dt.date(1970, 1, 1)
#: The run after all days, for changes whose commit time is unknown.
_LAST_RUN = 10**9


def publish_late_commits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the log after the end of each day with commits, then what has no commit time.

    Returns each message with the day of its run, and whether an earlier run had sent a higher number. Run again with the same
    ``out_dir``, it goes on after the last finished run.
    """
    out = _out(spark, out_dir, "publish-commits")
    commits = tables.change_commits(spark, data_dir).groupBy("action_id").agg(F.min("committed_at").alias("committed_at"))
    day = F.datediff(F.to_date("committed_at"), F.lit(_FIRST_DAY)).cast("bigint")
    timed = tables.changelog(spark, data_dir).join(commits, "action_id", "left").withColumn("run", F.coalesce(day, F.lit(_LAST_RUN)))
    timed = materialize(timed.drop("committed_at"), "timed-changes", partition_by=["run"])
    publisher = CommitPublisher(spark, out)
    for row in timed.select("run").distinct().orderBy("run").collect():
        publisher.run(timed.where(F.col("run") <= row.run).drop("run"), row.run)

    topic = spark.read.parquet(f"{out}/topic").select(
        F.get_json_object(F.col("value").cast("string"), "$.action_id").cast("bigint").alias("action_id"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), F.col("batch").cast("bigint").alias("run"),
    )
    # One row per run.
    runs = topic.groupBy("run").agg(F.max("action_id").alias("top"))
    before = F.max("top").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = F.broadcast(runs.select("run", before.alias("highest")))
    return topic.join(runs, "run").select(
        "action_id", "key", "value", F.when(F.col("run") < _LAST_RUN, F.date_add(F.lit(_FIRST_DAY), F.col("run").cast("int"))).alias("run_day"),
        F.coalesce(F.col("action_id") < F.col("highest"), F.lit(False)).alias("late"),
    )


def erase_departed_staff_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every store that keeps changes without the employees who left; report what went.

    Nothing that is to be erased is written on the way: each store is read once for its
    cleaned copy and once, without its texts, for the counts.
    """
    out = _out(spark, out_dir, "erase-departed")
    leavers = materialize(ER.departed(tables.staff_base(spark, data_dir), tables.staff_now(spark, data_dir)), "departed")
    log = tables.changelog(spark, data_dir)
    owned = {"emp_changelog": log.withColumn("owner_1", F.col("emp_id")).withColumn("owner_2", F.lit(None).cast("bigint"))}
    for store in ("cdc_topic", "live_topic", "dlq_topic"):
        owned[store] = ER.message_owners(tables.read_table(spark, data_dir, store))
    report = None
    for store, records in owned.items():
        marked = ER.mark_owned(records, leavers)
        ER.without_owned(marked).write.mode("overwrite").parquet(f"{out}/{store}.parquet")
        removed = ER.removed_per_owner(marked, store)
        report = removed if report is None else report.unionByName(removed)
    return TS.write_table(report, f"{out}/removed")
