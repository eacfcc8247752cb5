"""What publishing costs: shuffles for each message, and Spark jobs for each round."""

from __future__ import annotations

from keyline.plans import replication
from keyline.sources import tables, topic


def test_more_rounds_take_no_more_jobs(spark, sf001, tmp_path):
    log = tables.changelog(spark, sf001).orderBy("action_id").limit(400)
    log.write.parquet(tables.table_path(str(tmp_path), "emp_changelog"))

    def jobs(batch_size: int) -> int:
        group = f"rounds of {batch_size}"
        spark.sparkContext.setJobGroup(group, group)
        found = replication.drain_changelog_in_batches_job(spark, str(tmp_path), batch_size=batch_size, out_dir=str(tmp_path / str(batch_size)))
        assert found.count() == -(-log.count() // batch_size)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(10) <= jobs(200) + 10
    assert topic.read_topic(spark, f"{tmp_path}/10/topic").count() == log.count()


def test_messages_are_shuffled_once(spark, sf001):
    messages = topic.changes_to_messages(tables.changelog(spark, sf001).where("action_id % 10 < 2"), "t")
    plan = messages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
