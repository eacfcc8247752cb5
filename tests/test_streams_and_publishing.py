"""Streams over single files and folders, repeated publishing, many ranges, and odd but valid JSON."""

from __future__ import annotations

import pytest
from helpers import diff, rows_of

from keyline.functions.json_inspect import inspect_text
from keyline.operators import messages as M
from keyline.operators import ordering, topics
from keyline.plans import replication, source_capture
from keyline.sources import tables, topic


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory) -> str:
    """The change topic and log stored as Spark writes them: folders of part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("cdc_topic", "emp_changelog"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(5).write.parquet(f"{root}/{name}.parquet")
    return root


def test_publishing_again_continues_offsets(spark, sf001, tmp_path):
    n = replication.publish_keyed_job(spark, sf001, out_dir=str(tmp_path)).count()
    twice = replication.publish_keyed_job(spark, sf001, out_dir=str(tmp_path))
    assert twice.count() == twice.select("partition", "offset").distinct().count() == 2 * n


def test_retried_publication_replaces_itself(spark, sf001, tmp_path):
    for _ in range(2):
        n = replication.publish_changelog_job(spark, sf001, out_dir=str(tmp_path)).count()
    written = topic.read_topic(spark, f"{tmp_path}/topic")
    assert written.count() == written.select("partition", "offset").distinct().count() == n


def test_thousands_of_ranges(spark):
    rows = spark.range(20_000).selectExpr("(id * 7919) % 20011 AS at")
    numbered = ordering.number_rows(rows, "at", buckets=5000).toPandas().sort_values("at")
    assert (numbered["n"].to_numpy() == range(1, 20_001)).all()


def test_valid_json_that_text_columns_cannot_hold(spark):
    # Made-up messages: half a character pair, and a number beyond the double range.
    values = ['{"emp_FN":"\\ud800","emp_id":-1}', '{"emp_id":-1,"x":1e400}', '{"\\udfff":1,"emp_id":-1}', '{"emp_id":-1,"_dlq_reason":"\\ud9aa"}']
    rows = [(b"k", v.encode(), "t", 0, i, None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    routed = M.route(M.decode(messages)).select("outcome", "detail").collect()
    assert [tuple(r) for r in routed] == [("dlq", "negative emp_id")] * 4
    assert dict(inspect_text('{"a":-1e999}')["types"]) == {"a": "number"}


def test_drain_resumes_after_the_last_stored_cursor(spark, sf001, tmp_path, monkeypatch):
    whole = rows_of(replication.drain_changelog_in_batches_job(spark, sf001, batch_size=5000))
    assert sorted(r[:2] for r in whole) == [(1, 5000), (2, 5000), (3, 5000), (4, 1000)]

    write, seen = topic.write_batch, []

    def stop_after_third(df, root, batch_id):
        write(df, root, batch_id)
        seen.append(batch_id)
        if len(seen) == 3:
            raise RuntimeError("stopped for this test after publishing, before the cursor")

    monkeypatch.setattr(topic, "write_batch", stop_after_third)
    with pytest.raises(RuntimeError, match="stopped for this test"):
        replication.drain_changelog_in_batches_job(spark, sf001, batch_size=5000, out_dir=str(tmp_path))
    assert rows_of(replication.drain_changelog_in_batches_job(spark, sf001, batch_size=5000, out_dir=str(tmp_path))) == whole
    sent = topic.read_topic(spark, f"{tmp_path}/topic")
    assert sent.count() == sent.select("partition", "offset").distinct().count() == 16000
    assert sum(r[0] + 1 for r in sent.groupBy("partition").agg({"offset": "max"}).select("max(offset)").collect()) == 16000


def test_captures_in_a_row_continue_the_log(spark, sf001, tmp_path):
    first = source_capture.sequence_changes_job(spark, sf001, str(tmp_path))
    second = source_capture.sequence_changes_job(spark, sf001, str(tmp_path))
    assert second.agg({"action_id": "min"}).first()[0] == first.agg({"action_id": "max"}).first()[0] + 1
    log = tables.changelog(spark, sf001, also_in=str(tmp_path))
    assert log.count() == log.select("action_id").distinct().count() == 16000 + 2 * first.count()


def test_key_changes_name_the_stale_key(spark, sf001):
    moved = source_capture.detect_key_changes_query(spark, sf001)
    assert moved.where("old_emp_id is null or old_emp_id = new_emp_id").count() == 0 < moved.count()


def test_empty_dead_letters_are_quarantined(spark):
    rows = [(v, "t", 0, i) for i, v in enumerate([None, b"", b"{}"])]
    entries = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    outcomes = {r.offset: (r.outcome, r.detail) for r in topics.replay_dead_letters(entries).collect()}
    assert outcomes[0] == outcomes[1] == ("quarantine", "malformed_json")
    assert outcomes[2] == ("quarantine", "null_key")
