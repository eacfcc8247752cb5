"""Streams stopped at any write, endless streams in bounded space, and publishing from any cursor."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import shutil

import pytest
from pyspark.sql import functions as F
from keyline.operators import changelog as CL
from keyline.plans import replication
from keyline.sources import tables, topic

BORN = dt.date(2010, 1, 1)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Batches of a few rows need no eight tasks each."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _log(first: int, n: int) -> list[tuple]:
    """Made-up changes: employees in turn, every seventh change deletes, every fifth breaks the salary rule."""
    return [
        (i, i % 9, f"N{i}", "L", BORN, "C", 5 if i % 5 == 0 else 20000 + i, "DELETE" if i % 7 == 0 else "UPDATE") for i in range(first, first + n)
    ]


def test_publishing_from_any_cursor_doubles_no_position(spark, sf001, tmp_path):
    tables_dir, out = str(tmp_path / "tables"), str(tmp_path / "out")
    log = tables.changelog(spark, sf001).where("action_id % 10 = 0")
    middle = CL.lower_median(log)
    n = log.count()
    publish = lambda cursor: replication.publish_changelog_job(spark, tables_dir, cursor, out).count()
    path = tables.table_path(tables_dir, "emp_changelog")
    log.where(F.col("action_id") <= middle).write.parquet(path)
    first = publish(0)
    log.where(F.col("action_id") > middle).write.mode("append").parquet(path)
    assert (first + publish(middle), publish(0)) == (n, n)
    sent = topic.read_topic(spark, f"{out}/topic")
    assert sent.count() == sent.select("partition", "offset").distinct().count() == n + (n - first)
    assert sent.select("value").distinct().count() == n
