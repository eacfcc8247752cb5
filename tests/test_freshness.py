"""Replica freshness and sequence gaps on hand-built logs and on the regular tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from helpers import diff, duck_rows, rows_of

from keyline.operators import changelog as CL
from keyline.operators import messages as M
from keyline.sources import tables

LOG_SCHEMA = "action_id bigint, emp_id bigint, first_name string, last_name string, dob date, city string, salary int, action string"


def _log(spark, rows):
    full = [(a, e, "Ana", "Lee", dt.date(2010, 1, 1), "Resby", 50000, act) for a, e, act in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_freshness_counts_changes_past_the_replica_position(spark):
    # Key 1 is hot: many changes, the replica holds one in the middle.
    rows = [(i, 1, "UPDATE") for i in range(1, 200, 2)]
    rows += [(10, 2, "INSERT"), (12, 2, "DELETE"), (14, 3, "INSERT"), (16, 3, "UPDATE")]
    # A rejected change (negative id) never counts.
    rows += [(18, -4, "INSERT")]
    log = _log(spark, rows)
    state = spark.createDataFrame([(1, 101), (2, 12), (5, 7)], "emp_id bigint, action_id bigint")
    got = {r["emp_id"]: (r["log_action_id"], r["replica_action_id"], r["changes_behind"])
           for r in CL.replica_freshness(log, state).collect()}
    hot_after = len([i for i in range(1, 200, 2) if i > 101])
    assert got == {
        1: (199, 101, hot_after),
        2: (12, 12, 0),
        3: (16, None, 2),
        5: (None, 7, 0),
    }


def test_sequence_gaps_on_a_repeated_and_unordered_log(spark):
    log = _log(spark, [(7, 1, "INSERT"), (1, 1, "INSERT"), (2, 2, "INSERT"), (2, 2, "INSERT"), (5, 3, "UPDATE"),
                       (6, 3, "UPDATE"), (12, 4, "INSERT")])
    got = sorted(tuple(r) for r in CL.sequence_gaps(log).collect())
    assert got == [(2, 5, 2), (7, 12, 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_freshness_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    state = M.latest_acting(M.route(M.decode(tables.cdc_topic(spark, path)))).select("emp_id", "action_id")
    scratch = tempfile.mkdtemp(prefix="keyline-freshness-")
    state_path = os.path.join(scratch, "replica_state")
    state.write.parquet(state_path)
    stored = spark.read.parquet(state_path)
    got = rows_of(CL.replica_freshness(tables.changelog(spark, path), stored))
    want = duck_rows(path, CL.REPLICA_FRESHNESS_SQL, {"replica_state": state_path})
    assert got == want, diff(got, want)
