"""Jobs around the live producer: against reference SQL, against plain Python, and by their laws."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from helpers import diff, duck_rows, rows_of
from pyspark.sql import functions as F

from keyline.operators import changelog as CL
from keyline.operators import commits as CM
from keyline.operators import erasure as ER
from keyline.operators import live_topic as LT
from keyline.operators import messages as M
from keyline.plans import live
from keyline.sources import tables
from keyline.sources import topic as TS

CASES = {
    "replicate_by_transaction": (live.replicate_by_transaction_job, CM.REPLICATE_BY_TRANSACTION_SQL),
    "daily_headcount_by_city": (live.daily_headcount_by_city, CM.DAILY_HEADCOUNT_BY_CITY_SQL),
    "capture_to_publish_latency": (live.capture_to_publish_latency, CM.CAPTURE_TO_PUBLISH_LATENCY_SQL),
    "preview_rule_change": (live.preview_rule_change, CL.PREVIEW_RULE_CHANGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, f"{data_root}/{folder}"))
    want = duck_rows(f"{data_root}/{folder}", sql)
    assert got and got == want, diff(got, want)


def test_present_rules_as_a_list_change_nothing(spark, sf001):
    same = [
        (F.col("emp_id") < 0, "negative emp_id"),
        (F.col("salary") <= 10000, "salary <= 10000"),
        (F.col("dob") < "2007-01-01", "dob < 2007-01-01"),
    ]
    assert live.preview_rule_change(spark, sf001, same).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_arrival_wins(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    routed = M.route(M.decode(tables.live_topic(spark, path)), need_sequence=False).where(
        F.col("outcome").isin("delete", "upsert") & F.col("r_emp_id").isNotNull()
    )
    last, newest = {}, {}
    for r in routed.select("offset", "timestamp", "partition", "topic", "outcome", "r_emp_id", "r_action_id").collect():
        last[r.r_emp_id] = max(last.get(r.r_emp_id, ()), tuple(r))
        newest[r.r_emp_id] = max(newest.get(r.r_emp_id, -1), r.r_action_id if r.r_action_id is not None else -1)
    want = {k: (v[6], newest[k]) for k, v in last.items() if v[4] == "upsert"}
    got = live.replicate_in_arrival_order_job(spark, path).collect()
    assert {r.emp_id: (r.action_id, r.newest_action_id) for r in got} == want
    assert any(r.newest_action_id > r.action_id for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_changes_are_sent_once(spark, data_root, folder, tmp_path):
    path = f"{data_root}/{folder}"
    got = live.republish_missed_changes_job(spark, path, str(tmp_path)).collect()
    assert Counter((r.action_id, r.key, r.superseded) for r in got) == duck_rows(path, LT.MISSED_CHANGES_SQL)
    assert got and all(json.loads(r.value)["action_id"] == r.action_id for r in got)

    before = tables.live_topic(spark, path)
    added = TS.read_topic(spark, f"{tmp_path}/live_topic")
    both = before.unionByName(added)
    assert LT.missed_changes(tables.changelog(spark, path), LT.published_changes(both)).count() == 0
    assert both.groupBy("partition", "offset").count().where("count > 1").count() == 0
    ends = {r[0]: r[1] for r in before.groupBy("partition").agg(F.max("offset")).collect()}
    assert all(r.offset > ends[r.partition] for r in added.collect())
    places = before.select(F.coalesce("key", F.lit(b"")).alias("key"), "partition").distinct()
    known = added.join(places.select("key").distinct(), "key", "left_semi")
    assert known.join(places, ["key", "partition"], "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nothing_of_leavers_remains(spark, data_root, folder, tmp_path):
    path = f"{data_root}/{folder}"
    report = live.erase_departed_staff_job(spark, path, str(tmp_path))
    got = rows_of(report.where("store in ('emp_changelog', 'live_topic')"))
    want = duck_rows(path, ER.ERASE_DEPARTED_STAFF_SQL)
    assert got and got == want, diff(got, want)
    leavers = ER.departed(tables.staff_base(spark, path), tables.staff_now(spark, path))
    for store in ("cdc_topic", "live_topic", "dlq_topic"):
        before, after = tables.read_table(spark, path, store), tables.read_table(spark, str(tmp_path), store)
        assert after.exceptAll(before).count() == 0
        marked = ER.mark_owned(ER.message_owners(after), leavers)
        assert ER.removed_per_owner(marked, store).count() == 0
        removed = ER.mark_owned(ER.message_owners(before), leavers).where("owner_1 is not null or owner_2 is not null")
        assert before.count() - after.count() == removed.count()
