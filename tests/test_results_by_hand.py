"""Jobs and reports whose results are worked out again row by row in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from brute_force import parse, route
from helpers import diff, rows_of

from keyline.plans import replication, reports, source_capture

ATTRIBUTES = ["first_name", "last_name", "dob", "city", "salary"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def table(spark, folder, name) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def text(raw) -> str | None:
    return None if raw is None else bytes(raw).decode("utf-8", errors="replace")


def same(found, expected) -> None:
    found, expected = rows_of(found), Counter(expected)
    assert found == expected, diff(found, expected)


def broken_rule(row) -> str | None:
    if row.emp_id is not None and row.emp_id < 0:
        return "negative emp_id"
    if row.salary is not None and row.salary <= 10000:
        return "salary <= 10000"
    if row.dob is not None and row.dob < dt.date(2007, 1, 1):
        return "dob < 2007-01-01"
    return None


# ------------------------------------------------------------------ seed file


def seed_line(line: str):
    """The six values of a line of the seed file, None if it is blank, or the reason it does not parse."""
    line = line.removesuffix("\r")
    if not line.strip():
        return None
    fields = [f.lstrip() or None for f in next(csv.reader([line], skipinitialspace=True))]
    if len(fields) != 6:
        return "field_count"
    emp_id, first, last, dob, city, salary = fields
    if not re.fullmatch("-?[0-9]+", emp_id or ""):
        return "bad_id"
    if dob is not None:
        found = re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", dob)
        try:
            dob = dt.date(int(found[3]), int(found[1]), int(found[2]))
        except (TypeError, ValueError):
            return "bad_date"
    if salary is not None and not (re.fullmatch("-?[0-9]+", salary) and -(2**31) <= int(salary) < 2**31):
        return "bad_salary"
    return int(emp_id), first, last, dob, city, None if salary is None else int(salary)


def seed_lines(spark, folder) -> list[tuple]:
    return [(r.line_no, seed_line(r.line)) for r in table(spark, folder, "roster_csv") if r.line_no and r.line is not None]


def test_seed_file(spark, folder, tmp_path):
    lines = seed_lines(spark, folder)
    parsed = [(n, *v) for n, v in lines if isinstance(v, tuple)]
    same(source_capture.load_seed_csv_job(spark, folder, str(tmp_path)), parsed)
    refused = spark.read.parquet(f"{tmp_path}/quarantine").select("line_no", "cause")
    same(refused, [(n, v) for n, v in lines if isinstance(v, str)])
    often = Counter(r[1] for r in parsed)
    same(spark.read.parquet(f"{tmp_path}/repeated_ids").select("emp_id", "lines"), [x for x in often.items() if x[1] > 1])


def test_seed_file_against_the_source_table(spark, sf001):
    first = {}
    for n, v in sorted((n, v) for n, v in seed_lines(spark, sf001) if isinstance(v, tuple)):
        first.setdefault(v[0], (n, v[1:]))
    base = {r.emp_id: tuple(r[c] for c in ATTRIBUTES) for r in table(spark, sf001, "staff_base")}
    expected = [(k, n, "absent" if k not in base else "same" if base[k] == v else "different") for k, (n, v) in first.items()]
    assert {"same", "different"} <= {e[2] for e in expected}
    same(source_capture.roster_vs_base_diff_query(spark, sf001), expected)


# ------------------------------------------------------------------ refused messages


def test_dead_letters_and_quarantine(spark, folder, tmp_path):
    messages = table(spark, folder, "cdc_topic")
    outcomes = [(m, *route(m.value)[:2]) for m in messages]
    dead = replication.write_dead_letters_job(spark, folder, str(tmp_path))
    same(dead, [(m.topic, m.partition, m.offset, why) for m, outcome, why in outcomes if outcome == "dlq"])
    stored = spark.read.parquet(f"{tmp_path}/dead_letters")
    assert stored.where("key is not null").count() == 0 < stored.count()
    refused = replication.quarantine_bad_records_job(spark, folder).select("topic", "partition", "offset", "key", "value", "cause")
    same(refused, [
        (m.topic, m.partition, m.offset, text(m.key), text(m.value), why) for m, outcome, why in outcomes if outcome == "quarantine"
    ])


def test_dead_letters_by_reason(spark, folder):
    groups = defaultdict(list)
    for m in table(spark, folder, "dlq_topic"):
        reason = (parse(m.value)[1] or {}).get("_dlq_reason")
        groups[reason if isinstance(reason, str) else None].append(m)
    times = {k: [m.timestamp for m in g if m.timestamp] for k, g in groups.items()}
    same(reports.dlq_reason_summary(spark, folder), [
        (k, len(g), len({bytes(m.value) for m in g if m.value is not None}), min(times[k], default=None), max(times[k], default=None))
        for k, g in groups.items()
    ])


def test_dead_letters_of_a_log_sent_twice(spark, sf001):
    failed = Counter(filter(None, map(broken_rule, table(spark, sf001, "emp_changelog"))))
    same(replication.replay_producer_restart_job(spark, sf001), [(reason, 2 * n) for reason, n in failed.items()])


# ------------------------------------------------------------------ reading and writing topics


@pytest.mark.parametrize("group", ["replica-loader", "audit-sink"])
def test_resumed_group_reads_from_its_offsets(spark, sf001, group, tmp_path):
    topics = (replication.CHANGE_TOPIC, replication.BACKFILL_TOPIC)
    start = {(r.topic, r.partition): r.committed_offset for r in table(spark, sf001, "consumer_offsets") if r.group_id == group}
    left = [
        (m.topic, m.partition, m.offset, text(m.key), text(m.value)) for m in table(spark, sf001, "cdc_topic")
        if m.topic in topics and m.offset >= start.get((m.topic, m.partition), 0)
    ]
    same(replication.resume_from_committed_offsets_job(spark, sf001, group, out_dir=str(tmp_path)), left)
    ends = {}
    for topic, partition, offset, *_ in left:
        ends[topic, partition] = max(offset + 1, ends.get((topic, partition), 0))
    same(spark.read.parquet(f"{tmp_path}/commits").select("topic", "partition", "committed_offset"), [(*k, v) for k, v in ends.items()])


def wire_row(row, no_date=None) -> dict:
    return {
        "action_id": row.action_id, "emp_id": row.emp_id, "emp_FN": row.first_name, "emp_LN": row.last_name,
        "emp_dob": row.dob.isoformat() if row.dob else no_date, "emp_city": row.city, "emp_salary": row.salary, "action": row.action,
    }


def test_encoded_messages_give_the_change_back(spark, folder):
    found = Counter((r.action_id, r.key, repr(sorted(json.loads(r.value).items()))) for r in reports.encode_messages(spark, folder).collect())
    changes = table(spark, folder, "emp_changelog")
    assert found == Counter((r.action_id, str(r.emp_id), repr(sorted(wire_row(r).items()))) for r in changes)


def test_replica_of_a_producer_that_writes_none(spark, sf001):
    latest = {}
    for row in sorted(table(spark, sf001, "emp_changelog"), key=lambda r: r.action_id):
        outcome, _, image = route(json.dumps(wire_row(row, "None")).encode())
        if outcome in ("upsert", "delete"):
            latest[row.emp_id] = image
    same(replication.replicate_with_none_dates_job(spark, sf001), filter(None, latest.values()))


def test_source_edits_reach_the_replica(spark, sf001):
    replica = {r.emp_id: tuple(r) for r in source_capture.bootstrap_replica_job(spark, sf001).collect()}
    for change in sorted(source_capture.capture_source_edits_job(spark, sf001).collect(), key=lambda r: r.edit_seq):
        if broken_rule(change):
            continue
        if change.action.strip().lower() == "delete":
            replica.pop(change.emp_id, None)
        else:
            replica[change.emp_id] = (change.emp_id, *[change[c] for c in ATTRIBUTES])
    same(source_capture.edits_to_replica_job(spark, sf001), replica.values())


# ------------------------------------------------------------------ reports over messages


def json_type(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    kinds = {int: "integer", str: "string", list: "array", dict: "object", type(None): "null"}
    return kinds.get(type(value), "number")


def test_fields_and_types_of_messages(spark, folder):
    found = Counter(
        (field, json_type(value)) for m in table(spark, folder, "cdc_topic") for field, value in (parse(m.value)[1] or {}).items()
    )
    same(reports.wire_schema_profile(spark, folder), [(*k, n) for k, n in found.items()])


def test_messages_overtaken_by_a_later_change(spark, sf001):
    highest, late = {}, []
    for m in sorted((m for m in table(spark, sf001, "cdc_topic") if m.key is not None), key=lambda m: m.offset):
        action_id = (parse(m.value)[1] or {}).get("action_id")
        if json_type(action_id) != "integer":
            continue
        key = m.topic, m.partition, bytes(m.key)
        if highest.get(key, action_id) > action_id:
            late.append((m.topic, m.partition, m.offset, action_id, highest[key]))
        highest[key] = max(action_id, highest.get(key, action_id))
    assert late
    same(reports.out_of_order_deliveries(spark, sf001), late)


def test_estimated_keys_per_hour(spark, sf001):
    hours = defaultdict(list)
    for m in table(spark, sf001, "cdc_topic"):
        hours[m.topic, m.timestamp.replace(minute=0, second=0, microsecond=0)].append(m.key)
    found = {(r.topic, r.hour): r for r in reports.approx_distinct_keys_per_hour(spark, sf001).collect()}
    assert found.keys() == hours.keys()
    for hour, keys in hours.items():
        exact = len({bytes(k) for k in keys if k is not None})
        assert found[hour].messages == len(keys) and abs(found[hour].approx_keys - exact) <= 0.05 * exact


def test_estimated_changes_per_key(spark, sf001):
    counts = sorted(Counter(r.emp_id for r in table(spark, sf001, "emp_changelog") if r.emp_id is not None).values())
    found = {r.q: r.changes for r in reports.approx_changes_per_key_quantiles(spark, sf001).collect()}
    assert found.keys() == {0.5, 0.9, 0.99, 1.0} and found[1.0] == counts[-1]
    for q, changes in found.items():
        below, upto = sum(c < changes for c in counts), sum(c <= changes for c in counts)
        assert changes in counts and below - 0.01 * len(counts) <= q * len(counts) <= upto + 0.01 * len(counts)
