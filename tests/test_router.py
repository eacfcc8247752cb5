"""Message routing against a row-at-a-time Python form of the consumer's rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import duckdb
import pytest
from brute_force import route as brute_route
from helpers import rows_of

from keyline import spec
from keyline.functions.json_inspect import inspect_text, scan
from keyline.operators import messages as M
from keyline.operators import topics as TP
from keyline.sources import tables

# Made-up message values for the test, one per edge of the routing rules.
EDGE_VALUES = [
    None,
    b"",
    b" ",
    b"{bad",
    b"{'emp_id':1}",
    b'[{"emp_id":1}]',
    b"null",
    b'{"emp_id":1} trailing',
    b'{"emp_id":1,"emp_id":-3,"action_id":1}',
    b'{"emp_id":-1,"action":7}',
    b'{"emp_id":1,"action":"\\t DeLeTe\\n","action_id":2}',
    b'{"emp_id":1,"action":"TRUNCATE","action_id":3}',
    b'{"emp_id":"7","emp_salary":" 20000 ","action_id":4}',
    b'{"emp_id":1,"EMP_SALARY":3,"action_id":5}',
    b'{"emp_id":1,"emp_FN":"A\xffB","action_id":6}',
    b'{"emp_id":1,"emp_salary":10000.9}',
    b'{"emp_id":1,"emp_salary":"10000.9"}',
    b'{"emp_id":1,"emp_salary":true}',
    b'{"emp_id":-1,"emp_salary":"x"}',
    b'{"emp_id":"x","emp_salary":1}',
    b'{"emp_id":1,"emp_dob":"12/25/2010"}',
    b'{"emp_id":-1,"x":[1],"_dlq_reason":"old"}',
    b'{"emp_id":1,"emp_dob":"None","action_id":7}',
    b'{"emp_id":1,"emp_dob":"None","action":"DELETE","action_id":8}',
    b'{"emp_id":1,"emp_dob":"","action_id":9}',
    b"{}",
    b'{"action":"DELETE","action_id":10}',
    b'{"emp_id":1,"emp_salary":3000000000,"action_id":11}',
    b'{"emp_id":1,"emp_city":"' + b"x" * 101 + b'","action_id":12}',
    b'{"emp_id":1,"emp_salary":20000.0,"action_id":13}',
    b'{"emp_id":1,"emp_dob":"2010-02-30","action_id":14}',
    b'{"emp_id":1,"action":0,"action_id":15}',
    b'{"emp_id":1,"action":[],"action_id":16}',
    b'{"emp_id":1,"action":{"a":1},"action_id":17}',
    b'{"emp_id":1,"emp_salary":1e5,"action_id":18}',
    b'{"emp_id":1,"action_id":19.0}',
    b'{"emp_id":NaN,"action_id":20}',
    b'{"emp_id":1,"emp_dob":20061231,"action_id":21}',
    b'{"emp_id":1,"emp_dob":true,"action_id":22}',
]


def _topic(spark, values):
    rows = [(b"k", v, "t", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, spec.TOPIC_DDL)


def test_edge_messages_match_python_rules(spark):
    got = {r["offset"]: (r["outcome"], r["detail"]) for r in M.route_events(_topic(spark, EDGE_VALUES)).collect()}
    want = {i: brute_route(v)[:2] for i, v in enumerate(EDGE_VALUES)}
    assert got == want


def test_usual_messages_are_routed_without_a_variant(spark):
    # Made up for the test: two messages in the usual form, then every edge value.
    usual = [
        b'{"action_id": 1, "emp_id": 5, "emp_FN": "A", "emp_LN": null, "emp_dob": "2010-01-02", "emp_salary": 20000, "action": "INSERT"}',
        b'{"action_id": 2, "emp_id": -5, "emp_FN": "\\u00fc", "emp_dob": null, "emp_city": "B", "action": " Delete "}',
    ]
    topic = _topic(spark, usual + EDGE_VALUES)
    read = M.decode_to_route(topic)
    assert read.where("offset < 2 AND __v IS NULL AND __status = 'object'").count() == 2
    columns = ["offset", "outcome", "detail", "payload", "r_action_id", "r_emp_id", "r_first_name", "r_last_name", "r_dob", "r_city", "r_salary"]
    got, want = (M.with_dlq_payload(M.route(d)).select(columns).orderBy("offset").collect() for d in (read, M.decode(topic)))
    assert got == want


def test_documented_outcomes(spark):
    got = {r["offset"]: (r["outcome"], r["detail"]) for r in M.route_events(_topic(spark, EDGE_VALUES)).collect()}
    assert got[0] == ("skip", "")
    assert got[2] == ("quarantine", "malformed_json")
    assert got[7] == ("quarantine", "malformed_json")
    assert got[8] == ("dlq", "negative emp_id")
    assert got[9] == ("quarantine", "bad_action")
    assert got[10] == ("delete", "")
    assert got[15] == ("dlq", "salary <= 10000")
    assert got[16] == ("dlq", "validation exception: emp_salary")
    assert got[19] == ("dlq", "validation exception: emp_id")
    assert got[22] == ("quarantine", "bad_date")
    assert got[23] == ("delete", "")
    assert got[25] == ("quarantine", "null_key")
    assert got[27] == ("quarantine", "bad_integer")
    assert got[28] == ("quarantine", "too_long")
    assert got[29] == ("quarantine", "bad_integer")
    assert got[35] == ("quarantine", "missing_sequence")
    assert got[36] == ("quarantine", "malformed_json")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_routing_matches_python_rules(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in M.route_events(tables.cdc_topic(spark, path)).collect()}
    con = duckdb.connect()
    rows = con.execute(f"select topic, partition, \"offset\", value from '{path}/cdc_topic.parquet'").fetchall()
    want = {(t, p, o): brute_route(v)[:2] for t, p, o, v in rows}
    assert got == want


def _delete_key(doc):
    k = doc.get("emp_id")
    if isinstance(k, str) and k.strip().lstrip("+-").isdigit():
        return int(k.strip())
    if isinstance(k, float) and k.is_integer():
        return int(k)
    if not isinstance(k, int) or isinstance(k, bool):
        return None
    return k


def _python_replica(entries):
    """Replica rows from (value, route kwargs, preference, timestamp, offset, tag) entries.

    The highest (action_id, preference, timestamp, offset) per key wins; deletes drop the key.
    """
    best = {}
    for v, kwargs, prefer, ts, o, tag in entries:
        outcome, _, image = brute_route(v, **kwargs)
        if outcome not in ("delete", "upsert"):
            continue
        doc = json.loads(v.decode("utf-8", "replace"))
        if outcome == "delete":
            k = _delete_key(doc)
            if k is None:
                continue
            order = (doc["action_id"], prefer, ts, o)
            if k not in best or order > best[k][0]:
                best[k] = (order, None)
        else:
            order = (image[-1], prefer, ts, o)
            if image[0] not in best or order > best[image[0]][0]:
                best[image[0]] = (order, image + tag)
    return {img for _, img in best.values() if img is not None}


def _topic_rows(folder, table):
    return duckdb.connect().execute(
        f"select topic, partition, \"offset\", timestamp, value from '{folder}/{table}.parquet'"
    ).fetchall()


def test_replica_from_topic_matches_python(spark, sf001):
    entries = [(v, {}, 0, ts, o, ()) for t, p, o, ts, v in _topic_rows(sf001, "cdc_topic")]
    want = _python_replica(entries)
    got = {tuple(r) for r in M.replicate_topic(tables.cdc_topic(spark, sf001)).collect()}
    assert got == want


@pytest.mark.parametrize("floor,cutoff", [(10000, "2007-01-01"), (5000, "1990-01-01"), (0, "1900-01-01")])
def test_merged_dead_letters_match_python(spark, data_root, floor, cutoff):
    # Both the regular tables and the copy with NULLs, repeated rows and repeated keys.
    for folder in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")):
        relaxed = {"salary_floor": floor, "cutoff": cutoff, "drop_reason": True}
        entries = [(v, {}, 1, ts, o, ("topic",)) for t, p, o, ts, v in _topic_rows(folder, "cdc_topic")]
        entries += [(v, relaxed, 0, ts, o, ("dead_letter",)) for t, p, o, ts, v in _topic_rows(folder, "dlq_topic")]
        want = _python_replica(entries)
        rules = spec.Rules(salary_floor=floor, dob_cutoff=cutoff)
        merged = TP.merge_passing_dead_letters(tables.cdc_topic(spark, folder), tables.dlq_topic(spark, folder), rules)
        got = {tuple(r) for r in merged.collect()}
        assert got == want


def test_merged_dead_letters_keep_topic_order(spark):
    # Made-up messages for the test: key 7 has a rejected change 5 in the dead letters,
    # key 8 a later topic change that must win over its older dead letter.
    def msg(off, body):
        return (b"k", body.encode(), "hr.staff.cdc", 0, off, dt.datetime(2026, 1, 1, 0, 0, off))

    def dead(off, body):
        return (None, body.encode(), "hr.staff.cdc.dlq", 0, off, dt.datetime(2026, 1, 2, 0, 0, off))

    row = '{{"action_id": {a}, "emp_id": {e}, "emp_FN": "A", "emp_LN": "B", "emp_dob": "2010-01-01", "emp_city": "C", "emp_salary": {s}, "action": "{act}"}}'
    topic = [
        msg(0, row.format(a=1, e=7, s=50000, act="INSERT")),
        msg(1, row.format(a=9, e=8, s=60000, act="UPDATE")),
    ]
    letters = [
        dead(0, row.format(a=5, e=7, s=8000, act="UPDATE")[:-1] + ', "_dlq_reason": "salary <= 10000"}'),
        dead(1, row.format(a=4, e=8, s=8000, act="UPDATE")[:-1] + ', "_dlq_reason": "salary <= 10000"}'),
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    merged = TP.merge_passing_dead_letters(
        spark.createDataFrame(topic, schema), spark.createDataFrame(letters, schema), spec.Rules(salary_floor=5000)
    )
    got = {r["emp_id"]: (r["action_id"], r["salary"], r["source"]) for r in merged.collect()}
    assert got == {7: (5, 8000, "dead_letter"), 8: (9, 60000, "topic")}


@pytest.mark.parametrize("floor,cutoff", [(10000, "2007-01-01"), (5000, "1990-01-01")])
def test_replayed_dead_letters_match_python(spark, sf001, floor, cutoff):
    rules = spec.Rules(salary_floor=floor, dob_cutoff=cutoff)
    got = {(r[0], r[1]): (r[3], r[4]) for r in TP.replay_dead_letters(tables.dlq_topic(spark, sf001), rules).collect()}
    rows = duckdb.connect().execute(f"select partition, \"offset\", value from '{sf001}/dlq_topic.parquet'").fetchall()
    want = {(p, o): brute_route(v, floor, cutoff, drop_reason=True)[:2] for p, o, v in rows}
    assert got == want


def test_dead_letter_payload_keeps_fields_and_sets_reason(spark):

    vals = [b'{"emp_id":-1,"x":[1],"_dlq_reason":"old"}', b'{"emp_id":1,"emp_salary":5}']
    out = M.annotate_dead_letters(_topic(spark, vals)).orderBy("offset").collect()
    assert json.loads(out[0]["payload"]) == {"emp_id": -1, "x": [1], "_dlq_reason": "negative emp_id"}
    assert json.loads(out[1]["payload"]) == {"emp_id": 1, "emp_salary": 5, "_dlq_reason": "salary <= 10000"}


def test_inspect_types():
    found = inspect_text('{"a":1,"b":1.0,"c":"x","d":null,"e":[],"f":{},"g":true,"_dlq_reason":"r"}')
    status, body, reason, types = found["status"], found["body"], found["dlq_reason"], dict(found["types"])
    assert status == "object" and reason == "r"
    assert types == {
        "a": "integer", "b": "number", "c": "string", "d": "null", "e": "array", "f": "object",
        "g": "boolean", "_dlq_reason": "string",
    }
    assert "_dlq_reason" not in body


def test_scanner_accepts_what_strict_json_is():
    # Made-up texts from random pieces, judged by Python's own parser.
    pieces = ['{', '}', '[', ']', ',', ',', ':', '"a"', '"b\\n"', '1', '-0', '01', '1.5', '1e9', '.5', 'true', 'null', 'nul', ' ', '\n', '"', '\\', '"\\ud800"']
    r, valid = random.Random(1), 0
    for _ in range(30_000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(1, 9)))
        try:
            json.loads(text)
            expected = True
        except ValueError:
            expected = False
        assert (scan(text) is not None) == expected, text
        valid += expected
    assert valid > 1000


def test_any_valid_json_is_routed_by_its_own_fields(spark):
    # Made-up messages whose other fields are more than common parsers take.
    image = '"emp_id":%s,"emp_salary":20000,"action_id":5,"emp_FN":"A","x":%s}'
    extras = ["9" * 2000, "9" * 5000, "[" * 1200 + "]" * 1200, "[" * 20000 + "]" * 20000, "1e400", '"\\ud800"', "12345678901234567890", '{"a":1,"a":2}', '"  _dlq_reason "']
    values = ["{" + image % (i, x) for x in extras for i in (1, -1)]
    got = {r["offset"]: (r["outcome"], r["detail"]) for r in M.route_events(_topic(spark, [v.encode() for v in values])).collect()}
    assert got == {i: ("dlq", "negative emp_id") if i % 2 else ("upsert", "") for i in range(len(values))}
    assert {r.status for r in M.decode_messages(_topic(spark, [v.encode() for v in values])).collect()} == {"object"}
    # Fields keep their text, so that no value changes on the way to the dead letters.
    payloads = {r.offset: r.payload for r in M.annotate_dead_letters(_topic(spark, [v.encode() for v in values])).collect()}
    assert all(payloads[i].replace(" ", "") == (values[i][:-1] + ',"_dlq_reason":"negative emp_id"}').replace(" ", "") for i in range(1, len(values), 2))
    numbers = ["1" + "0" * 3000, "-" + "1" * 2000, "20061231" + "0" * 50]
    sent = [b'{"emp_id":%s,"action_id":1}' % n.encode() for n in numbers[:2]] + [b'{"emp_id":1,"emp_dob":%s}' % numbers[2].encode()]
    assert [r.detail for r in M.route_events(_topic(spark, sent)).orderBy("offset").collect()] == ["bad_integer", "negative emp_id", "dob < 2007-01-01"]


def test_earlier_reason_is_replaced_wherever_it_stands(spark):
    values = ['{"_dlq_reason":"old","emp_id":-1}', '{"emp_id":-1.5,"_dlq_reason":{"a":1.0}}', ' { "emp_id":-1 , "_dlq_reason":null } ', '{"\\u005fdlq_reason":"old","emp_id":-1}']
    got = [json.loads(r.payload, object_pairs_hook=list) for r in M.annotate_dead_letters(_topic(spark, [v.encode() for v in values])).orderBy("offset").collect()]
    assert got == [[("emp_id", i), ("_dlq_reason", "negative emp_id")] for i in (-1, -1.5, -1, -1)]


def test_normalize_events(spark):
    vals = [
        b'{"emp_id":" 7 ","emp_salary":10000.9,"action":" Update "}',
        b'{"emp_id":true,"emp_salary":"x"}',
        b'{"emp_id":[1],"emp_salary":"x"}',
        b'{"emp_id":-2.5,"action":false}',
    ]
    got = {r["offset"]: (r["action"], r["emp_id"], r["salary"], r["coerce_error"]) for r in M.normalize_events(_topic(spark, vals)).collect()}
    assert got == {
        0: ("update", 7, 10000, None),
        1: ("", 1, None, "emp_salary"),
        2: ("", None, None, "emp_id"),
        3: ("", -2, None, None),
    }


def test_project_from_wire_keeps_raw_values(spark):

    out = M.project_from_wire(_topic(spark, [b'{"emp_id":"7","emp_FN":"Ana","EMP_SALARY":3,"action":null}'])).first()
    assert json.loads(out["emp_id"]) == "7"
    assert json.loads(out["first_name"]) == "Ana"
    assert out["salary"] is None
    assert json.loads(out["action"]) is None
    assert rows_of(M.decode_messages(_topic(spark, [b"[1]"]))) == rows_of(
        spark.createDataFrame([("t", 0, 0, "[1]", "not_an_object")], "topic string, partition int, offset bigint, text string, status string")
    )
