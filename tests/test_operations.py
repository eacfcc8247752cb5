"""Undoing, splitting, repartitioning and merging: against plain Python, reference SQL and their laws."""

from __future__ import annotations

import datetime as dt
import zlib
from collections import defaultdict

import pytest
from helpers import diff

from keyline import spec
from keyline.operators import repartition as RP
from keyline.operators import undo as UN

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
ABSENT = None


def _by_key(log):
    keys = defaultdict(list)
    for r in sorted(log.where("emp_id is not null").collect(), key=lambda r: r.action_id):
        keys[r.emp_id].append((r.action_id, (r.action or "").strip().lower(), tuple(r[c] for c in spec.ATTRS)))
    return keys


def _final(changes):
    _, action, image = changes[-1]
    return ABSENT if action == "delete" else image


def _undone(changes, faulty):
    """The row without the faulty changes, value by value, one change at a time."""
    now = ABSENT if changes[0][1] == "insert" else changes[0][2]
    present, values = now is not ABSENT, list(now or [None] * 5)
    for number, action, image in changes:
        after = ABSENT if action == "delete" else image
        if number not in faulty:
            if (now is ABSENT) != (after is ABSENT):
                present = after is not ABSENT
            if after is not ABSENT:
                values = [new if now is ABSENT or new != old else kept for new, old, kept in zip(after, now or after, values)]
        now = after
    return tuple(values) if present else ABSENT


def test_sound_values_survive_beside_faulty_ones(spark):
    day = dt.date(2008, 1, 1)
    rows = [
        (1, 7, "Ana", "Li", day, "Resby", 20000, "INSERT"), (2, 7, "Ana", "Li", day, "Oslo", 1, "UPDATE"), (3, 7, "Eva", "Li", day, "Oslo", 1, "UPDATE"),
        (4, 8, "Bo", "Ek", None, None, None, "DELETE"), (5, 9, "Cy", "Fo", None, None, None, " insert "), (6, None, "x", "x", None, None, 1, "INSERT"),
    ]
    log = spark.createDataFrame(rows, spec.CHANGELOG_DDL)
    undo = lambda *ids: {tuple(r) for r in UN.compensate(log, spark.createDataFrame([(i,) for i in ids], "action_id bigint")).collect()}
    assert undo(2, 4, 5, 6) == {
        (7, "UPDATE", "Eva", "Li", day, "Resby", 20000), (8, "INSERT", "Bo", "Ek", None, None, None), (9, "DELETE", "Cy", "Fo", None, None, None),
    }
    assert undo() == set()


def test_empty_partitions_have_positions(spark):
    messages = spark.createDataFrame([(b"1", b"{}", "t", 0, 5, None)], spec.TOPIC_DDL)
    offsets = spark.createDataFrame([("g", "t", 0, 6), ("g", "other", 0, 6), ("h", "t", 1, 3)], "group_id string, topic string, partition int, committed_offset bigint")
    place = zlib.crc32(b"1") % 3
    got = {tuple(r) for r in RP.move_positions(RP.repartition_messages(messages, 3), offsets, 3).collect()}
    assert got == {("g", "t", p, int(p == place), 0) for p in range(3)} | {("h", "t", p, 0, 0) for p in range(3)}


def _merge(base, a, b):
    """Merged rows and lost values, one employee at a time."""
    rows, lost, renamed = {}, set(), []
    for key in base.keys() | a.keys() | b.keys():
        o, x, y = base.get(key), a.get(key), b.get(key)
        if o is None:
            rows[key] = (x or y, "")
            if x and y and x != y:
                renamed.append(key)
        elif x and y:
            clash = [i for i in range(5) if x[i] != o[i] and y[i] != o[i] and x[i] != y[i]]
            rows[key] = (tuple(p if p != q else r for p, q, r in zip(x, o, y)), ",".join(spec.ATTRS[i] for i in clash))
            lost |= {(key, spec.ATTRS[i], None if y[i] is None else str(y[i])) for i in clash}
        elif (x or y) not in (None, o):
            rows[key] = (x or y, "deleted")
    top = max(base.keys() | a.keys() | b.keys())
    for n, key in enumerate(sorted(renamed), 1):
        rows[top + n] = (b[key], "emp_id")
        lost.add((top + n, "emp_id", str(key)))
    return {(key, *image, conflict) for key, (image, conflict) in rows.items()}, lost


def _table(df):
    return {r.emp_id: tuple(r[c] for c in spec.ATTRS) for r in df.collect()}
