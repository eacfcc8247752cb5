"""Late arrivals per topic partition against a brute-force scan of the messages."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from brute_force import parse

from keyline.operators import topics as TP
from keyline.sources import tables

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _action_id(raw):
    status, doc = parse(raw)
    if status != "object":
        return None
    a = doc.get("action_id")
    if isinstance(a, int) and not isinstance(a, bool) and -(2**63) <= a < 2**63:
        return a
    return None


def _brute(rows):
    """(topic, partition, offset, action_id, max_prior, first_overtaking, depth) per late message."""
    by_part = defaultdict(list)
    for topic, partition, offset, value in rows:
        a = _action_id(value)
        if a is not None:
            by_part[(topic, partition)].append((offset, a))
    out = Counter()
    for (topic, partition), msgs in by_part.items():
        msgs.sort()
        for i, (offset, a) in enumerate(msgs):
            earlier = [(o, b) for o, b in msgs[:i] if b > a]
            if earlier:
                first = min(o for o, _ in earlier)
                top = max(b for _, b in earlier)
                out[(topic, partition, offset, a, top, first, offset - first)] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_late_arrivals_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = duckdb.connect().execute(
        f"select topic, partition, \"offset\", value from '{folder}/cdc_topic.parquet'"
    ).fetchall()
    got = Counter(tuple(r) for r in TP.late_arrival_depth(tables.cdc_topic(spark, folder)).collect())
    assert got == _brute(rows)


def test_late_arrivals_with_resent_copies(spark):
    # Made-up messages for the test: partition 0 carries a re-sent copy of action 3
    # (equal action_id, not late against itself) and two late commits.
    ids = [1, 2, 3, 3, 7, 4, 8, 5, 6, 9]
    ts = dt.datetime(2026, 1, 1)
    rows = [(b"k", f'{{"action_id": {a}}}'.encode(), "t", 0, off, ts) for off, a in enumerate(ids)]
    rows.append((b"k", b'{"action_id": 1.0}', "t", 0, 10, ts))
    rows.append((b"k", b'{"action_id": 2}', "t", 1, 0, ts))
    got = {r["offset"]: (r["action_id"], r["first_overtaking_offset"], r["depth"]) for r in
           TP.late_arrival_depth(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {5: (4, 4, 1), 7: (5, 4, 3), 8: (6, 4, 4)}
