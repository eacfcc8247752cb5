"""The skew-safe ordering helpers against plain Python on skewed, built rows."""

from __future__ import annotations

import random

from keyline.operators import ordering


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(1, 3001):
        # One key holds about a third of all rows; NULL keys form one group.
        k = 1 if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else rnd.randint(2, 60))
        rows.append((i * 3, k, rnd.randint(0, 100) if rnd.random() < 0.8 else None))
    return rows


def test_number_rows_global_and_grouped(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "o long, k long, v long")
    out = ordering.number_rows(df, "o", name="pos", buckets=8)
    out = ordering.number_rows(out, "o", ["k"], name="kpos", buckets=8)
    got = {r["o"]: (r["pos"], r["kpos"]) for r in out.collect()}
    per_key = {}
    want = {}
    for pos, (o, k, _) in enumerate(sorted(rows), start=1):
        per_key[k] = per_key.get(k, 0) + 1
        want[o] = (pos, per_key[k])
    assert got == want


def test_prior_value_last_and_max(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "o long, k long, v long")
    last = ordering.prior_value(df, ["k"], "o", df["v"], "prev", buckets=8)
    mx = ordering.prior_value(df, ["k"], "o", df["v"], "pmax", kind="max", buckets=8)
    nxt = ordering.prior_value(df, ["k"], "o", df["v"], "next", reverse=True, buckets=8)
    got_last = {r["o"]: r["prev"] for r in last.collect()}
    got_max = {r["o"]: r["pmax"] for r in mx.collect()}
    got_next = {r["o"]: r["next"] for r in nxt.collect()}
    seen_last, seen_max = {}, {}
    want_last, want_max = {}, {}
    for o, k, v in sorted(rows):
        want_last[o] = seen_last.get(k)
        want_max[o] = seen_max.get(k)
        if v is not None:
            seen_last[k] = v
            seen_max[k] = v if seen_max.get(k) is None else max(seen_max[k], v)
    want_next, seen = {}, {}
    for o, k, v in sorted(rows, reverse=True):
        want_next[o] = seen.get(k)
        if v is not None:
            seen[k] = v
    assert got_last == want_last
    assert got_max == want_max
    assert got_next == want_next


def test_latest_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "o long, k long, v long")
    got = {r["k"]: (r["o"], r["v"]) for r in ordering.latest_per_key(df, ["k"], "o").collect()}
    want = {}
    for o, k, v in sorted(rows):
        want[k] = (o, v)
    assert got == want


def test_busy_keys_are_cut_into_ranges_and_others_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BUSY_ROWS", 60)  # key 1, the NULL keys and some others have more rows
    test_number_rows_global_and_grouped(spark)
    test_prior_value_last_and_max(spark)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_are_shuffled_once(spark):
    df = spark.createDataFrame(_rows(), "o long, k long, v long")
    assert _shuffles(ordering.prior_value(df, ["k"], "o", df["v"], "prev")) == 1
    assert _shuffles(ordering.number_rows(df, "o", ["k"])) == 1
