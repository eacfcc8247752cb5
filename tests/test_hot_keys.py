"""Keys with many changes, found with bounded memory."""

from __future__ import annotations

from keyline.operators import profile


def test_hot_keys_keep_large_ids_beside_missing_ones(spark):
    """Ids near 2**63 would lose digits as floats."""
    hot = (1 << 63) - 1
    rows = [(hot,)] * 60 + [(hot - 1,)] * 30 + [(None,)] * 10 + [(i,) for i in range(20)]
    changes = spark.createDataFrame(rows, "emp_id long").repartition(3)
    assert {r.emp_id for r in profile.approx_hot_keys(changes, support=0.2).collect()} == {hot, hot - 1}
