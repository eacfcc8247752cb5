"""Late commits in the change log against a brute-force walk over the rows in file order."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keyline.operators import changelog as CL
from keyline.sources import tables


def _brute(action_ids, emp_ids):
    """(action_id, emp_id, position, max_prior, first_overtaking, waited) per late change."""
    out = Counter()
    seen = []
    for pos, (a, e) in enumerate(zip(action_ids, emp_ids), start=1):
        if a is None:
            continue
        earlier = [(p, b) for p, b in seen if b > a]
        if earlier:
            first = min(p for p, _ in earlier)
            top = max(b for _, b in seen)
            out[(a, e, pos, top, first, pos - first)] += 1
        seen.append((pos, a))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_late_commits_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    raw = pq.read_table(os.path.join(folder, "emp_changelog.parquet"), columns=["action_id", "emp_id"])
    expected = _brute(raw.column("action_id").to_pylist(), raw.column("emp_id").to_pylist())
    scanned = tables.read_in_scan_order(spark, folder, "emp_changelog")
    got = Counter(tuple(r) for r in CL.late_commits(scanned).collect())
    assert got == expected


@pytest.mark.parametrize("limit", [64 * 1024 * 1024, 0], ids=["broadcast", "shuffle-join"])
def test_scan_position_follows_files_then_rows(spark, tmp_path, limit):
    # Two made-up files of one table: positions run through the first file, then the second.
    # Row 3 has no action_id, row 4 repeats action 3 (not late against itself).
    import pyarrow as pa

    folder = tmp_path / "log.parquet"
    folder.mkdir()
    schema = pa.schema([("action_id", pa.int64()), ("emp_id", pa.int32())])
    pq.write_table(pa.table({"action_id": [1, 3, None, 3, 2], "emp_id": [10, 11, 12, 11, 13]}, schema), folder / "a.parquet")
    pq.write_table(pa.table({"action_id": [5, 4], "emp_id": [10, 14]}, schema), folder / "b.parquet")
    scanned = tables.read_in_scan_order(spark, str(tmp_path), "log", broadcast_limit_bytes=limit)
    order = [(r["scan_position"], r["action_id"]) for r in scanned.orderBy("scan_position").collect()]
    assert order == [(1, 1), (2, 3), (3, None), (4, 3), (5, 2), (6, 5), (7, 4)]
    late = sorted(tuple(r) for r in CL.late_commits(scanned).collect())
    assert late == [(2, 13, 5, 3, 2, 3), (4, 14, 7, 5, 6, 1)]
