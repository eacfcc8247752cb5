"""Jobs over the table folders, compared with SQL where it can state the result."""

from __future__ import annotations

import os
import zlib

import pytest
from helpers import diff, duck_rows, rows_of
from pyspark.sql import functions as F

from keyline.llm import filter_audit, jobs, source_divergence


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_equal_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = duck_rows(path, jobs.EXACT_DUPLICATES_SQL, {"documents": f"{path}/documents.parquet"})
    found = rows_of(jobs.mark_exact_duplicates(spark, path))
    assert found == expected, diff(found, expected)


def test_held_out_rows_follow_the_checksum(spark):
    held = {r.id: r.held for r in spark.range(200).select("id", jobs.held_out(F.col("id")).alias("held")).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(200)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.audit_filters, filter_audit.FILTER_AUDIT_SQL), (jobs.compare_sources, source_divergence.SOURCE_DIVERGENCE_SQL),
])
def test_audits_equal_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    expected = duck_rows(path, sql, {t: f"{path}/{t}.parquet" for t in ("documents", "labels")})
    found = rows_of(job(spark, path))
    assert found == expected, diff(found, expected)
