"""Reports over the change log and the replica: skew, sketches, profiles.

Every report is an aggregation with map-side partial aggregation, so a hot
key or a hot city costs one partial row per map task, not one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R
from keyline.operators.changelog import REPLICATE_CHANGELOG_SQL


def _scalar_count(df: DataFrame):
    """The row count of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def hot_keys_top_k(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most change rows, ties to the smaller id.

    Counting is a partial aggregation; the top-k is a distributed
    take-ordered (each task keeps ``k`` rows).
    """
    total = _scalar_count(changes)
    counts = changes.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes")
    )
    top = counts.orderBy(F.desc("changes"), F.asc("emp_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("emp_id"))).cast("int")
    return top.select(rank.alias("rank"), "emp_id", "changes", (F.col("changes") / total).alias("share"))


_MG_SCHEMA = "emp_id long, cnt long, total long"


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of the emp_id column (``capacity`` counters)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            vc = batch.loc[batch["known"], "emp_id"].value_counts()
            counters = counters.add(vc, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"emp_id": counters.index.astype("int64"), "cnt": counters.values.astype("int64")})
        yield out.assign(total=0)
        yield pd.DataFrame({"emp_id": pd.array([None], "Int64"), "cnt": [0], "total": [rows]})

    return run


def approx_hot_keys(changes: DataFrame, capacity: int = 2000, support: float = 0.01) -> DataFrame:
    """Heavy hitters in one pass with bounded memory per task.

    Each task keeps a Misra-Gries summary of ``capacity`` counters, which
    undercounts any key by at most n_task / (capacity + 1). Summing the
    summaries bounds the error by N / (capacity + 1). A key is reported when
    its estimate reaches ``support * N`` minus that bound, so every key at or
    above ``support`` is present and none far below it.
    """
    # Pandas would turn a batch of ids with NULLs into floats, which can't hold large ids.
    ids = changes.select(F.coalesce("emp_id", F.lit(0)).cast("long").alias("emp_id"), F.col("emp_id").isNotNull().alias("known"))
    summaries = ids.mapInPandas(_misra_gries(capacity), _MG_SCHEMA)
    merged = summaries.groupBy("emp_id").agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
    n = merged.where(F.col("emp_id").isNull()).select(F.sum("total")).scalar()
    threshold = n * F.lit(support - 1.0 / (capacity + 1))
    return merged.where(F.col("emp_id").isNotNull() & (F.col("cnt") >= threshold) & (F.col("cnt") > 0)).select(
        "emp_id", F.col("cnt").cast("bigint").alias("approx_changes")
    )


def approx_changes_per_key_quantiles(
    changes: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 1.0), accuracy: int = 10000
) -> DataFrame:
    """Quantiles of changes per key; rank error about K / ``accuracy``, exact maximum."""
    counts = changes.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.count(F.lit(1)).alias("c"))
    inner = [q for q in qs if q < 1.0]
    agg = counts.agg(
        F.percentile_approx("c", inner, accuracy).alias("p") if inner else F.array().alias("p"),
        F.max("c").alias("mx"),
    )
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].alias("changes")) for i, q in enumerate(inner)]
    if 1.0 in qs:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("changes")))
    return agg.select(F.inline(F.array(*pairs))).select(
        F.col("q").cast("double").alias("q"), F.col("changes").cast("bigint").alias("changes")
    )


def changelog_column_profile(changes: DataFrame) -> DataFrame:
    """Per change-log column: NULLs, exact distinct values and longest text.

    Columns are unpivoted to (column, value text) so the distinct count is one
    two-stage aggregation instead of eight separate distinct aggregates.
    """
    text_cols = set(spec.TEXT_ATTRS + ["action"])
    cols = spec.CHANGELOG_COLUMNS
    long_form = changes.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("v"),
                        (F.char_length(F.col(c)) if c in text_cols else F.lit(None).cast("int")).alias("chars"),
                    )
                    for c in cols
                ]
            )
        )
    )
    per_value = long_form.groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n"), F.max("chars").alias("chars")
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("v").cast("bigint").alias("distinct_values"),
        F.max("chars").cast("int").alias("max_chars"),
    )
    names = changes.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, ord int")
    return (
        F.broadcast(names)
        .join(prof, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            "max_chars",
        )
    )


def replica_city_summary(replica: DataFrame) -> DataFrame:
    """Employees per city (trimmed, case-folded), mean salary and birth-date range."""
    city_key = R.fold_city(F.col("city"))
    return replica.groupBy(city_key.alias("city_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.min("dob").alias("min_dob"),
        F.max("dob").alias("max_dob"),
    )


def replica_checksums(table: DataFrame, buckets: int = 64) -> DataFrame:
    """Per key bucket (emp_id mod ``buckets``): counts and order-free sums of the rows."""
    text_chars = sum(F.coalesce(F.char_length(F.col(c)), F.lit(0)).cast("bigint") for c in spec.TEXT_ATTRS)
    return table.groupBy(F.pmod(F.col("emp_id"), F.lit(buckets)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("emp_id").cast("bigint").alias("min_emp_id"),
        F.max("emp_id").cast("bigint").alias("max_emp_id"),
        F.sum(F.coalesce(F.col("salary").cast("bigint"), F.lit(0))).cast("bigint").alias("salary_sum"),
        F.sum(F.when(F.col("dob").isNull(), 1).otherwise(0)).cast("bigint").alias("null_dobs"),
        F.sum(text_chars).cast("bigint").alias("text_chars"),
        F.sum(F.coalesce(F.datediff(F.col("dob"), F.lit("1970-01-01").cast("date")), F.lit(0)).cast("bigint"))
        .cast("bigint")
        .alias("dob_days"),
    )




# Reference SQL (DuckDB dialect, tables registered as views under their names).
HOT_KEYS_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, emp_id) AS INTEGER) AS rank, emp_id, changes,
       changes / (SELECT count(*) FROM emp_changelog) AS share
FROM (SELECT emp_id, count(*) AS changes FROM emp_changelog WHERE emp_id IS NOT NULL GROUP BY emp_id) c
ORDER BY changes DESC, emp_id LIMIT 10
"""

CHANGELOG_COLUMN_PROFILE_SQL = """
SELECT 'action_id' AS column_name, count(*) - count(action_id) AS nulls, count(DISTINCT action_id) AS distinct_values, CAST(NULL AS INTEGER) AS max_chars FROM emp_changelog
UNION ALL SELECT 'emp_id', count(*) - count(emp_id), count(DISTINCT emp_id), NULL FROM emp_changelog
UNION ALL SELECT 'first_name', count(*) - count(first_name), count(DISTINCT first_name), max(length(first_name)) FROM emp_changelog
UNION ALL SELECT 'last_name', count(*) - count(last_name), count(DISTINCT last_name), max(length(last_name)) FROM emp_changelog
UNION ALL SELECT 'dob', count(*) - count(dob), count(DISTINCT dob), NULL FROM emp_changelog
UNION ALL SELECT 'city', count(*) - count(city), count(DISTINCT city), max(length(city)) FROM emp_changelog
UNION ALL SELECT 'salary', count(*) - count(salary), count(DISTINCT salary), NULL FROM emp_changelog
UNION ALL SELECT 'action', count(*) - count(action), count(DISTINCT action), max(length(action)) FROM emp_changelog
"""

REPLICA_CITY_SUMMARY_SQL = f"""
SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key, count(*) AS employees,
       avg(salary) AS avg_salary, min(dob) AS min_dob, max(dob) AS max_dob
FROM ({REPLICATE_CHANGELOG_SQL}) r GROUP BY 1
"""

REPLICA_CHECKSUMS_SQL = """
SELECT CAST(((emp_id % 64) + 64) % 64 AS INTEGER) AS bucket, count(*) AS rows,
       min(emp_id) AS min_emp_id, max(emp_id) AS max_emp_id,
       sum(coalesce(salary, 0)) AS salary_sum, count(*) FILTER (WHERE dob IS NULL) AS null_dobs,
       sum(coalesce(length(first_name), 0) + coalesce(length(last_name), 0) + coalesce(length(city), 0)) AS text_chars,
       sum(coalesce(dob - DATE '1970-01-01', 0)) AS dob_days
FROM staff_now GROUP BY 1
"""
