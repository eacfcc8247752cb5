"""Readers for the tables the jobs consume, each with a fixed schema.

Each reader selects the declared columns only, so the Parquet scan reads
nothing else, and casts to the declared types so that downstream code never
depends on how a file happened to be written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import spec

_SCHEMAS = {
    "staff_base": spec.TABLE_DDL,
    "staff_now": spec.TABLE_DDL,
    "staff_edits": (
        "edit_seq BIGINT, op STRING, emp_id BIGINT, new_emp_id BIGINT, first_name STRING, "
        "last_name STRING, dob DATE, city STRING, salary INT"
    ),
    "emp_changelog": spec.CHANGELOG_DDL,
    "cdc_topic": spec.TOPIC_DDL,
    "dlq_topic": spec.TOPIC_DDL,
    "live_topic": spec.TOPIC_DDL,
    "change_commits": "action_id BIGINT, tx_id BIGINT, committed_at TIMESTAMP",
    "consumer_offsets": (
        "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"
    ),
    "roster_csv": "line_no BIGINT, line STRING",
}


def _columns(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ))
    return out


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared columns and types."""
    df = spark.read.parquet(table_path(root, name))
    ddl = _SCHEMAS.get(name)
    if ddl is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in _columns(ddl)])


def read_if_present(spark: SparkSession, path: str, schema: str | None = None, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_in_scan_order(
    spark: SparkSession, root: str, name: str, broadcast_limit_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Read table ``name`` with ``scan_position``: each row's 1-based place in a plain read of its files.

    Files are taken in path order and rows in their order inside a file
    (Parquet's row index), so the position is what a reader walking the
    files from the start would see, with no sort of the rows. The per-file
    row counts are one row per file; their running sum is the only ordered
    step. It goes back to the scan by broadcast when the file listing shows
    it fits under ``broadcast_limit_bytes``, and by a join on the file path
    otherwise.
    """
    raw = spark.read.parquet(table_path(root, name))
    # One broadcast row holds a path, its start and some per-row overhead.
    starts_bytes = sum(len(p) + 48 for p in raw.inputFiles())
    ddl = _SCHEMAS.get(name)
    cols = [F.col(c).cast(t).alias(c) for c, t in _columns(ddl)] if ddl else [F.col(c) for c in raw.columns]
    located = raw.select(
        *cols, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    per_file = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("__file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    if starts_bytes <= broadcast_limit_bytes:
        starts = F.broadcast(starts)
    return located.join(starts, "__file").select(
        *[c for c in located.columns if c not in ("__file", "__row")],
        (F.col("__start") + F.col("__row") + 1).cast("bigint").alias("scan_position"),
    )


def schema_ddl(name: str) -> str:
    return _SCHEMAS[name]


def appended_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/emp_changelog_appended"


def changelog(spark: SparkSession, root: str, also_in: str | None = None) -> DataFrame:
    """The change log of folder ``root`` with the changes that captures appended there, or in ``also_in``."""
    log = read_table(spark, root, "emp_changelog")
    for folder in {root, also_in or root}:
        appended = read_if_present(spark, appended_log_path(folder), spec.CHANGELOG_DDL)
        if appended is not None:
            log = log.unionByName(appended)
    return log


def staff_base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_base")


def staff_now(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_now")


def staff_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_edits")


def cdc_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cdc_topic")


def dlq_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dlq_topic")


def live_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "live_topic")


def change_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_commits")


def consumer_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_offsets")


def roster_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_csv")
