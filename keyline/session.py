"""Session helpers: a tuned builder and shared output folders.

Jobs that write tables (replicas, dead letters, topics, checkpoints) write
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a
cluster that setting must name shared storage; in local mode, when it is
unset, a fresh local folder is created and registered for the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "keyline") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyline-checkpoints-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, spark: SparkSession | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage (a lost executor recomputes from the written table,
    not from the sources) and computes ``df`` exactly once even when several
    outputs are derived from it.
    """
    spark = spark or df.sparkSession
    path = output_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run of the program wrote itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@cache
def _path_type(jvm: object) -> Callable:
    """Hadoop's path class, looked up once, as each lookup takes longer than a move."""
    return jvm.org.apache.hadoop.fs.Path


def move_own(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder that this run of the program wrote itself; False, and nothing is moved, if ``target`` is taken."""
    source_path, target_path = map(_path_type(spark._jvm), (source, target))
    files = target_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target_path):
        return False
    files.mkdirs(target_path.getParent())
    if not files.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file, without a Spark job."""
    target = _path_type(spark._jvm)(path)
    file = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        file.write(bytearray(text, "utf-8"))
    finally:
        file.close()


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`materialize`, for a copy that only the enclosed block reads; it is deleted afterwards."""
    spark, path = df.sparkSession, output_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_own(spark, path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once with a ``__row`` number that no two rows share, for tables whose ids may be null or repeat."""
    return materialize(df.withColumn("__row", F.monotonically_increasing_id()), name)
