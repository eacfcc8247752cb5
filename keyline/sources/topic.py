"""File topics and idempotent sinks.

A *file topic* is a Parquet folder with the columns of Spark's Kafka source
(key, value, topic, partition, offset, timestamp), so consumers read it with
the same code as a broker topic. Publishing hashes the key text to a
partition (one key, one partition) and numbers offsets per partition in
action_id order, continuing after the offsets already written.

Sinks that may be retried (dead letters, quarantine, replica snapshots) write
each batch to its own ``batch=<id>`` folder in overwrite mode: a repeated
write of the same batch replaces it, so retries never add copies. The Kafka
forms of the same writes are :func:`write_kafka` and :func:`read_kafka`; they
need the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import spec
from keyline.operators import messages as M
from keyline.operators import ordering
from keyline.session import move_own
from keyline.sources.tables import read_if_present

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a file topic with the Kafka source's columns."""
    return spark.read.schema(spec.TOPIC_DDL).parquet(path).select(*TOPIC_COLUMNS)


def end_offsets(spark: SparkSession, path: str, before: int | None = None, but: int | None = None) -> DataFrame | None:
    """Next offset per partition of an existing file topic, or None if it has no messages.

    ``before`` leaves out batches from that number on, and ``but`` leaves out one batch, so a batch that is
    published again doesn't count its first attempt.
    """
    existing = read_if_present(spark, path)
    if existing is None:
        return None
    if before is not None:
        existing = existing.where(F.col("batch") < before)
    if but is not None:
        existing = existing.where(F.col("batch") != but)
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("__base"))


def changes_to_messages(
    changes: DataFrame,
    topic: str,
    partitions: int = 3,
    null_date_text: str | None = None,
    base_offsets: DataFrame | None = None,
    timestamp: Column | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Change-log rows as topic messages: key text, JSON value, partition, offset.

    Offsets are gap-free per partition in action_id order, after
    ``base_offsets`` when the topic already holds messages. ``places`` names the partition
    (``__place``) of each ``key_text`` the topic already has; new keys go by their hash.
    """
    wire = M.project_to_wire(changes, null_date_text).withColumn("key_text", M.message_key(F.col("emp_id")))
    wire = wire.withColumn("partition", M.partition_of(F.col("key_text"), partitions))
    if places is not None:
        placed = wire.join(places, "key_text", "left")
        wire = placed.withColumn("partition", F.coalesce("__place", "partition")).drop("__place")
    # Numbered before they are encoded, as columns take less room in a shuffle than JSON text.
    numbered = ordering.number_rows(wire.drop("key_text"), "action_id", ["partition"], name="__n")
    if base_offsets is not None:
        # One row per partition: bounded by the partition count.
        numbered = numbered.join(F.broadcast(base_offsets), "partition", "left")
        offset = F.coalesce(F.col("__base"), F.lit(0)) + F.col("__n") - 1
    else:
        offset = F.col("__n") - 1
    return numbered.select(
        "action_id",
        M.message_key(F.col("emp_id")).cast("binary").alias("key"),
        F.encode(M.message_value(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        offset.cast("bigint").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
    )


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write messages by ranges of partition and offset: each file is in offset order, and tasks share a partition."""
    (
        messages.select(*TOPIC_COLUMNS)
        .repartitionByRange("partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode(mode)
        .option("compression", "zstd")
        .parquet(path)
    )


def write_batch(df: DataFrame | str, root: str, batch_id: int | str) -> str:
    """Write one batch to ``root/batch=<id>``, replacing an earlier attempt of it.

    ``df`` may be a folder to which this run has written the batch already. It is then moved, which takes no Spark job.
    """
    path = f"{root.rstrip('/')}/batch={batch_id}"
    if isinstance(df, str):
        spark = SparkSession.active()
        if move_own(spark, df, path):
            return path
        df = spark.read.parquet(df)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Read every batch folder written by :func:`write_batch`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table in overwrite mode and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish key/value messages to a Kafka topic with acknowledgement from all replicas."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], streaming: bool = False, batch_messages: int | None = None
) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset; a stream takes at most ``batch_messages`` at a time."""
    reader = spark.readStream if streaming else spark.read
    if streaming and batch_messages:
        reader = reader.option("maxOffsetsPerTrigger", batch_messages)
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select(*TOPIC_COLUMNS)
    )
