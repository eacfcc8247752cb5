"""The change stream over a Kafka broker: publish a change log, keep a replica, send refused changes on.

These jobs need the Spark Kafka connector (``spark-sql-kafka-0-10``) on the classpath and a broker.
The stream's checkpoint keeps the offsets it has read, not the broker, so a job that is started again
goes on where its last finished batch ended, whatever other readers of the topic do.

A batch that is repeated after a stop replaces its own tables, but a broker keeps what was sent before
the stop. Consumers see such messages twice: changes do no harm, as the highest ``action_id`` of a key wins,
and dead letters can be told apart by their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyline import spec
from keyline.operators import messages as M
from keyline.plans.replication import BACKFILL_TOPIC, CHANGE_TOPIC, DLQ_TOPIC
from keyline.sources import topic as TS
from keyline.streaming.jobs import AVAILABLE_NOW, replicate_batch_handler, stream_replicate

#: Messages in a batch at most, so that the first batch over a long topic stays small.
BATCH_MESSAGES = 50_000_000


def publish_to_kafka(
    changes: DataFrame, servers: str, checkpoint: str, topic: str = CHANGE_TOPIC, null_date_text: str | None = None,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Send the rows of a change-log stream to ``topic``, keyed by employee.

    One task sends all changes of a key in a batch, lowest ``action_id`` first, so they arrive in order. The broker
    holds a key in one partition anyway, so this adds no new limit for a key with many changes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sent = M.project_to_wire(batch, null_date_text).select(
            "action_id", M.message_key(F.col("emp_id")).alias("key"), M.message_value().alias("value")
        )
        TS.write_kafka(sent.repartition("key").sortWithinPartitions("action_id"), servers, topic)

    return changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def replicate_from_kafka(
    spark: SparkSession, servers: str, out: str, checkpoint: str, topics: Sequence[str] = (CHANGE_TOPIC, BACKFILL_TOPIC),
    dead_letter_topic: str = DLQ_TOPIC, rules: spec.Rules = spec.DEFAULT_RULES, batch_messages: int = BATCH_MESSAGES,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep the replica under ``out`` from the given topics and send refused changes to ``dead_letter_topic``.

    A new checkpoint starts at the earliest message. Read the replica with
    :func:`keyline.streaming.jobs.replica_from_deltas`.
    """
    apply = replicate_batch_handler(spark, out, rules)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply(batch, batch_id)
        TS.write_kafka(spark.read.parquet(f"{out}/dead_letters/batch={batch_id}"), servers, dead_letter_topic)

    messages = TS.read_kafka(spark, servers, list(topics), streaming=True, batch_messages=batch_messages)
    return stream_replicate(messages, out, checkpoint, handle, trigger)
