"""Move keyed topics to another number of partitions, with the positions of their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators import ordering
from keyline.session import materialize


def repartition_messages(messages: DataFrame, partitions: int) -> DataFrame:
    """Messages with their new ``partition`` and ``offset``, and where they were: ``old_partition``, ``old_offset``.

    A key's CRC-32 chooses its partition; messages without a key go by their old partition. Offsets count from 0 without
    gaps, by old offset and then old partition, so the messages of one key from one old partition keep their order.
    """
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    width = messages.agg(F.max("partition") + 1).first()[0] or 1
    by_key = F.when(F.length("key") > 0, F.crc32("key"))
    moved = messages.select(
        "key", "value", "topic", "timestamp", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
        (F.coalesce(by_key, F.col("partition")) % partitions).cast("int").alias("new_partition"),
        (F.col("offset") * width + F.col("partition")).alias("place"),
    )
    moved = ordering.number_rows(moved, "place", ["topic", "new_partition"], name="n")
    return moved.select(
        "key", "value", "topic", F.col("new_partition").alias("partition"), (F.col("n") - 1).alias("offset"), "timestamp",
        "old_partition", "old_offset",
    )


def move_positions(moved: DataFrame, offsets: DataFrame, partitions: int) -> DataFrame:
    """Where each reading group goes on in the new partitions, and how many messages it will read again.

    A group goes on at the first message that it has not processed. What lies before it is processed, so the messages read
    again are all that the group has processed there, less the new position.

    The committed positions cut each old partition into a few segments, and a group has processed all or nothing of a
    segment. So the messages are counted once by segment, not once for every group.
    """
    old = ["topic", "old_partition"]
    committed = offsets.groupBy("group_id", "topic", F.col("partition").alias("old_partition")).agg(F.max("committed_offset").alias("committed"))
    cuts = committed.groupBy(*old).agg(F.collect_set("committed").alias("cuts"))
    start = F.array_max(F.filter("cuts", lambda c: c <= F.col("old_offset")))
    segments = moved.select(*old, "old_offset", "partition", "offset").join(cuts, old, "left").groupBy(*old, start.alias("start"), "partition")
    segments = materialize(segments.agg(F.min("offset").alias("lowest"), F.count("*").alias("n")), "topic-segments")

    groups = offsets.select("group_id", "topic").distinct().join(segments.select("topic").distinct(), "topic", "left_semi")
    seen = F.col("committed").isNotNull() & (F.col("start").isNull() | (F.col("start") < F.col("committed")))
    read = groups.join(segments, "topic").join(committed, ["group_id", *old], "left").groupBy("group_id", "topic", "partition").agg(
        F.min(F.when(~seen, F.col("lowest"))).alias("next"), F.sum("n").alias("n"), F.sum(F.when(seen, F.col("n"))).alias("processed")
    )
    places = groups.select("group_id", "topic", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition"))
    position = F.coalesce("next", "n", F.lit(0)).cast("bigint")
    return places.join(read, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", position.alias("committed_offset"),
        (F.coalesce("processed", F.lit(0)) - position).cast("bigint").alias("reread"),
    )
