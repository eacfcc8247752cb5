"""Operators over keyed message topics: reading positions, duplicates, profiles.

Topic tables carry Spark's Kafka columns (key, value, topic, partition,
offset, timestamp), so these operators apply equally to a Kafka source and to
the file topics written by :mod:`keyline.sources.topic`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import wire as W
from keyline.operators import messages as M
from keyline.operators import ordering
from keyline.session import materialize

POSITION_COLS = M.POSITION_COLS


def subscribe_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Every message of the named topics from the earliest offset, with key and value sizes."""
    return messages.where(F.col("topic").isin(list(topics))).select(
        *POSITION_COLS,
        "timestamp",
        F.octet_length("key").cast("int").alias("key_bytes"),
        F.octet_length("value").cast("int").alias("value_bytes"),
    )


def non_empty(messages: DataFrame) -> DataFrame:
    """Messages whose value is present and at least one byte long."""
    return messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))


def skip_empty_messages(messages: DataFrame) -> DataFrame:
    """Positions of messages that carry a value; tombstones are dropped, not deletes."""
    return non_empty(messages).select(*POSITION_COLS)


def dedupe_replayed_messages(messages: DataFrame) -> DataFrame:
    """First delivery of each (key, value) per topic partition, with the later copies it absorbs.

    Grouping by (topic, partition, key, value) is a partial aggregation: a
    message re-sent many times costs one partial row per map task.
    """
    with_value = messages.where(F.col("value").isNotNull())
    kept = with_value.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("offset"), (F.count(F.lit(1)) - 1).cast("bigint").alias("copies_dropped")
    )
    nulls = messages.where(F.col("value").isNull()).select(*POSITION_COLS, F.lit(0).cast("bigint").alias("copies_dropped"))
    return kept.select(*POSITION_COLS, "copies_dropped").unionByName(nulls)


def out_of_order_deliveries(messages: DataFrame) -> DataFrame:
    """Messages arriving after a message of the same key with a larger action_id.

    The running maximum of earlier action_ids per (topic, partition, key) comes
    from a range-bucketed scan, so a hot key is not scanned on one task. The
    ranges are cut from the raw offsets, which needs only the offset column
    and does not decode the messages an extra time.
    """
    keyed = messages.where(F.col("key").isNotNull())
    cuts = ordering.cut_points(keyed.select("offset"), "offset", ordering.RANGES)
    d = M.decode(keyed)
    d = d.where((F.col(W.STATUS) == "object") & (W.ftype("action_id") == "integer"))
    d = d.select(*POSITION_COLS, "key", W.fvalue("action_id", "decimal(38,0)").try_cast("bigint").alias("action_id"))
    scanned = ordering.prior_value(
        d, ["topic", "partition", "key"], "offset", F.col("action_id"), "max_prior_action_id", kind="max", cuts=cuts
    )
    return scanned.where(F.col("max_prior_action_id") > F.col("action_id")).select(
        *POSITION_COLS, "action_id", "max_prior_action_id"
    )


def late_arrival_depth(messages: DataFrame) -> DataFrame:
    """Messages that arrive after a larger action_id of their partition, and how far back it was.

    Considers keyed or unkeyed messages that decode to a JSON object with an
    integer action_id. A message is late when a lower offset of the same topic
    partition carries a larger action_id. ``first_overtaking_offset`` is the
    lowest such offset and ``depth`` the number of offsets between the two:
    the look-back a reader that restores sequence order, or a producer that
    re-scans for late commits, needs to catch this message.

    Both steps are range-split scans (see :mod:`keyline.operators.ordering`),
    so a busy partition is not ordered on one task. The lowest overtaking
    offset is found without pairing messages: the messages that raise the
    running maximum have increasing offsets and action_ids, so it is the first
    of them, in action_id order, whose action_id exceeds the late one's.
    """
    cuts = ordering.cut_points(messages.select("offset"), "offset", ordering.RANGES)
    d = M.decode(messages)
    d = d.where((F.col(W.STATUS) == "object") & (W.ftype("action_id") == "integer"))
    d = d.select(*POSITION_COLS, W.fvalue("action_id", "decimal(38,0)").try_cast("bigint").alias("action_id"))
    d = materialize(d.where(F.col("action_id").isNotNull()), "sequenced-messages")
    late = ordering.overtaken_rows(d, ["topic", "partition"], "offset", "action_id", cuts=cuts, name="late-messages")
    return late.select(
        *POSITION_COLS,
        "action_id",
        F.col("max_prior").alias("max_prior_action_id"),
        F.col("first_overtaking").alias("first_overtaking_offset"),
        "depth",
    )


def consumer_lag(offsets: DataFrame, *topics: DataFrame) -> DataFrame:
    """Per group, subscribed topic and partition: committed position, end and messages left.

    Group positions are one row per group and partition (metadata that does
    not grow with the topics), so they are broadcast to the message scan.
    """
    msgs = topics[0].select(*POSITION_COLS)
    for t in topics[1:]:
        msgs = msgs.unionByName(t.select(*POSITION_COLS))
    committed = offsets.groupBy("group_id", "topic", "partition").agg(F.max("committed_offset").alias("committed_offset"))
    group_topics = offsets.select("group_id", "topic").distinct()
    parts = msgs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    grid = F.broadcast(group_topics).join(parts, "topic").join(
        F.broadcast(committed), ["group_id", "topic", "partition"], "left"
    )
    positions = F.broadcast(grid.select("group_id", "topic", "partition", "committed_offset"))
    pending = (
        msgs.join(positions, ["topic", "partition"])
        .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pending"))
    )
    return grid.join(pending, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", "committed_offset",
        F.col("end_offset").cast("bigint").alias("end_offset"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
    )


def retention_floor(offsets: DataFrame, *topics: DataFrame) -> DataFrame:
    """Per topic partition: the lowest offset any reading group still needs, and what lies below it.

    A group reads a topic when it has committed a position on any of its
    partitions. On a partition where it has committed nothing it still needs
    everything, so the floor is the partition's first offset. Messages below
    the floor have been read by every reader and can be expired; a topic that
    no group reads gets no floor and nothing is counted as expirable.
    ``held_by`` is the group whose position sets the floor (the first by name
    on a tie).

    Positions and floors are one row per group or topic partition (metadata
    that does not grow with the topics), so the floors are broadcast to the
    message scan, which is reduced per partition before any shuffle.
    """
    msgs = topics[0].select(*POSITION_COLS)
    for t in topics[1:]:
        msgs = msgs.unionByName(t.select(*POSITION_COLS))
    parts = msgs.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
    committed = offsets.groupBy("group_id", "topic", "partition").agg(F.max("committed_offset").alias("committed"))
    group_topics = offsets.select("group_id", "topic").distinct()
    needs = (
        F.broadcast(group_topics)
        .join(parts, "topic")
        .join(F.broadcast(committed), ["group_id", "topic", "partition"], "left")
        .select("topic", "partition", "group_id", F.coalesce("committed", "first_offset").alias("needed"))
    )
    floors = needs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("readers"),
        F.min("needed").alias("floor_offset"),
        F.min_by("group_id", F.struct("needed", "group_id")).alias("held_by"),
    )
    below = F.col("offset") < F.col("floor_offset")
    kept = F.col("floor_offset").isNull() | (F.col("offset") >= F.col("floor_offset"))
    counts = (
        msgs.join(F.broadcast(floors.select("topic", "partition", "floor_offset")), ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(
            F.count(F.when(below, F.lit(1))).alias("expirable"),
            F.count(F.when(kept, F.lit(1))).alias("retained"),
        )
    )
    return counts.join(floors, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.coalesce("readers", F.lit(0)).cast("bigint").alias("readers"),
        F.col("floor_offset").cast("bigint").alias("floor_offset"),
        "held_by",
        F.col("expirable").cast("bigint").alias("expirable"),
        F.col("retained").cast("bigint").alias("retained"),
    )


def topic_partition_profile(messages: DataFrame) -> DataFrame:
    """Per topic partition: volume, tombstones, distinct keys, bytes, offsets, busiest key."""
    tomb = (F.col("value").isNull() | (F.octet_length("value") == 0)).cast("int")
    per_key = messages.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(tomb).alias("tomb"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")).alias("bytes"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
    )
    return per_key.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum("tomb").cast("bigint").alias("tombstones"),
        F.count("key").cast("bigint").alias("distinct_keys"),
        F.sum("bytes").cast("bigint").alias("value_bytes"),
        F.min("lo").cast("bigint").alias("min_offset"),
        F.max("hi").cast("bigint").alias("max_offset"),
        F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("top_key_messages"),
    )


def wire_schema_profile(messages: DataFrame) -> DataFrame:
    """Field names and JSON value types present in object messages, with message counts."""
    d = M.decode(messages).where(F.col(W.STATUS) == "object")
    fields = d.select(F.explode(W.all_types()).alias("field", "json_type"))
    return fields.groupBy("field", "json_type").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))


def dlq_reason_summary(dead_letters: DataFrame) -> DataFrame:
    """Per stored rejection reason: entries, distinct payloads, first and last time seen."""
    d = M.decode(dead_letters)
    is_text = F.try_element_at(W.all_types(), F.lit(spec.DLQ_REASON_FIELD)) == "string"
    reason = F.when(is_text, W.stored_reason())
    per_payload = d.groupBy(reason.alias("reason"), "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return per_payload.groupBy("reason").agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count("value").cast("bigint").alias("distinct_payloads"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


def resume_from_committed_offsets(
    messages: DataFrame, offsets: DataFrame, group_id: str, topics: Sequence[str]
) -> DataFrame:
    """Messages a restarted group still has to read: at or after its committed offsets."""
    mine = offsets.where(F.col("group_id") == group_id).groupBy("topic", "partition").agg(
        F.max("committed_offset").alias("start")
    )
    subscribed = messages.where(F.col("topic").isin(list(topics)))
    # One row per committed partition of one group: bounded by the partition count.
    joined = subscribed.join(F.broadcast(mine), ["topic", "partition"], "left")
    todo = joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    return todo.select(
        *POSITION_COLS, W.decode_utf8(F.col("key")).alias("key"), W.decode_utf8(F.col("value")).alias("value")
    )


def next_committed_offsets(read: DataFrame, group_id: str) -> DataFrame:
    """Positions to commit after processing ``read``: the offset after the last one per partition."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"),
    )


def replay_dead_letters(dead_letters: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Route stored dead letters again (without their old reason) under ``rules``."""
    routed = M.route(M.decode_to_route(dead_letters), rules)
    # An entry without text is no JSON object; unlike a topic's tombstones it must not pass unseen.
    empty = F.col("outcome") == "skip"
    return routed.select(
        "partition",
        "offset",
        W.stored_reason().alias("old_reason"),
        F.when(empty, F.lit("quarantine")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(empty, F.lit(spec.CAUSE_MALFORMED)).otherwise(F.col("detail")).alias("detail"),
        W.storable_exact("emp_id").try_cast("bigint").alias("emp_id"),
    )


def merge_passing_dead_letters(
    messages: DataFrame,
    dead_letters: DataFrame,
    replay_rules: spec.Rules,
    rules: spec.Rules = spec.DEFAULT_RULES,
) -> DataFrame:
    """Replica of the change topic with the dead letters that now pass merged in.

    Topic messages are routed under ``rules``, stored dead letters (their old
    reason set aside) under ``replay_rules``. Acting changes from both feed one
    per-key choice: the highest action_id wins, deletes stay deleted, and on an
    equal action_id the topic's own message wins over a dead-letter copy.
    ``source`` tells which side the kept image came from. The choice is one
    aggregation with map-side partial aggregation, so a hot key costs one row
    per task before the shuffle.
    """
    live = M.route(M.decode_to_route(messages), rules).withColumn("source", F.lit("topic"))
    replayed = M.route(M.decode_to_route(dead_letters), replay_rules).withColumn("source", F.lit("dead_letter"))
    routed = live.unionByName(replayed)
    latest = M.latest_acting(routed, carry=["source"], prefer=F.col("source") == "topic")
    return latest.where(F.col("action") != spec.DELETE_ACTION).select(*spec.TABLE_COLUMNS, "action_id", "source")


def approx_distinct_keys_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and hour: estimated distinct keys (HyperLogLog++) and exact message count."""
    hour = F.date_trunc("hour", F.col("timestamp"))
    return messages.groupBy("topic", hour.alias("hour")).agg(
        F.approx_count_distinct("key", rsd).cast("bigint").alias("approx_keys"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
SUBSCRIBE_TOPICS_SQL = """
SELECT topic, partition, "offset", timestamp,
       CAST(octet_length(key) AS INTEGER) AS key_bytes, CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM cdc_topic WHERE topic IN ('hr.staff.cdc', 'hr.staff.cdc.backfill')
"""

SKIP_EMPTY_MESSAGES_SQL = """
SELECT topic, partition, "offset" FROM cdc_topic WHERE value IS NOT NULL AND octet_length(value) > 0
"""

TOPIC_PARTITION_PROFILE_SQL = """
WITH k AS (
  SELECT topic, partition, key, count(*) AS n FROM cdc_topic GROUP BY ALL)
SELECT t.topic, t.partition, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS tombstones,
       count(DISTINCT key) AS distinct_keys, sum(coalesce(octet_length(value), 0)) AS value_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset,
       coalesce((SELECT max(n) FROM k WHERE k.topic = t.topic AND k.partition = t.partition AND k.key IS NOT NULL), 0)
         AS top_key_messages
FROM cdc_topic t GROUP BY t.topic, t.partition
"""

CONSUMER_LAG_SQL = """
WITH msgs AS (SELECT topic, partition, "offset" FROM cdc_topic UNION ALL SELECT topic, partition, "offset" FROM dlq_topic),
     parts AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM msgs GROUP BY ALL),
     gt AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
     c AS (SELECT group_id, topic, partition, max(committed_offset) AS committed_offset FROM consumer_offsets GROUP BY ALL),
     grid AS (SELECT gt.group_id, p.topic, p.partition, c.committed_offset, p.end_offset
              FROM gt JOIN parts p ON gt.topic = p.topic
              LEFT JOIN c ON c.group_id = gt.group_id AND c.topic = p.topic AND c.partition = p.partition)
SELECT g.group_id, g.topic, g.partition, g.committed_offset, g.end_offset,
       (SELECT count(*) FROM msgs m WHERE m.topic = g.topic AND m.partition = g.partition
          AND (g.committed_offset IS NULL OR m."offset" >= g.committed_offset)) AS pending
FROM grid g
"""

DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT topic, partition, min("offset") AS "offset", count(*) - 1 AS copies_dropped
FROM cdc_topic WHERE value IS NOT NULL GROUP BY topic, partition, key, value
UNION ALL
SELECT topic, partition, "offset", 0 FROM cdc_topic WHERE value IS NULL
"""

RETENTION_FLOOR_SQL = """
WITH msgs AS (SELECT topic, partition, "offset" FROM cdc_topic UNION ALL SELECT topic, partition, "offset" FROM dlq_topic),
     parts AS (SELECT topic, partition, min("offset") AS first_offset FROM msgs GROUP BY ALL),
     gt AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
     c AS (SELECT group_id, topic, partition, max(committed_offset) AS committed FROM consumer_offsets GROUP BY ALL),
     needs AS (SELECT p.topic, p.partition, gt.group_id, coalesce(c.committed, p.first_offset) AS needed
               FROM parts p JOIN gt ON gt.topic = p.topic
               LEFT JOIN c ON c.group_id = gt.group_id AND c.topic = p.topic AND c.partition = p.partition),
     floors AS (SELECT topic, partition, count(*) AS readers, min(needed) AS floor_offset FROM needs GROUP BY ALL),
     held AS (SELECT n.topic, n.partition, min(n.group_id) AS held_by
              FROM needs n JOIN floors f ON f.topic = n.topic AND f.partition = n.partition
              WHERE n.needed = f.floor_offset GROUP BY ALL)
SELECT p.topic, p.partition, coalesce(f.readers, 0) AS readers, f.floor_offset, h.held_by,
       (SELECT count(*) FROM msgs m WHERE m.topic IS NOT DISTINCT FROM p.topic
          AND m.partition IS NOT DISTINCT FROM p.partition AND m."offset" < f.floor_offset) AS expirable,
       (SELECT count(*) FROM msgs m WHERE m.topic IS NOT DISTINCT FROM p.topic
          AND m.partition IS NOT DISTINCT FROM p.partition
          AND (f.floor_offset IS NULL OR m."offset" >= f.floor_offset)) AS retained
FROM parts p
LEFT JOIN floors f ON f.topic = p.topic AND f.partition = p.partition
LEFT JOIN held h ON h.topic = p.topic AND h.partition = p.partition
"""
