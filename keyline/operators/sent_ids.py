"""Which changes were sent, as bitmaps: 4 KB for every 32,768 sequence numbers, however the sent ones are scattered.

A publisher that only remembers its highest number passes over a change that commits late, under a lower
one. With every sent number remembered, such a change is sent by the next run, and none is sent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each run sends what was committed by the end of its day and no earlier run sent; the last one sends what has no commit time.
LATE_COMMITS_SQL = """
WITH timed AS (
    SELECT action_id, coalesce(CAST(emp_id AS VARCHAR), 'None') AS key, CAST(committed_at AS DATE) AS run_day
    FROM emp_changelog LEFT JOIN change_commits USING (action_id)
), runs AS (
    SELECT run_day, max(max(action_id)) OVER (ORDER BY run_day NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
    FROM timed GROUP BY run_day
)
SELECT action_id, key, t.run_day, coalesce(action_id < highest, FALSE) AS late
FROM timed t JOIN runs r ON t.run_day IS NOT DISTINCT FROM r.run_day
"""


def bitmaps(changes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``bucket, sent``: the sequence numbers of ``changes`` and of the ``earlier`` bitmaps."""
    found = changes.groupBy(F.bitmap_bucket_number("action_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("action_id")).alias("sent")
    )
    return found if earlier is None else found.unionByName(earlier).groupBy("bucket").agg(F.bitmap_or_agg("sent").alias("sent"))


def unsent(changes: DataFrame, sent: DataFrame | None) -> DataFrame:
    """The rows of ``changes`` whose number is in none of the bitmaps."""
    if sent is None:
        return changes
    place = F.bitmap_bit_position("action_id")
    byte = F.conv(F.hex(F.substring("sent", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = changes.withColumn("bucket", F.bitmap_bucket_number("action_id")).join(sent, "bucket", "left")
    return joined.where(~known).select(*changes.columns)
