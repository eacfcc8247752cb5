"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` but the smallest of each component.

    ``component`` is the smallest node that can be reached. Each round hangs the
    larger neighbours of every node on its smallest one, then hangs the node
    itself there too, until all edges point straight at the smallest node. Depth
    shrinks by a factor a round, so few rounds are needed even for long chains.
    Every round is written, which cuts lineage; edges never leave the executors.
    """
    now = materialize(
        edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(), "edges"
    )
    state = None
    while True:
        both = now.select("v", "u").unionByName(now.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        large = materialize(large, "edges")
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(low, "v").select(F.explode(F.array(
            F.struct(F.col("u").alias("v"), F.col("m").alias("u")), F.struct("v", F.col("m").alias("u"))
        )).alias("e")).select("e.*").where("u < v").distinct()
        now = materialize(small, "edges")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("v").alias("node"), F.col("u").alias("component"))
