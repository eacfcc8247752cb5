"""Order-dependent building blocks that stay parallel under skew.

A plain ``row_number().over(Window.orderBy(...))`` runs on one task, and a
window partitioned by a hot key runs that key on one task. Both helpers here
cut the ordering column of busy keys into ranges (from approximate quantiles, a handful of
numbers on the driver) and work per (key, range):

* :func:`number_rows` ranks rows by counting each (key, range), prefix-summing
  the small count table and adding the rank inside the range.
* :func:`prior_value` gives, for each row, the last non-NULL value (or the
  maximum) among earlier rows of its key, by carrying a per-range summary
  across ranges and scanning inside each range.

A key that holds a third of all rows is therefore spread over ``buckets``
tasks instead of one. All other keys stay whole, so only busy keys have summaries. What earlier ranges
hold comes to a range as one more row in front, so the rows themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.session import materialize

_B = "__range"


#: Ranges an ordering is cut into unless the caller says otherwise. The number of tasks
#: that share them is the session's shuffle setting; more ranges than tasks even out the load.
RANGES = 1024


def cut_points(df: DataFrame, col: str, buckets: int = RANGES) -> list[float]:
    """Approximate quantile cuts of ``col`` (``buckets - 1`` numbers at most)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, min(0.001, 0.25 / buckets))
    return sorted({c for c in cuts if c is not None})


def with_range(df: DataFrame, col: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``__range``: the index of the range holding ``col``; NULL sorts into range -1.

    The range is found by binary search, so thousands of cuts cost little per row and
    nothing in the plan.
    """
    if not cuts:
        return df.withColumn(_B, F.when(F.col(col).isNull(), -1).otherwise(0))
    splits = [float("-inf"), *map(float, cuts), float("inf")]
    found = Bucketizer(splits=splits, inputCol=col, outputCol=_B, handleInvalid="keep").transform(df)
    return found.withColumn(_B, F.when(F.col(col).isNull(), -1).otherwise(F.col(_B).cast("int")))


#: A key with more rows is cut into ranges.
BUSY_ROWS = 10_000
#: Marks the row in front of a range that carries what earlier ranges hold.
_FRONT = "__front"


def _with_range_of_busy(
    df: DataFrame, key_cols: Sequence[str], order_col: str, buckets: int, cuts: Sequence[float] | None
) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with ``__range``, and those of its rows whose keys are cut into ranges, or None if no key is.

    Rows of all other keys are in range 0, or -1 if ``order_col`` is NULL.
    """
    if not key_cols:
        d = with_range(df, order_col, cut_points(df, order_col, buckets) if cuts is None else cuts)
        return d, d
    counted = df.groupBy(*[F.col(c).alias(f"__r_{c}") for c in key_cols]).agg(F.count(F.lit(1)).alias("__busy")).where(F.col("__busy") > BUSY_ROWS)
    busy = materialize(counted, "busy-keys")
    if busy.isEmpty():
        return with_range(df, order_col, []), None
    d = with_range(df, order_col, cut_points(df, order_col, buckets) if cuts is None else cuts)
    same = [d[c].eqNullSafe(busy[f"__r_{c}"]) for c in key_cols]
    # At most one key for every BUSY_ROWS rows.
    d = d.join(F.broadcast(busy), same, "left").drop(*[f"__r_{c}" for c in key_cols])
    d = d.withColumn(_B, F.when(F.col("__busy").isNotNull(), F.col(_B)).otherwise(F.least(F.col(_B), F.lit(0))))
    return d.drop("__busy"), d.where(F.col("__busy").isNotNull())


def _with_fronts(d: DataFrame, fronts: DataFrame | None) -> DataFrame:
    d = d.withColumn(_FRONT, F.lit(0))
    return d if fronts is None else d.unionByName(fronts.withColumn(_FRONT, F.lit(1)), allowMissingColumns=True)


def number_rows(
    df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    name: str = "n",
    buckets: int | None = None,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order_col`` within ``group_cols``.

    ``order_col`` must be numeric and unique within a group. NULL groups form
    one group.
    """
    group_cols = list(group_cols)
    d, ranged = _with_range_of_busy(df, group_cols, order_col, buckets or RANGES, cuts)
    offsets = None
    if ranged is not None:
        counts = ranged.groupBy(*group_cols, _B).agg(F.count(F.lit(1)).alias("__cnt"))
        before = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(*group_cols, _B, F.sum("__cnt").over(before).alias("__off"))
    inside = Window.partitionBy(*group_cols, _B)
    if not group_cols:
        # One row per range: its size is bounded by the number of ranges.
        d = d.join(F.broadcast(offsets), [_B])
        rank = F.coalesce("__off", F.lit(0)) + F.row_number().over(inside.orderBy(order_col))
        return d.withColumn(name, rank.cast("bigint")).drop(_B, "__off")
    d = _with_fronts(d.withColumn("__off", F.lit(1).cast("bigint")), offsets)
    upto = inside.orderBy(F.desc(_FRONT), order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn(name, F.sum("__off").over(upto)).where(F.col(_FRONT) == 0).drop(_B, _FRONT, "__off")


def prior_value(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value: Column,
    name: str,
    kind: str = "last",
    reverse: bool = False,
    buckets: int | None = None,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``name``: over earlier rows of the same key, the last non-NULL ``value``.

    ``kind='max'`` gives the largest earlier value instead. ``reverse=True``
    looks at later rows (the first non-NULL value after the row). Earlier and
    later follow ``order_col``, which must be numeric and unique per key.
    ``cuts`` are range bounds of ``order_col`` computed elsewhere, for example
    from a cheap column of the input before an expensive derivation; by
    default they are approximate quantiles of ``df``.
    """
    key_cols = list(key_cols)
    o = "__ord"
    v = "__val"
    d = df.withColumn(o, -F.col(order_col) if reverse else F.col(order_col)).withColumn(v, value)
    if kind == "last":
        summary_val = F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(o)))
        latest = lambda c, rows: F.last(c, ignorenulls=True).over(rows)
    elif kind == "max":
        summary_val = F.max(F.col(v))
        latest = lambda c, rows: F.max(c).over(rows)
    else:
        raise ValueError(f"unknown scan kind {kind!r}")
    if cuts is not None and reverse:
        cuts = sorted(-c for c in cuts)
    d, ranged = _with_range_of_busy(d, key_cols, o, buckets or RANGES, cuts)
    carried = None
    if ranged is not None:
        summary = ranged.groupBy(*key_cols, _B).agg(summary_val.alias("__sv"))
        earlier = Window.partitionBy(*key_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        carried = summary.select(*key_cols, _B, latest("__sv", earlier).alias(v))
    inside = Window.partitionBy(*key_cols, _B).orderBy(F.desc(_FRONT), o).rowsBetween(Window.unboundedPreceding, -1)
    found = _with_fronts(d, carried).withColumn(name, latest(v, inside))
    return found.where(F.col(_FRONT) == 0).drop(o, v, _B, _FRONT)


def overtaken_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    pos_col: str,
    seq_col: str,
    cuts: Sequence[float] | None = None,
    name: str = "overtaken",
) -> DataFrame:
    """Rows whose ``seq_col`` is below that of an earlier row (by ``pos_col``) of their key.

    Adds ``max_prior`` (the largest earlier ``seq_col``), ``first_overtaking``
    (the lowest earlier position holding a larger ``seq_col``) and ``depth``
    (positions between the two). ``pos_col`` must be unique per key; rows with
    a NULL ``seq_col`` are ignored.

    Both steps are range-split scans, so a busy key is not ordered on one
    task. The first overtaking position is found without pairing rows: the
    rows that raise the running maximum have increasing positions and
    sequence numbers, so it is the first of them, in sequence order, whose
    number exceeds the late row's.
    """
    key_cols = list(key_cols)
    d = df.where(F.col(seq_col).isNotNull())
    scanned = prior_value(d, key_cols, pos_col, F.col(seq_col), "max_prior", kind="max", cuts=cuts)
    scanned = materialize(scanned, f"{name}-running-max")
    prior = F.col("max_prior")
    extra = [c for c in scanned.columns if c not in key_cols]
    # Setters sort just before late rows of an equal sequence number, so the
    # first setter after a late row has a strictly larger one.
    setters = scanned.where(prior.isNull() | (F.col(seq_col) > prior)).select(
        *key_cols,
        (F.col(seq_col) * 2).alias("__o"),
        F.col(pos_col).alias("__setter"),
        *[F.lit(None).cast(scanned.schema[c].dataType).alias(c) for c in extra],
    )
    late = scanned.where(F.col(seq_col) < prior).select(
        *key_cols, (F.col(seq_col) * 2 + 1).alias("__o"), F.lit(None).cast("bigint").alias("__setter"), *extra
    )
    found = prior_value(setters.unionByName(late), key_cols, "__o", F.col("__setter"), "first_overtaking", reverse=True)
    return found.where(F.col("__setter").isNull()).select(
        *key_cols, *extra, "first_overtaking", (F.col(pos_col) - F.col("first_overtaking")).alias("depth")
    )


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the largest ``order`` (partial aggregation, no sort)."""
    key_cols = list(key_cols)
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in key_cols]
    agg = df.groupBy(*key_cols).agg(F.max_by(F.struct(*others), order_col).alias("__row"))
    return agg.select(*key_cols, *[F.col("__row")[c].alias(c) for c in others])
