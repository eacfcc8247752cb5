"""Undo some changes of the log by compensating ones, and keep what all other changes set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R
from keyline.operators import ordering
from keyline.session import materialize


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def median_day(commits: DataFrame) -> dt.date | None:
    """The UTC day of the lower median commit time, from one count per day."""
    days = commits.where(F.col("committed_at").isNotNull()).groupBy(utc_day(F.col("committed_at")).alias("day")).agg(F.count("*").alias("n"))
    # One row per day.
    upto, total = F.sum("n").over(Window.orderBy("day")), F.sum("n").over(Window.partitionBy(F.lit(0)))
    row = days.select("day", upto.alias("upto"), total.alias("total")).where(F.col("upto") * 2 >= F.col("total")).orderBy("day").first()
    return None if row is None else row.day


def committed_on(commits: DataFrame, day: dt.date | None) -> DataFrame:
    """``action_id`` of the changes committed on a UTC day."""
    return commits.where(utc_day(F.col("committed_at")) == F.lit(day).cast("date")).select("action_id").distinct()


def compensate(changes: DataFrame, faulty: DataFrame) -> DataFrame:
    """One change per employee that leads from the log's final row to the row without the ``faulty`` changes.

    ``faulty`` lists ``action_id``. A change alters an employee's presence, or an attribute, if the value differs from the
    one before; adding an employee alters everything. The undone row takes each value from the last sound change that altered
    it, or else from before the log's first change: absent if that is an insert, else its own image. So an attribute that a
    sound change set later survives, also beside one that only a faulty change set. No rule rejects changes here.

    Only employees with a faulty change are read past the first filter. A busy employee is scanned in ranges.
    """
    log = changes.where(F.col("emp_id").isNotNull()).select(*spec.CHANGELOG_COLUMNS)
    owners = materialize(log.join(faulty, "action_id", "left_semi").select("emp_id").distinct(), "faulty-owners")
    marks = faulty.select("action_id", F.lit(True).alias("faulty"))
    log = materialize(log.join(owners, "emp_id", "left_semi").join(marks, "action_id", "left"), "touched-changes")

    action = R.normalize_action(F.col("action"))
    log = log.withColumn("present", action != spec.DELETE_ACTION).withColumn("at_first", action != "insert")
    log = ordering.prior_value(log, ["emp_id"], "action_id", F.struct("present", *spec.ATTRS), "before")
    sound, was_present = F.col("faulty").isNull(), F.coalesce("before.present", "at_first")
    added = F.col("present") & ~was_present

    def last_set(name: str, altered: Column) -> Column:
        return F.max(F.when(sound & altered, F.struct("action_id", F.col(name).alias("value")))).alias(f"set_{name}")

    def differs(name: str) -> Column:
        return F.col("before").isNotNull() & ~F.col(name).eqNullSafe(F.col(f"before.{name}"))

    rows = log.groupBy("emp_id").agg(
        last_set("present", F.col("present") != was_present),
        *[last_set(c, F.col("present") & (added | differs(c))) for c in spec.ATTRS],
        F.min(F.struct("action_id", F.col("at_first").alias("present"), *spec.ATTRS)).alias("first"),
        F.max(F.struct("action_id", "present", *spec.ATTRS)).alias("final"),
    )
    undone = lambda c: F.when(F.col(f"set_{c}").isNotNull(), F.col(f"set_{c}.value")).otherwise(F.col(f"first.{c}")).alias(c)
    rows = rows.select("emp_id", "final", F.struct(*[undone(c) for c in ["present", *spec.ATTRS]]).alias("undone"))
    now, then = F.col("final.present"), F.col("undone.present")
    change = F.when(now & ~then, "DELETE").when(~now & then, "INSERT").when(now & then & R.attrs_differ("final", "undone"), "UPDATE")
    image = [F.when(then, F.col(f"undone.{c}")).otherwise(F.col(f"final.{c}")).alias(c) for c in spec.ATTRS]
    return rows.select("emp_id", change.alias("action"), *image).where(F.col("action").isNotNull())
