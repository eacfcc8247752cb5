"""Split the change log into one feed per city, for replicas that hold a single city's employees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R
from keyline.operators import changelog as CL
from keyline.operators import ordering, quality


def split_by_city(changes: DataFrame, rules: quality.RuleSet = spec.DEFAULT_RULES) -> DataFrame:
    """Each accepted change as the cities see it: a delete where an employee leaves, an insert or update where they are.

    ``city_key`` is the city without case and outer white space; employees without a city form a feed of their own. A
    delete carries the image from before. Deleting somebody who is absent concerns no city.
    """
    cuts = ordering.cut_points(changes, "action_id")
    log = quality.accepted_changes(changes, rules).select(*CL.LATEST_COLUMNS)
    log = log.withColumn("city_key", R.fold_city(F.col("city"))).withColumn("present", F.col("action") != spec.DELETE_ACTION)
    log = ordering.prior_value(log, ["emp_id"], "action_id", F.struct("present", "city_key", *spec.ATTRS), "before", cuts=cuts)
    was, present = F.coalesce("before.present", F.lit(False)), F.col("present")
    stays = was & present & F.col("city_key").eqNullSafe(F.col("before.city_key"))

    def row(action: Column, source: str = "") -> Column:
        return F.struct(action.alias("action"), *[F.col(source + c).alias(c) for c in ["city_key", *spec.ATTRS]])

    leaves = F.when(was & ~stays, row(F.lit("DELETE"), "before."))
    arrives = F.when(present, row(F.when(stays, "UPDATE").otherwise("INSERT")))
    rows = log.select("action_id", "emp_id", F.explode(F.array_compact(F.array(leaves, arrives))).alias("r"))
    return rows.select("action_id", "r.action", "r.city_key", "emp_id", *[f"r.{c}" for c in spec.ATTRS])


def _feed(city_key: Column) -> Column:
    """The folder name of a city: short and safe, whatever characters the city has."""
    return F.coalesce(F.concat(F.lit("city-"), F.md5(city_key)), F.lit("no-city"))


def write_feeds(rows: DataFrame, path: str) -> None:
    """Write one folder per city. Ranges of change numbers share a large city's work."""
    rows = rows.withColumn("feed", _feed(F.col("city_key"))).repartitionByRange("feed", "action_id")
    rows.sortWithinPartitions("feed", "action_id").write.mode("overwrite").partitionBy("feed").parquet(path)


def read_feed(spark: SparkSession, path: str, city: str | None) -> DataFrame:
    """The changes of one city, from its own folder alone."""
    return spark.read.parquet(path).where(F.col("feed") == _feed(R.fold_city(F.lit(city).cast("string")))).drop("feed")


# Reference SQL (DuckDB dialect, tables registered as views under their names).
SPLIT_BY_CITY_SQL = f"""
WITH a AS (SELECT *, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key, action <> 'delete' AS present
           FROM ({quality.ACCEPTED_CHANGES_SQL}) x),
     b AS (SELECT *, coalesce(lag(present) OVER w, false) AS was, lag(city_key) OVER w AS old_key, lag(first_name) OVER w AS f,
                  lag(last_name) OVER w AS l, lag(dob) OVER w AS d, lag(city) OVER w AS c, lag(salary) OVER w AS s
           FROM a WINDOW w AS (PARTITION BY emp_id ORDER BY action_id))
SELECT action_id, 'DELETE' AS action, old_key AS city_key, emp_id, f AS first_name, l AS last_name, d AS dob, c AS city, s AS salary
FROM b WHERE was AND (NOT present OR old_key IS DISTINCT FROM city_key)
UNION ALL
SELECT action_id, CASE WHEN was AND old_key IS NOT DISTINCT FROM city_key THEN 'UPDATE' ELSE 'INSERT' END, city_key,
       emp_id, first_name, last_name, dob, city, salary
FROM b WHERE present
"""
