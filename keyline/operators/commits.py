"""Reports that need the commit record of the change log: transactions, days and delays.

The commit record gives each change its source transaction and the moment it
became visible. Times are taken apart as microseconds since 1970 (UTC), so the
session's time zone never moves a change to another day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R
from keyline.operators import ordering
from keyline.operators import quality as Q
from keyline.session import materialize

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour holding ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_day(time: Column) -> Column:
    """UTC date of ``time``."""
    micros = F.unix_micros(time)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int"))


# ------------------------------------------------------------- transactions


def judge_transactions(changes: DataFrame, commits: DataFrame, rules: Q.RuleSet = spec.DEFAULT_RULES) -> DataFrame:
    """Every change with its ``tx_id`` and ``refused_by``: why its transaction may not act, NULL if it may.

    A transaction is refused when any of its changes breaks a rule, has no key or would be
    refused by the replica table; the refused change with the lowest action_id names the
    reason. A change without a commit record is a transaction of its own.
    """
    judged = Q.classify_changes(changes.select(*spec.CHANGELOG_COLUMNS), rules)
    fault = (
        F.when(F.col("reason") != "", F.col("reason"))
        .when(F.col("emp_id").isNull(), F.lit(spec.CAUSE_NULL_KEY))
        .otherwise(F.col("cause"))
    )
    judged = judged.withColumn("__fault", fault).drop("reason", "cause")
    judged = judged.join(commits.select("action_id", "tx_id"), "action_id", "left")
    refused = (
        judged.where(F.col("__fault").isNotNull() & F.col("tx_id").isNotNull())
        .groupBy("tx_id")
        .agg(F.min_by("__fault", "action_id").alias("__tx_fault"))
    )
    return judged.join(refused, "tx_id", "left").select(
        *spec.CHANGELOG_COLUMNS, "action_norm", "tx_id", F.coalesce("__tx_fault", "__fault").alias("refused_by")
    )


def replica_of_whole_transactions(judged: DataFrame) -> DataFrame:
    """Replica from :func:`judge_transactions` rows: per key the highest action_id of an applied transaction."""
    applied = judged.where(F.col("refused_by").isNull()).select(
        *spec.TABLE_COLUMNS, "action_id", "tx_id", "action_norm"
    )
    latest = ordering.latest_per_key(applied, ["emp_id"], "action_id")
    return latest.where(F.col("action_norm") != spec.DELETE_ACTION).select(*spec.TABLE_COLUMNS, "action_id", "tx_id")


# ---------------------------------------------------------------- headcount


def daily_headcount_by_city(changes: DataFrame, commits: DataFrame, rules: Q.RuleSet = spec.DEFAULT_RULES) -> DataFrame:
    """Employees and payroll per city at the end of every UTC day on which a change was committed.

    Each day shows the replica of all changes committed up to it, so a late commit counts
    from its own day on. Changes are first reduced to one per (employee, day); the rows where
    an employee's current change moves become joiners and leavers of a city, and running sums
    over those give every day's figures. No replica is built per day, and neither a busy
    employee nor a large city is held by one task: both are reduced to a row per day before
    they are put in order.
    """
    committed = changes.join(commits.where(F.col("committed_at").isNotNull()), "action_id").withColumn(
        "day", utc_day(F.col("committed_at"))
    )
    days = committed.select("day").distinct()
    accepted = Q.accepted_changes(committed, rules).select("emp_id", "day", "action_id", "action", "city", "salary")
    per_day = ordering.latest_per_key(accepted, ["emp_id", "day"], "action_id")

    history = Window.partitionBy("emp_id").orderBy("day")
    before = F.max("action_id").over(history.rowsBetween(Window.unboundedPreceding, -1))
    moves = per_day.withColumn("__before", before).where(
        F.col("__before").isNull() | (F.col("action_id") > F.col("__before"))
    )
    present = (F.col("action") != spec.DELETE_ACTION).cast("bigint")
    moves = moves.select(
        "day",
        F.lead("day").over(history).alias("until"),
        R.fold_city(F.col("city")).alias("city_key"),
        present.alias("employees"),
        (present * F.col("salary").isNotNull().cast("bigint")).alias("paid"),
        (present * F.coalesce(F.col("salary"), F.lit(0)).cast("bigint")).alias("payroll"),
    ).where(F.col("employees") == 1)

    def step(day: str, sign: int) -> Column:
        return F.struct(
            F.col(day).alias("day"), *[(F.col(c) * sign).alias(c) for c in ("employees", "paid", "payroll")]
        )

    steps = moves.select("city_key", F.inline(F.array(step("day", 1), step("until", -1)))).where(F.col("day").isNotNull())
    figures = ("employees", "paid", "payroll")
    steps = steps.groupBy("city_key", "day").agg(*[F.sum(c).alias(c) for c in figures])
    by_city = Window.partitionBy("city_key").orderBy("day")
    totals = steps.select(
        "city_key", "day", F.lead("day").over(by_city).alias("until"), *[F.sum(c).over(by_city).alias(c) for c in figures]
    ).where(F.col("employees") > 0)
    # A total holds until the city's next step, the last one until the last reported day.
    last_day = days.agg(F.max("day")).first()[0]
    end = F.coalesce(F.date_sub("until", 1), F.lit(last_day).cast("date"))
    filled = totals.withColumn("day", F.explode(F.sequence("day", end)))
    return filled.join(days, "day", "left_semi").select(
        "day", "city_key", "employees", F.when(F.col("paid") > 0, F.col("payroll")).alias("payroll")
    )


# ------------------------------------------------------------------ latency


def capture_to_publish_latency(commits: DataFrame, published: DataFrame) -> DataFrame:
    """Per hour of commit: changes, how many were published, and the median, 95th percentile and largest delay.

    ``published`` has one row per action_id with ``first_published``. Percentiles are exact:
    delays are ranked in ranges, so an hour with a third of all changes is ranked by many tasks.
    """
    timed = commits.join(published, "action_id", "left").select(
        utc_hour(F.col("committed_at")).alias("commit_hour"),
        F.col("first_published").isNotNull().alias("published"),
        (F.unix_micros("first_published") - F.unix_micros("committed_at")).alias("delay"),
    )
    timed = materialize(timed, "publish-delays")
    hours = timed.groupBy("commit_hour").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.col("published").cast("bigint")).alias("published"),
        F.count("delay").alias("delays"),
        F.max("delay").alias("max_micros"),
    )
    delays = timed.where(F.col("delay").isNotNull()).select("commit_hour", "delay")
    ranked = ordering.number_rows(delays, "delay", ["commit_hour"], name="place")

    def at_percent(p: int) -> Column:
        rank = F.ceil(F.col("delays") * p / F.lit(100))
        return F.max(F.when(F.col("place") == rank, F.col("delay")))

    marks = ranked.join(hours.select("commit_hour", "delays"), "commit_hour").groupBy("commit_hour").agg(
        at_percent(50).alias("median_micros"), at_percent(95).alias("p95_micros")
    )
    return hours.join(marks, "commit_hour", "left").select(
        "commit_hour", "changes", "published", "median_micros", "p95_micros", "max_micros"
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_JUDGED_SQL = f"""
SELECT l.*, c.tx_id, a.action_id IS NOT NULL AS accepted
FROM emp_changelog l LEFT JOIN change_commits c ON c.action_id = l.action_id
LEFT JOIN ({Q.ACCEPTED_CHANGES_SQL}) a ON a.action_id = l.action_id
"""

REPLICATE_BY_TRANSACTION_SQL = f"""
WITH j AS ({_JUDGED_SQL}),
     ok AS (SELECT * FROM j WHERE accepted
              AND (tx_id IS NULL OR tx_id NOT IN (SELECT tx_id FROM j WHERE NOT accepted AND tx_id IS NOT NULL))),
     w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1)
SELECT w.emp_id, w.first_name, w.last_name, w.dob, w.city, w.salary, w.action_id, w.tx_id
FROM w JOIN ({Q.ACCEPTED_CHANGES_SQL}) a ON a.action_id = w.action_id WHERE a.action <> 'delete'
"""

DAILY_HEADCOUNT_BY_CITY_SQL = f"""
WITH c AS (SELECT action_id, CAST(committed_at AS DATE) AS day FROM change_commits WHERE committed_at IS NOT NULL),
     days AS (SELECT DISTINCT day FROM c JOIN emp_changelog USING (action_id)),
     a AS (SELECT x.*, c.day FROM ({Q.ACCEPTED_CHANGES_SQL}) x JOIN c ON c.action_id = x.action_id),
     r AS (SELECT days.day AS on_day, a.* FROM days JOIN a ON a.day <= days.day
           QUALIFY row_number() OVER (PARTITION BY days.day, emp_id ORDER BY action_id DESC) = 1)
SELECT on_day, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key, count(*), sum(salary)
FROM r WHERE action <> 'delete' GROUP BY 1, 2
"""

CAPTURE_TO_PUBLISH_LATENCY_SQL = """
WITH p AS (SELECT CAST(json_extract(decode(value), '$.action_id') AS BIGINT) AS action_id, min(timestamp) AS first_published
           FROM live_topic WHERE json_valid(decode(value)) GROUP BY 1),
     d AS (SELECT date_trunc('hour', committed_at) AS commit_hour, p.action_id IS NOT NULL AS published,
                  epoch_us(first_published) - epoch_us(committed_at) AS delay
           FROM change_commits c LEFT JOIN p ON p.action_id = c.action_id)
SELECT commit_hour, count(*), count(*) FILTER (WHERE published),
       quantile_disc(delay, 0.5), quantile_disc(delay, 0.95), max(delay)
FROM d GROUP BY 1
"""
