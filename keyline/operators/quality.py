"""Validation of typed change rows: rules, table constraints, acceptance.

``validate_events`` reports the first failing rule of every change;
``enforce_constraints`` lists the upserts the destination table would refuse;
``accepted_changes`` keeps what may act on a replica. All are narrow
projections and filters: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R


#: The three standard rules with their thresholds, or a caller's own (condition, reason) pairs in order.
RuleSet = spec.Rules | Sequence[tuple[Column, str]]


def with_reason(changes: DataFrame, rules: RuleSet = spec.DEFAULT_RULES, name: str = "reason") -> DataFrame:
    """Add the reason of the first rule that rejects a change, '' if none does."""
    if not isinstance(rules, spec.Rules):
        return changes.withColumn(name, R.first_match(rules))
    return changes.withColumn(name, R.first_failure(F.col("emp_id"), F.col("salary"), F.col("dob"), rules))


def validate_events(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """action_id, valid, reason for every change; reason '' when all rules pass."""
    reason = R.first_failure(F.col("emp_id"), F.col("salary"), F.col("dob"), rules)
    return changes.select("action_id", (reason == "").alias("valid"), reason.alias("reason"))


def reject_negative_id(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Changes breaking the first rule, whatever the other rules say."""
    return changes.where(R.negative_id(F.col("emp_id"))).select(
        "action_id", "emp_id", F.lit(rules.negative_id_reason).alias("reason")
    )


def reject_low_salary(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Changes whose salary is at or below the floor."""
    return changes.where(R.low_salary(F.col("salary"), rules)).select(
        "action_id", "salary", F.lit(rules.salary_reason).alias("reason")
    )


def reject_early_dob(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Changes whose birth date is before the cutoff (the cutoff day passes)."""
    return changes.where(R.early_dob(F.col("dob"), rules)).select(
        "action_id", "dob", F.lit(rules.dob_reason).alias("reason")
    )


def with_refusal(changes: DataFrame, name: str = "cause") -> DataFrame:
    return changes.withColumn(
        name, R.refusal_cause(F.col("emp_id"), [F.col(c) for c in spec.TEXT_ATTRS], F.col("action"))
    )


def enforce_constraints(changes: DataFrame) -> DataFrame:
    """action_id and cause of every upsert the destination table would refuse."""
    return with_refusal(changes).where(F.col("cause").isNotNull()).select("action_id", "cause")


def classify_changes(changes: DataFrame, rules: RuleSet = spec.DEFAULT_RULES) -> DataFrame:
    """Add reason (first failing rule), cause (refusal) and the normalised action."""
    out = with_refusal(with_reason(changes, rules))
    return out.withColumn("action_norm", R.normalize_action(F.col("action")))


def accepted_changes(changes: DataFrame, rules: RuleSet = spec.DEFAULT_RULES) -> DataFrame:
    """Changes that may act: rules pass, key present, not refused.

    The action is replaced by its trimmed, lower-cased form ('' for NULL).
    """
    c = classify_changes(changes, rules)
    return (
        c.where((F.col("reason") == "") & F.col("emp_id").isNotNull() & F.col("cause").isNull())
        .drop("action", "reason", "cause")
        .withColumnRenamed("action_norm", "action")
    )


def rejected_changes(changes: DataFrame, rules: RuleSet = spec.DEFAULT_RULES) -> DataFrame:
    """Changes that fail a rule, with the reason: the dead letters of a replay."""
    return with_reason(changes, rules).where(F.col("reason") != "")


def rule_violation_matrix(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Per rule: all violating changes and those where it is the first failure."""
    neg = R.negative_id(F.col("emp_id"))
    low = R.low_salary(F.col("salary"), rules)
    early = R.early_dob(F.col("dob"), rules)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    agg = changes.agg(
        n(neg).alias("v1"), n(neg).alias("f1"),
        n(low).alias("v2"), n(~neg & low).alias("f2"),
        n(early).alias("v3"), n(~neg & ~low & early).alias("f3"),
        n(neg | low | early).alias("va"),
    )
    rows = F.array(
        F.struct(F.lit(rules.negative_id_reason).alias("rule"), F.col("v1").alias("violations"), F.col("f1").alias("first_failures")),
        F.struct(F.lit(rules.salary_reason).alias("rule"), F.col("v2").alias("violations"), F.col("f2").alias("first_failures")),
        F.struct(F.lit(rules.dob_reason).alias("rule"), F.col("v3").alias("violations"), F.col("f3").alias("first_failures")),
        F.struct(F.lit("any").alias("rule"), F.col("va").alias("violations"), F.col("va").alias("first_failures")),
    )
    return agg.select(F.inline(rows)).select(
        "rule",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("first_failures", F.lit(0)).cast("bigint").alias("first_failures"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# The normalised action and the first failing rule, shared by several queries.
CHANGE_FLAGS_SQL = """
SELECT *,
       lower(regexp_replace(coalesce(action, ''), '^\\s+|\\s+$', '', 'g')) AS action_norm,
       CASE WHEN emp_id < 0 THEN 'negative emp_id'
            WHEN salary <= 10000 THEN 'salary <= 10000'
            WHEN dob < DATE '2007-01-01' THEN 'dob < 2007-01-01'
            ELSE '' END AS reason,
       CASE WHEN lower(regexp_replace(coalesce(action, ''), '^\\s+|\\s+$', '', 'g')) = 'delete' THEN NULL
            WHEN emp_id IS NULL THEN 'null_key'
            WHEN emp_id < -2147483648 OR emp_id > 2147483647 THEN 'bad_integer'
            WHEN length(first_name) > 100 OR length(last_name) > 100 OR length(city) > 100 THEN 'too_long'
            END AS cause
FROM emp_changelog
"""

ACCEPTED_CHANGES_SQL = f"""
SELECT action_id, emp_id, action_norm AS action, first_name, last_name, dob, city, salary
FROM ({CHANGE_FLAGS_SQL}) f
WHERE reason = '' AND emp_id IS NOT NULL AND cause IS NULL
"""

VALIDATE_EVENTS_SQL = f"""
SELECT action_id, reason = '' AS valid, reason FROM ({CHANGE_FLAGS_SQL}) f
"""

REJECT_NEGATIVE_ID_SQL = """
SELECT action_id, emp_id, 'negative emp_id' AS reason FROM emp_changelog WHERE emp_id < 0
"""

REJECT_LOW_SALARY_SQL = """
SELECT action_id, salary, 'salary <= 10000' AS reason FROM emp_changelog WHERE salary <= 10000
"""

REJECT_EARLY_DOB_SQL = """
SELECT action_id, dob, 'dob < 2007-01-01' AS reason FROM emp_changelog WHERE dob < DATE '2007-01-01'
"""

ENFORCE_CONSTRAINTS_SQL = f"""
SELECT action_id, cause FROM ({CHANGE_FLAGS_SQL}) f WHERE cause IS NOT NULL
"""

RULE_VIOLATION_MATRIX_SQL = """
WITH f AS (
  SELECT coalesce(emp_id < 0, false) AS neg,
         coalesce(salary <= 10000, false) AS low,
         coalesce(dob < DATE '2007-01-01', false) AS early
  FROM emp_changelog)
SELECT 'negative emp_id' AS rule, count(*) FILTER (WHERE neg) AS violations, count(*) FILTER (WHERE neg) AS first_failures FROM f
UNION ALL
SELECT 'salary <= 10000', count(*) FILTER (WHERE low), count(*) FILTER (WHERE low AND NOT neg) FROM f
UNION ALL
SELECT 'dob < 2007-01-01', count(*) FILTER (WHERE early), count(*) FILTER (WHERE early AND NOT neg AND NOT low) FROM f
UNION ALL
SELECT 'any', count(*) FILTER (WHERE neg OR low OR early), count(*) FILTER (WHERE neg OR low OR early) FROM f
"""
