"""Column expressions for validating typed change rows.

The rules run in a fixed order and the first failure names the reason; an
empty reason means the change is valid. Deletes are validated like any other
change, on the image they carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyline import spec

# Characters Python's str.strip() removes: Unicode White_Space plus the
# ASCII information separators U+001C..U+001F.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_action(col: Column) -> Column:
    """Trimmed, lower-cased action text; NULL counts as ''."""
    return F.lower(strip_ws(F.coalesce(col, F.lit(""))))


def is_delete(action: Column) -> Column:
    return normalize_action(action) == F.lit(spec.DELETE_ACTION)


def fold_city(city: Column) -> Column:
    """City as reports group it: case and outer white space don't matter."""
    return F.lower(strip_ws(city))


def negative_id(emp_id: Column) -> Column:
    return F.coalesce(emp_id < 0, F.lit(False))


def low_salary(salary: Column, rules: spec.Rules = spec.DEFAULT_RULES) -> Column:
    return F.coalesce(salary <= F.lit(rules.salary_floor), F.lit(False))


def early_dob(dob: Column, rules: spec.Rules = spec.DEFAULT_RULES) -> Column:
    return F.coalesce(dob < F.to_date(F.lit(rules.dob_cutoff)), F.lit(False))


def first_failure(
    emp_id: Column, salary: Column, dob: Column, rules: spec.Rules = spec.DEFAULT_RULES
) -> Column:
    """Reason of the first failing rule, or '' when all pass."""
    return (
        F.when(negative_id(emp_id), F.lit(rules.negative_id_reason))
        .when(low_salary(salary, rules), F.lit(rules.salary_reason))
        .when(early_dob(dob, rules), F.lit(rules.dob_reason))
        .otherwise(F.lit(""))
    )


def first_match(checks: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first true condition in a caller's own list, or ''; a NULL condition passes."""
    if any(not reason for _, reason in checks):
        raise ValueError("every rule needs a reason text")
    return F.coalesce(*[F.when(condition, F.lit(reason)) for condition, reason in checks], F.lit(""))


def refusal_cause(emp_id: Column, texts: list[Column], action: Column) -> Column:
    """Why the destination table would refuse an upsert, or NULL.

    Deletes are never refused. Causes, first match wins: NULL key, key outside
    32 bits, a text column over the length limit.
    """
    too_long = F.lit(False)
    for t in texts:
        too_long = too_long | F.coalesce(F.char_length(t) > spec.MAX_TEXT_CHARS, F.lit(False))
    return (
        F.when(is_delete(action), F.lit(None).cast("string"))
        .when(emp_id.isNull(), F.lit(spec.CAUSE_NULL_KEY))
        .when((emp_id < spec.INT32_MIN) | (emp_id > spec.INT32_MAX), F.lit(spec.CAUSE_BAD_INTEGER))
        .when(too_long, F.lit(spec.CAUSE_TOO_LONG))
    )


def attrs_differ(left: str, right: str) -> Column:
    """True when any of the five attributes differ, NULL equal to NULL."""
    cond = F.lit(False)
    for c in spec.ATTRS:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond
