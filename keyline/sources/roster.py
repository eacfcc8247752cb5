"""The seed CSV export: parse its lines into typed employee rows.

The export is one line per row with a display-name header, month-first dates
without padding (``3/4/2013``), CRLF line ends and occasional quoting. Lines
arrive as (line_no, line) rows, so parsing is a narrow projection with no
shuffle. A line parses when it has exactly six fields, an integer id, an
empty or 32-bit salary and an empty or valid month/day/year date; other lines
go to quarantine with the first failing check as the cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions.rules import WHITESPACE_CLASS

# Split on commas that are followed by an even number of double quotes.
_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _clean(field: Column) -> Column:
    """Drop leading white space, remove enclosing quotes; '' becomes NULL."""
    raw = F.regexp_replace(field, f"^{WHITESPACE_CLASS}+", "")
    inner = F.regexp_replace(F.regexp_extract(raw, '^"(.*)"$', 1), '""', '"')
    value = F.when(raw.rlike('^".*"$'), inner).otherwise(raw)
    return F.when(value != "", value)


def _mdy_date(text: Column) -> Column:
    m = F.regexp_extract(text, _MDY, 1)
    d = F.regexp_extract(text, _MDY, 2)
    y = F.regexp_extract(text, _MDY, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(_MDY), F.try_to_date(iso, "yyyy-MM-dd"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and ``cause`` (NULL when it parses).

    The header (line 0) and blank lines are dropped.
    """
    body = F.regexp_replace(F.col("line"), "\r$", "")
    d = lines.withColumn("__body", body).where(
        (F.col("line_no") != 0) & (F.regexp_replace(F.col("__body"), f"{WHITESPACE_CLASS}", "") != "")
    )
    d = d.withColumn("__fields", F.transform(F.split(F.col("__body"), _SPLIT, -1), _clean))
    d = d.withColumns({f"__f{i}": F.get(F.col("__fields"), i) for i in range(6)})
    id_ok = F.coalesce(F.col("__f0").rlike("^-?[0-9]+$"), F.lit(False))
    emp_id = F.when(id_ok, F.col("__f0").try_cast("bigint"))
    salary = F.col("__f5").try_cast("decimal(38,0)")
    salary_ok = F.col("__f5").isNull() | (
        F.col("__f5").rlike("^-?[0-9]+$") & (salary >= spec.INT32_MIN) & (salary <= spec.INT32_MAX)
    )
    dob = _mdy_date(F.col("__f3"))
    dob_ok = F.col("__f3").isNull() | dob.isNotNull()
    cause = (
        F.when(F.size("__fields") != 6, F.lit("field_count"))
        .when(emp_id.isNull(), F.lit("bad_id"))
        .when(~dob_ok, F.lit("bad_date"))
        .when(~F.coalesce(salary_ok, F.lit(False)), F.lit("bad_salary"))
    )
    return d.select(
        "line_no",
        "line",
        emp_id.alias("emp_id"),
        F.col("__f1").alias("first_name"),
        F.col("__f2").alias("last_name"),
        dob.alias("dob"),
        F.col("__f4").alias("city"),
        F.when(salary_ok, salary.cast("int")).alias("salary"),
        cause.alias("cause"),
    )


def load_seed_csv(lines: DataFrame) -> DataFrame:
    """Parsed roster rows: line_no and the six typed columns; repeated lines repeat."""
    return classify_lines(lines).where(F.col("cause").isNull()).select("line_no", *spec.TABLE_COLUMNS)


def repeated_ids(parsed: DataFrame) -> DataFrame:
    """emp_id values found on more than one parsed line, with the line count."""
    return (
        parsed.groupBy("emp_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.min("line_no").alias("first_line_no"))
        .where(F.col("lines") > 1)
    )
