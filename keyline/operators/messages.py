"""Change messages: encode the change log, decode and route topic messages.

Producer side: :func:`project_to_wire` renames columns to wire names and
renders the date as text; :func:`encode_messages` turns wire rows into key and
value text (JSON with explicit nulls).

Consumer side: :func:`decode` adds the decoded text, its status as strict
JSON and the object's fields; :func:`route` gives every message exactly
one outcome (skip, quarantine, dlq, delete or upsert) with its reason, and the
typed image an acting message carries. Everything before the per-key choice of
the winning change is a narrow projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import wire as W
from keyline.operators import ordering

POSITION_COLS = ["topic", "partition", "offset"]


# ---------------------------------------------------------------- producer side


def project_to_wire(changes: DataFrame, null_date_text: str | None = None) -> DataFrame:
    """Change-log rows under wire names; the birth date as yyyy-MM-dd text.

    ``null_date_text`` is what a NULL date becomes (default JSON null; 'None'
    reproduces a producer that printed Python's None).
    """
    dob = F.date_format(F.col("dob"), "yyyy-MM-dd")
    if null_date_text is not None:
        dob = F.coalesce(dob, F.lit(null_date_text))
    return changes.select(
        F.col("action_id").cast("bigint").alias("action_id"),
        F.col("emp_id").cast("bigint").alias("emp_id"),
        F.col("first_name").alias("emp_FN"),
        F.col("last_name").alias("emp_LN"),
        dob.alias("emp_dob"),
        F.col("city").alias("emp_city"),
        F.col("salary").cast("int").alias("emp_salary"),
        F.col("action"),
    )


def message_key(emp_id: Column) -> Column:
    """The message key: the id as decimal text, 'None' when NULL."""
    return F.coalesce(emp_id.cast("string"), F.lit("None"))


def message_value(wire_row_cols: list[str] | None = None) -> Column:
    """JSON object of the eight wire fields, NULLs written as null."""
    cols = wire_row_cols or spec.WIRE_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def encode_messages(wire: DataFrame) -> DataFrame:
    """action_id, key text and JSON value text for each wire row."""
    return wire.select("action_id", message_key(F.col("emp_id")).alias("key"), message_value().alias("value"))


def partition_of(key: Column, partitions: int) -> Column:
    """Topic partition of a key: a stable hash of its text, modulo the partition count."""
    return F.pmod(F.crc32(key.cast("binary")), F.lit(partitions)).cast("int")


# ---------------------------------------------------------------- consumer side


def select_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """``columns`` of the rows of ``df`` where ``condition`` holds.

    Written as a flatMap (each row yields its projection or nothing) rather
    than a filter. Catalyst pushes a filter on a routing result below the
    projections that compute it and inlines every rule and field read into
    the filter, so each message would be read again once per reference; a
    generator keeps the routing computed once per message.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 with U+FFFD), its status and the fields of its object."""
    return W.extract_fields(W.inspect(messages.withColumn("text", W.decode_utf8(F.col("value")))))


def decode_to_route(messages: DataFrame) -> DataFrame:
    """As :func:`decode`, with all that :func:`route` and dead letters need, but no variant of messages in the usual form."""
    return W.read_fields(messages.withColumn("text", W.decode_utf8(F.col("value"))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, decoded text and status of every message."""
    d = W.inspect(messages.withColumn("text", W.decode_utf8(F.col("value"))))
    return d.select(*POSITION_COLS, "text", F.col(W.STATUS).alias("status"))


def _od(outcome: str, detail) -> Column:
    return F.struct(F.lit(outcome).alias("o"), F.lit(detail).alias("d"))


def route(decoded: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES, need_sequence: bool = True) -> DataFrame:
    """Add ``outcome`` and ``detail`` to decoded messages, plus the acting image.

    First match wins: skip (NULL or empty value); quarantine for text that is
    not one JSON object or a truthy non-string action; dlq for the first
    failing rule (a value the rules cannot read gives 'validation exception:
    <field>' at that rule's place); quarantine for upserts the table would
    refuse; quarantine for acting messages without an integer action_id
    (unless ``need_sequence`` is off); then delete or upsert.
    """
    status = F.col(W.STATUS)
    # Values that several rules look at are columns of their own, so that each is worked out once.
    decoded = decoded.withColumns({
        "__deleting": W.action_text() == spec.DELETE_ACTION,
        "__id": W.storable_int32("emp_id"),
        "r_dob": W.stored_date("emp_dob"),
        "r_salary": W.storable_int32("emp_salary"),
    })
    deleting, bad_date = F.col("__deleting"), ~W.is_null_field("emp_dob") & F.col("r_dob").isNull()
    id_num = W.rule_number("emp_id")
    sal_num = W.rule_number("emp_salary")
    storable_sal = W.is_null_field("emp_salary") | F.col("r_salary").isNotNull()
    too_long = W.too_long("emp_FN") | W.too_long("emp_LN") | W.too_long("emp_city")

    outcome_detail = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), _od("skip", ""))
        .when(status == "malformed_json", _od("quarantine", spec.CAUSE_MALFORMED))
        .when(status == "not_an_object", _od("quarantine", spec.CAUSE_NOT_OBJECT))
        .when(W.truthy_non_string("action"), _od("quarantine", spec.CAUSE_BAD_ACTION))
        .when(W.coerce_error("emp_id"), _od("dlq", "validation exception: emp_id"))
        .when(F.coalesce(id_num < 0, F.lit(False)), _od("dlq", rules.negative_id_reason))
        .when(W.coerce_error("emp_salary"), _od("dlq", "validation exception: emp_salary"))
        .when(
            F.coalesce(sal_num <= F.lit(float(rules.salary_floor)), F.lit(False)),
            _od("dlq", rules.salary_reason),
        )
        .when(W.dob_rule_fails("emp_dob", rules.dob_cutoff), _od("dlq", rules.dob_reason))
        .when(~deleting & W.is_null_field("emp_id"), _od("quarantine", spec.CAUSE_NULL_KEY))
        .when(
            ~deleting & (F.col("__id").isNull() | ~storable_sal),
            _od("quarantine", spec.CAUSE_BAD_INTEGER),
        )
        .when(~deleting & too_long, _od("quarantine", spec.CAUSE_TOO_LONG))
        .when(~deleting & bad_date, _od("quarantine", spec.CAUSE_BAD_DATE))
        .when(
            F.lit(need_sequence) & F.coalesce(W.ftype("action_id") != "integer", F.lit(True)),
            _od("quarantine", spec.CAUSE_MISSING_SEQUENCE),
        )
        .when(deleting, _od("delete", ""))
        .otherwise(_od("upsert", ""))
    )
    out = decoded.withColumn("__od", outcome_detail)
    out = out.withColumn("outcome", F.col("__od.o")).withColumn("detail", F.col("__od.d")).drop("__od")
    return out.withColumns(
        {
            "r_action_id": W.fvalue("action_id", "decimal(38,0)").try_cast("bigint"),
            "r_emp_id": F.when(F.col("outcome") == "delete", W.delete_key("emp_id")).otherwise(F.col("__id").cast("bigint")),
            "r_first_name": W.fvalue("emp_FN", "string"),
            "r_last_name": W.fvalue("emp_LN", "string"),
            "r_city": W.fvalue("emp_city", "string"),
        }
    ).drop("__deleting", "__id")


def route_events(messages: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """topic, partition, offset, outcome and detail of every message."""
    return route(decode_to_route(messages), rules).select(*POSITION_COLS, "outcome", "detail")


ACTING_OUTCOMES = ("delete", "upsert")


def latest_acting(routed: DataFrame, carry: Sequence[str] = (), prefer: Column | None = None) -> DataFrame:
    """Per key the acting change (delete or upsert) with the highest action_id.

    Ties on action_id go to the larger ``prefer`` value when given, then the
    later timestamp, then the later offset. Rows are typed change rows:
    emp_id, action_id, action ('delete' or 'upsert'), the five attributes,
    timestamp, offset and the ``carry`` columns.

    Messages that do not act get a NULL key and ordering, which the
    aggregation sets aside (max_by skips NULL orderings; the NULL key group is
    dropped after a map-side partial aggregation has shrunk it to one row per
    task). A filter on the outcome instead would be pushed below the routing
    projection and evaluate every rule again inside the filter.
    """
    acting = F.col("outcome").isin(*ACTING_OUTCOMES) & F.col("r_emp_id").isNotNull()
    image = F.struct(
        F.col("r_emp_id").alias("emp_id"),
        F.col("r_action_id").alias("action_id"),
        F.when(F.col("outcome") == "delete", F.lit(spec.DELETE_ACTION)).otherwise(F.lit("upsert")).alias("action"),
        F.col("r_first_name").alias("first_name"),
        F.col("r_last_name").alias("last_name"),
        F.col("r_dob").alias("dob"),
        F.col("r_city").alias("city"),
        F.col("r_salary").alias("salary"),
        F.col("timestamp"),
        F.col("offset"),
        *[F.col(c) for c in carry],
    )
    order = [F.col("r_action_id")]
    if prefer is not None:
        order.append(prefer.alias("__prefer"))
    order += [F.col("timestamp"), F.col("offset")]
    keyed = routed.select(
        F.when(acting, F.col("r_emp_id")).alias("__key"),
        F.when(acting, F.struct(*order)).alias("__order"),
        image.alias("__row"),
    )
    latest = keyed.groupBy("__key").agg(F.max_by("__row", "__order").alias("__row"))
    # Only the NULL key group has no winning row. The key is returned from
    # the aggregated row, not the grouping column, so that filters on it,
    # written or inferred from later joins, stay above the aggregation.
    return latest.where(F.col("__row").isNotNull()).select("__row.*")


def replica_from_messages(routed: DataFrame) -> DataFrame:
    """The replica that consuming the routed messages yields."""
    latest = latest_acting(routed)
    return latest.where(F.col("action") != spec.DELETE_ACTION).select(*spec.TABLE_COLUMNS, "action_id")


def replicate_topic(messages: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Replica from a whole topic: highest action_id per key wins, deletes stay deleted."""
    return replica_from_messages(route(decode_to_route(messages), rules))


def project_from_wire(messages: DataFrame) -> DataFrame:
    """For each JSON-object message, the eight wire fields as raw JSON text (NULL if absent)."""
    d = decode(messages).where(F.col(W.STATUS) == "object")
    names = {
        "action_id": "action_id", "emp_id": "emp_id", "emp_FN": "first_name", "emp_LN": "last_name",
        "emp_dob": "dob", "emp_city": "city", "emp_salary": "salary", "action": "action",
    }
    return d.select(*POSITION_COLS, *[W.fjson(f).alias(c) for f, c in names.items()])


def normalize_events(messages: DataFrame) -> DataFrame:
    """Tidy action text and the rule reading of emp_id and emp_salary."""
    d = decode(messages)
    id_err = W.coerce_error("emp_id")
    sal_err = W.coerce_error("emp_salary")
    return select_where(
        d,
        (F.col(W.STATUS) == "object") & ~W.truthy_non_string("action"),
        *POSITION_COLS,
        W.action_text().alias("action"),
        W.coerced_bigint("emp_id").alias("emp_id"),
        W.coerced_bigint("emp_salary").alias("salary"),
        F.when(id_err, F.lit("emp_id")).when(sal_err, F.lit("emp_salary")).alias("coerce_error"),
    )


def with_dlq_payload(routed: DataFrame) -> DataFrame:
    """Add ``payload`` to dead letters: the object as it was sent, with _dlq_reason set."""
    opened = F.regexp_replace(W.object_text(), r"\}[ \t\n\r]*$", "")
    tail = F.substring_index(F.to_json(F.struct(F.col("detail").alias(spec.DLQ_REASON_FIELD))), "{", -1)
    comma = F.when(F.col("__opened").rlike(r"^[ \t\n\r]*\{[ \t\n\r]*$"), F.lit("")).otherwise(F.lit(", "))
    routed = routed.withColumn("__opened", F.when(F.col("outcome") == "dlq", opened))
    return routed.withColumn("payload", F.concat("__opened", comma, tail)).drop("__opened")


def annotate_dead_letters(messages: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """For each dead-lettered message: the payload to publish and its reason."""
    routed = with_dlq_payload(route(decode_to_route(messages), rules))
    return select_where(routed, F.col("outcome") == "dlq", *POSITION_COLS, "payload", F.col("detail").alias("reason"))


def quarantine_bad_records(messages: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Quarantined messages with key and value text and the cause."""
    routed = route(decode_to_route(messages), rules)
    return select_where(
        routed,
        F.col("outcome") == "quarantine",
        *POSITION_COLS,
        W.decode_utf8(F.col("key")).alias("key"),
        F.col("text").alias("value"),
        F.col("detail").alias("cause"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
PROJECT_TO_WIRE_SQL = """
SELECT action_id, emp_id, first_name AS emp_FN, last_name AS emp_LN, strftime(dob, '%Y-%m-%d') AS emp_dob,
       city AS emp_city, salary AS emp_salary, action
FROM emp_changelog
"""
