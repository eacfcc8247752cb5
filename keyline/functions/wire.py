"""Column expressions for change messages on the wire.

A message value is UTF-8 JSON. Decoding replaces invalid bytes with U+FFFD;
:func:`inspect` decides whether the text is one strict JSON object, and
:func:`extract_fields` reads each field once with its JSON type. The
expressions here coerce field values the way the consumer's rules read them:

* rule reading (``int()``-like): integers as is, fractions truncated toward
  zero, booleans as 0/1, integer text with surrounding white space as that
  integer; any other non-null value is a coercion error;
* storing into the table: only JSON integers or padded integer text within
  32 bits; text as sent; dates only as valid ``yyyy-MM-dd`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import json_inspect
from keyline.functions.rules import WHITESPACE_CLASS, strip_ws

INT_TEXT = f"^{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*$"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Columns that :func:`inspect` adds: the object's variant, whether the variant parser settled the text, and what the scanner said if not.
VAR = "__v"
SETTLED = "__settled"
SCAN = "__scan"
#: 'empty', 'malformed_json', 'not_an_object' or 'object'.
STATUS = "__status"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def inspect(messages: DataFrame) -> DataFrame:
    """Add the status of each ``text`` and the variant of its object; most texts never leave the JVM."""
    parsed, mark = json_inspect.parsed_alone(F.col("text"))
    d = messages.withColumn("__parsed", parsed)
    d = d.withColumn(SETTLED, F.coalesce(F.try_variant_get("__parsed", "$[1]", "string") == mark, F.lit(False)))
    d = d.withColumn(SCAN, json_inspect.scanned(F.col("text"), F.col(SETTLED)))
    whole = F.when(F.col(SETTLED), F.try_variant_get("__parsed", "$[0]", "variant")).otherwise(F.try_parse_json(f"{SCAN}.wire"))
    return d.withColumn(STATUS, _status()).withColumn(VAR, whole).drop("__parsed")


def _status() -> Column:
    return (
        F.when(F.col("text").isNull() | (F.length("text") == 0), F.lit("empty"))
        .when(F.col(SETTLED), F.when(F.col("text").rlike(r"^[ \t\n\r]*\{"), F.lit("object")).otherwise(F.lit("not_an_object")))
        .otherwise(F.col(f"{SCAN}.status"))
    )


def json_type(value: Column) -> Column:
    """The JSON type of a settled variant; numbers in it are integers."""
    names = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.try_element_at(known, F.substring_index(F.schema_of_variant(value), "<", 1))


def all_types() -> Column:
    """Name and JSON type of every top-level field of an object."""
    fields = F.col(VAR).cast("map<string,variant>")
    settled = F.transform_values(fields, lambda _, v: json_type(v))
    return F.when(F.col(STATUS) == "object", F.when(F.col(SETTLED), settled).otherwise(F.col(f"{SCAN}.types")))


def stored_reason() -> Column:
    """The rejection reason that a dead letter carries, as JSON text if it isn't a string; NULL if absent."""
    value = F.try_variant_get(VAR, f"$.{spec.DLQ_REASON_FIELD}", "variant")
    text = F.when(json_type(value) == "string", F.try_variant_get(value, F.lit("$"), "string")).otherwise(F.to_json(value))
    return F.when(F.col(SETTLED), text).otherwise(F.col(f"{SCAN}.dlq_reason"))


def object_text() -> Column:
    """The object as it was sent, without an earlier rejection reason."""
    earlier = F.try_variant_get(VAR, f"$.{spec.DLQ_REASON_FIELD}", "variant").isNotNull()
    others = F.map_filter(F.col(VAR).cast("map<string,variant>"), lambda name, _: name != spec.DLQ_REASON_FIELD)
    return F.when(F.col(SETTLED), F.when(earlier, F.to_json(others)).otherwise(F.col("text"))).otherwise(F.col(f"{SCAN}.body"))


# Wire fields read by the rules and the apply path, and the Spark types each is
# read as. They are read once per message by :func:`extract_fields`.
FIELD_READS = {
    "action_id": ["decimal(38,0)"],
    "emp_id": ["string", "double", "decimal(38,0)", "boolean"],
    "emp_FN": ["string"],
    "emp_LN": ["string"],
    "emp_dob": ["string", "double"],
    "emp_city": ["string"],
    "emp_salary": ["string", "double", "decimal(38,0)", "boolean"],
    "action": ["string", "double", "boolean"],
}
INTEGER_FIELDS = ["emp_id", "emp_salary"]


# The JSON types each typed read is taken from; None means every type. Every
# use of a double, decimal or boolean read checks the field's JSON type first,
# and a cast that fails costs far more than one that succeeds, so values of
# other types are never cast.
READ_SOURCE_TYPES = {
    "string": None,
    "double": ("integer", "number"),
    "decimal(38,0)": ("integer",),
    "boolean": ("boolean",),
}


def _read_name(field: str, typ: str) -> str:
    return f"__{field}__{typ.split('(')[0]}"


def extract_fields(decoded: DataFrame) -> DataFrame:
    """Read every wire field once from the object variant into plain columns.

    Each field is taken out of the object once as a variant, then cast to
    the Spark types it is read as. Later expressions refer to these columns,
    so each value is extracted and each integer-text pattern matched once per
    message, however many rules look at it.
    """
    out = decoded.withColumns({f"__fv_{f}": F.try_variant_get(F.col(VAR), f"$.{f}", "variant") for f in FIELD_READS})
    out = out.withColumns({
        f"__t_{f}": F.when(F.col(SETTLED), json_type(F.col(f"__fv_{f}"))).otherwise(F.try_element_at(f"{SCAN}.types", F.lit(f)))
        for f in FIELD_READS
    })
    reads = {}
    for f, typs in FIELD_READS.items():
        for typ in typs:
            value = F.try_variant_get(F.col(f"__fv_{f}"), "$", typ)
            sources = READ_SOURCE_TYPES[typ]
            reads[_read_name(f, typ)] = value if sources is None else F.when(F.col(f"__t_{f}").isin(*sources), value)
    return _read_integer_texts(out.withColumns(reads).drop(*[f"__fv_{f}" for f in FIELD_READS]))


def _read_integer_texts(out: DataFrame) -> DataFrame:
    """Add whether each integer field is a text that holds an integer, and that integer."""
    ints = {}
    for f in INTEGER_FIELDS:
        s = F.col(_read_name(f, "string"))
        ints[f"__it_{f}"] = F.coalesce((F.col(f"__t_{f}") == "string") & s.rlike(INT_TEXT), F.lit(False))
    out = out.withColumns(ints)
    # The integer text's value is only read where the text matched the pattern.
    return out.withColumns(
        {f"__ti_{f}": F.when(F.col(f"__it_{f}"), strip_ws(F.col(_read_name(f, "string"))).try_cast("decimal(38,0)"))
         for f in INTEGER_FIELDS}
    )


def read_fields(messages: DataFrame) -> DataFrame:
    """Add what :func:`inspect` and :func:`extract_fields` do, but the variant only of messages that are not plain.

    Taking fields out of a variant one by one costs several times as much as reading a plain message whole.
    """
    d = messages.withColumn("__read", json_inspect.read_texts(F.col("text")))
    plain = F.col("__read.plain")
    d = d.withColumn(SCAN, F.col("__read.scan")).withColumn(SETTLED, (F.length("text") > 0) & F.col("__read.scan").isNull())
    other = F.when(plain.isNull(), F.when(F.col(SETTLED), F.col("text")).otherwise(F.col(f"{SCAN}.wire")))
    status = F.when(plain.isNotNull(), F.lit("object")).otherwise(_status())
    d = d.withColumn(STATUS, status).withColumn(VAR, F.try_parse_json(other))
    d = d.withColumn("__odd", F.when(F.col(VAR).isNotNull(), _variant_reads()))
    read = {}
    for i, (f, typs) in enumerate(FIELD_READS.items()):
        value, odd = plain[f], F.col("__odd")[i]
        kind = "integer" if json_inspect.PLAIN_TYPES[f] == "bigint" else "string"
        read[f"__t_{f}"] = F.when(value.isNotNull(), F.lit(kind)).otherwise(odd["type"])
        for typ in typs:
            sources, other = READ_SOURCE_TYPES[typ], odd[typ.split("(")[0]]
            read[_read_name(f, typ)] = F.coalesce(value.cast(typ), other) if sources is None or kind in sources else other
    return _read_integer_texts(d.withColumns(read)).drop("__read", "__odd")


def _variant_reads() -> Column:
    """For every wire field, in order, its JSON type and its value as each type that a field is read as."""
    found = F.transform(F.array(*[F.lit(f) for f in FIELD_READS]), lambda f: F.struct(
        F.try_variant_get(VAR, F.concat(F.lit("$."), f), "variant").alias("value"), F.try_element_at(f"{SCAN}.types", f).alias("scanned")
    ))
    typed = F.transform(found, lambda x: F.struct(x["value"].alias("value"), F.coalesce(x["scanned"], json_type(x["value"])).alias("type")))

    def read(x: Column, typ: str, sources: tuple[str, ...] | None) -> Column:
        value = F.try_variant_get(x["value"], "$", typ)
        return (value if sources is None else F.when(x["type"].isin(*sources), value)).alias(typ.split("(")[0])

    return F.transform(typed, lambda x: F.struct(x["type"].alias("type"), *[read(x, *item) for item in READ_SOURCE_TYPES.items()]))


def ftype(field: str) -> Column:
    """JSON type of a wire field, NULL when absent."""
    return F.col(f"__t_{field}")


def fvalue(field: str, typ: str) -> Column:
    """Field value read from the object variant as a Spark type (NULL if absent or null)."""
    if typ in FIELD_READS.get(field, []):
        return F.col(_read_name(field, typ))
    return F.try_variant_get(F.col(VAR), f"$.{field}", typ)


def fjson(field: str) -> Column:
    """Field value as JSON text, with the meaning it was sent with; NULL when absent, 'null' for JSON null."""
    value = F.to_json(F.try_variant_get(F.col(VAR), f"$.{field}", "variant"))
    return F.when(F.col(SETTLED), value).otherwise(F.try_element_at(f"{SCAN}.raw", F.lit(field)))


def _plain_json(field: str) -> Column:
    return F.to_json(F.try_variant_get(F.col(VAR), f"$.{field}", "variant"))


def _int_text(field: str) -> Column:
    if field in INTEGER_FIELDS:
        return F.col(f"__it_{field}")
    s = fvalue(field, "string")
    return (ftype(field) == "string") & s.rlike(INT_TEXT)


def _text_int(field: str) -> Column:
    if field in INTEGER_FIELDS:
        return F.col(f"__ti_{field}")
    return strip_ws(fvalue(field, "string")).try_cast("decimal(38,0)")


def _truncated(field: str) -> Column:
    x = fvalue(field, "double")
    return x - (x % F.lit(1.0))


def rule_number(field: str) -> Column:
    """The field as the rules read it, as a double (NULL when absent, null or not coercible)."""
    t = ftype(field)
    return (
        F.when(t == "integer", fvalue(field, "double"))
        .when(t == "number", _truncated(field))
        .when(t == "boolean", F.when(fvalue(field, "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(_int_text(field), _text_int(field).cast("double"))
    )


def coerce_error(field: str) -> Column:
    """True when the field is present, not null and cannot be read as an integer."""
    t = ftype(field)
    return F.coalesce(t.isin("array", "object") | ((t == "string") & ~_int_text(field)), F.lit(False))


def coerced_bigint(field: str) -> Column:
    """The rule reading of a field as BIGINT: truncated fractions, booleans as 0/1."""
    t = ftype(field)
    return (
        F.when(t == "integer", fvalue(field, "decimal(38,0)").try_cast("bigint"))
        .when(t == "number", _truncated(field).try_cast("bigint"))
        .when(t == "boolean", F.when(fvalue(field, "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(_int_text(field), _text_int(field).try_cast("bigint"))
    )


def storable_exact(field: str) -> Column:
    """Exact integer of a JSON integer or padded integer text, else NULL."""
    t = ftype(field)
    return F.when(t == "integer", fvalue(field, "decimal(38,0)")).when(_int_text(field), _text_int(field))


def storable_int32(field: str) -> Column:
    """The value a 32-bit column would store, or NULL when it would refuse it."""
    x = storable_exact(field)
    return F.when((x >= spec.INT32_MIN) & (x <= spec.INT32_MAX), x.cast("int"))


def is_null_field(field: str) -> Column:
    t = ftype(field)
    return t.isNull() | (t == "null")


def truthy_non_string(field: str) -> Column:
    """True for a present value that is not a string and not falsy (null, false, 0, [], {})."""
    t = ftype(field)
    falsy = (
        (t == "null")
        | ((t == "boolean") & ~fvalue(field, "boolean"))
        | (t.isin("integer", "number") & (fvalue(field, "double") == 0))
        | ((t == "array") & (_plain_json(field) == "[]"))
        | ((t == "object") & (_plain_json(field) == "{}"))
    )
    return F.coalesce(t.isNotNull() & (t != "string") & ~falsy, F.lit(False))


def action_text(field: str = "action") -> Column:
    """Trimmed, lower-cased action string; '' when absent or falsy."""
    s = F.when(ftype(field) == "string", fvalue(field, "string"))
    return F.lower(strip_ws(F.coalesce(s, F.lit(""))))


def dob_rule_fails(field: str, cutoff: str) -> Column:
    """The date rule: a truthy value whose text sorts below the cutoff."""
    t = ftype(field)
    s = fvalue(field, "string")
    as_text = (t == "string") & (s != "") & (s < F.lit(cutoff))
    as_number = t.isin("integer", "number") & (fvalue(field, "double") != 0) & (_plain_json(field) < F.lit(cutoff))
    return F.coalesce(as_text | as_number, F.lit(False))


def stored_date(field: str) -> Column:
    """The date a DATE column stores from the field, NULL when absent, null or invalid."""
    s = fvalue(field, "string")
    return F.when((ftype(field) == "string") & s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def too_long(field: str) -> Column:
    return F.coalesce(F.char_length(fvalue(field, "string")) > spec.MAX_TEXT_CHARS, F.lit(False))


def delete_key(field: str = "emp_id") -> Column:
    """The key a delete acts on: an integer, integral number or integer text; else NULL."""
    t = ftype(field)
    x = fvalue(field, "double")
    return (
        F.when(t == "integer", fvalue(field, "decimal(38,0)").try_cast("bigint"))
        .when((t == "number") & ((x % F.lit(1.0)) == 0), x.try_cast("bigint"))
        .when(_int_text(field), _text_int(field).try_cast("bigint"))
    )
