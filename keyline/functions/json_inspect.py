"""Is a message text one strict JSON object, and of which JSON types are its fields?

Spark's variant parser answers for ordinary texts, inside the JVM. Three things it can't settle are left
to a strict scanner in Python, which only sees the texts that need it:

* texts that it refuses: malformed ones, but also objects with repeated names, very deep ones and very long numbers
* numbers with a fraction or exponent, or of 19 digits and more, which it stores so that ``1.0`` looks like ``1``
* escaped surrogates, of which half a pair can't be stored as UTF-8

Most change messages hold numbers and texts where they should: :func:`read_texts` reads all their fields at once.

The parser stops after the first value and ignores what follows. So each text is parsed as the first element of an array
that ends with a random mark: only if the mark comes second was the text exactly one value.
"""

from __future__ import annotations

import json
import re
import sys
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from keyline import spec

# Ship this module's code with the UDF so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The scanner travels by value, so it refers to these and not to the package.
_WIRE_FIELDS = tuple(spec.WIRE_FIELDS)
_REASON = spec.DLQ_REASON_FIELD

#: Texts that the variant parser reads without an error but not exactly.
INEXACT = r"[0-9][.eE]|[0-9]{19}|\\u[dD]"

#: What the scanner says of a text. ``wire`` holds the wire fields in a form that the variant parser
#: reads, ``raw`` their JSON text as sent, and ``body`` the object as sent but without an earlier rejection reason.
SCANNED = "status string, wire string, body string, dlq_reason string, types map<string,string>, raw map<string,string>"
_ARROW = pa.struct([
    ("status", pa.string()), ("wire", pa.string()), ("body", pa.string()), ("dlq_reason", pa.string()),
    ("types", pa.map_(pa.string(), pa.string())), ("raw", pa.map_(pa.string(), pa.string())),
])

_TOKEN = re.compile(
    r'[ \t\n\r]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(?P<integer>-?(?:0|[1-9][0-9]*+)(?![.eE0-9]))|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"|(?P<boolean>true|false)|(?P<null>null)|(?P<sign>[\[\]{},:]))"
)
_BLANK = re.compile(r"[ \t\n\r]*")
_LONE_SURROGATES = re.compile("[\ud800-\udfff]")
#: An integer column of any kind refuses longer numbers, and their first digits decide every rule.
_DIGITS = 38


def _storable(text: str) -> str:
    """JSON may hold half of a character pair, which UTF-8 can't; it becomes the replacement character."""
    return _LONE_SURROGATES.sub("\ufffd", text)


def scan(text: str) -> tuple[str, list[tuple[str, str, str]]] | None:
    """JSON type of the one value in ``text`` and, for an object, its members as name, type and value text.

    Names are as written, quotes included. None if ``text`` is not one strict JSON value. Depth and length are not limited.
    """
    at, open_, expect, top, members, name, begun = 0, [], "value", None, [], None, 0
    while True:
        if expect == "end":
            return (top, members) if _BLANK.fullmatch(text, at) else None
        token = _TOKEN.match(text, at)
        if token is None:
            return None
        kind, value, start, at = token.lastgroup, token[token.lastgroup], token.start(token.lastgroup), token.end()
        closed = False
        if kind == "sign":
            if value in "[{" and expect in ("value", "value or ]"):
                kind = "array" if value == "[" else "object"
                if not open_:
                    top = kind
                elif open_ == ["object"]:
                    begun = start
                open_.append(kind)
                expect = "value or ]" if value == "[" else "name or }"
            elif value == "]" and expect in ("value or ]", ", or ]") or value == "}" and expect in ("name or }", ", or }"):
                kind, closed = open_.pop(), True
            elif value == ":" and expect == ":":
                expect = "value"
            elif value == "," and expect in (", or ]", ", or }"):
                expect = "value" if expect == ", or ]" else "name"
            else:
                return None
        elif kind == "string" and expect in ("name", "name or }"):
            if len(open_) == 1:
                name = value
            expect = ":"
        elif expect in ("value", "value or ]"):
            closed = True
            if not open_:
                top = kind
            elif open_ == ["object"]:
                begun = start
        else:
            return None
        if closed:
            if open_ == ["object"]:
                members.append((name, kind, text[begun:at]))
            expect = "end" if not open_ else ", or ]" if open_[-1] == "array" else ", or }"


def _unquoted(value: str) -> str:
    return json.loads(value) if "\\" in value else value[1:-1]


def _readable(kind: str, value: str) -> str:
    """A value that gives the same verdicts and that the variant parser can read."""
    if kind == "string":
        return json.dumps(_storable(json.loads(value)), ensure_ascii=False) if "\\" in value else value
    if kind == "integer":
        return value[: _DIGITS + value.startswith("-")]
    if kind == "number":
        return repr(max(-sys.float_info.max, min(sys.float_info.max, float(value))))
    if kind in ("array", "object"):
        empty = len(value[1:-1].strip(" \t\n\r")) == 0
        return {"array": "[]" if empty else "[0]", "object": "{}" if empty else '{"a":0}'}[kind]
    return value


def inspect_text(text: str) -> dict:
    """What :data:`SCANNED` says of one text that is not empty."""
    found = scan(text)
    if found is None or found[0] != "object":
        return {"status": "malformed_json" if found is None else "not_an_object"}
    # Of members with one name, the last counts.
    members = {_unquoted(name): (name, kind, value) for name, kind, value in found[1]}
    wire = {f: members[f] for f in _WIRE_FIELDS if f in members}
    reason = members.get(_REASON)
    if reason is not None:
        reason = _storable(_unquoted(reason[2]) if reason[1] == "string" else reason[2])
    return {
        "status": "object",
        "wire": "{" + ",".join(f'"{f}":{_readable(kind, value)}' for f, (_, kind, value) in wire.items()) + "}",
        "body": "{" + ",".join(f"{name}:{value}" for key, (name, _, value) in members.items() if key != _REASON) + "}",
        "dlq_reason": reason,
        "types": list({_storable(key): kind for key, (_, kind, _) in members.items()}.items()),
        "raw": [(f, value) for f, (_, _, value) in wire.items()],
    }


def _scan_texts(texts: pa.Array) -> pa.Array:
    asked = texts.is_valid()
    found = pa.array([inspect_text(t) for t in texts.filter(asked).to_pylist()], _ARROW)
    places = pc.subtract(pc.cumulative_sum(asked.cast(pa.int64())), 1)
    return found.take(pc.if_else(asked, places, None))


#: Fields of a plain message; absent ones are NULL, as no rule tells them from null.
PLAIN_TYPES = {f: "bigint" if f in ("action_id", "emp_id", "emp_salary") else "string" for f in _WIRE_FIELDS}
_PLAIN_ARROW = pa.struct([(f, pa.int64() if t == "bigint" else pa.string()) for f, t in PLAIN_TYPES.items()])


_READ_ARROW = pa.struct([("plain", _PLAIN_ARROW), ("scan", _ARROW)])
#: Python and the variant parser limit how deep values lie in each other; texts with more brackets go to the scanner, which doesn't.
_BRACKETS = 400


def _unrepeated(members: list[tuple[str, object]]) -> dict:
    found = dict(members)
    if len(found) != len(members):
        raise ValueError("a name is repeated")
    return found


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _read_texts(texts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(object_pairs_hook=_unrepeated, parse_constant=_not_json).decode
    kinds = [(f, (int if t == "bigint" else str, type(None))) for f, t in PLAIN_TYPES.items()]
    rows, scans = [], []
    for text, inexact in zip(texts.to_pylist(), pc.match_substring_regex(texts, INEXACT).to_pylist()):
        row = scan_ = None
        if text:
            try:
                value = None if inexact or text.count("[") + text.count("{") > _BRACKETS else (decode(text),)
            except ValueError:
                value = None
            if value is None:
                scan_ = inspect_text(text)
            elif type(value[0]) is dict and _REASON not in value[0]:
                row = [value[0].get(f) for f, _ in kinds]
                if not all([type(v) in kind for v, (_, kind) in zip(row, kinds)]):
                    row = None
        rows.append(row)
        scans.append(scan_)
    absent = [None] * len(kinds)
    columns = zip(*[row or absent for row in rows]) if rows else [()] * len(kinds)
    fields = [pa.array(column, field.type) for column, field in zip(columns, _PLAIN_ARROW)]
    plain = pa.StructArray.from_arrays(fields, fields=list(_PLAIN_ARROW), mask=pa.array([row is None for row in rows], pa.bool_()))
    return pa.StructArray.from_arrays([plain, pa.array(scans, _ARROW)], fields=list(_READ_ARROW))


def read_texts(text: Column) -> Column:
    """``plain``: the wire fields of an object that holds each with its usual type, or null. ``scan``: what the strict scanner says.

    The scanner is asked about the same texts as by :func:`scanned`. Both are NULL for an empty text and for one that the variant
    parser reads exactly but that is not plain: another JSON value, a field of another type or an earlier rejection reason.
    """
    plain = ", ".join(f"{f}: {t}" for f, t in PLAIN_TYPES.items())
    scan_ = SCANNED.replace(" string", ": string").replace(" map", ": map")
    return arrow_udf(_read_texts, f"plain struct<{plain}>, scan struct<{scan_}>")(text)


def parsed_alone(text: Column) -> tuple[Column, str]:
    """The variant of an array of ``text`` and the mark returned with it; NULL if the variant parser can't settle the text."""
    mark = uuid.uuid4().hex
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))
    return F.when((F.length(text) > 0) & ~text.rlike(INEXACT), F.try_parse_json(wrapped)), mark


def scanned(text: Column, settled: Column) -> Column:
    """What the strict scanner says of the texts that are neither empty nor ``settled``, else NULL."""
    return arrow_udf(_scan_texts, SCANNED)(F.when((F.length(text) > 0) & ~settled, text))
