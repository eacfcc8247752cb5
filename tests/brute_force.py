"""Plain-Python versions of the message rules, row at a time, used as test oracles.

They follow the consumer's behaviour step by step (decode, parse, read the
action, run the rules, check what the table would store) so that the Spark
expressions can be compared with an independent, obviously sequential form.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0                　"
INT_TEXT = re.compile(f"^[{re.escape(WS)}]*[+-]?[0-9]+[{re.escape(WS)}]*$")


class _F(float):
    pass


def _const(name):
    raise ValueError(name)


def parse(raw: bytes | None):
    """Returns ('skip'|'malformed_json'|'not_an_object'|'object', obj)."""
    if raw is None or len(raw) == 0:
        return "skip", None
    text = raw.decode("utf-8", errors="replace")
    try:
        doc = json.JSONDecoder(parse_float=_F, parse_constant=_const).decode(text)
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "not_an_object", None
    return "object", doc


def _rule_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v.strip(WS))
    raise ValueError("not an integer")


def _store_int(v):
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int) and not isinstance(v, float):
        x = v
    elif isinstance(v, str) and INT_TEXT.match(v):
        x = int(v.strip(WS))
    else:
        return None, False
    if -(2**31) <= x <= 2**31 - 1:
        return x, True
    return None, False


def _falsy(v):
    return v is None or v is False or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0) or v in ([], {}) or v == ""


def route(raw: bytes | None, salary_floor: int = 10000, cutoff: str = "2007-01-01", drop_reason: bool = False):
    """(outcome, detail, image) for one message value."""
    status, doc = parse(raw)
    if status == "skip":
        return "skip", "", None
    if status != "object":
        return "quarantine", status, None
    if drop_reason:
        doc.pop("_dlq_reason", None)
    a = doc.get("action")
    if isinstance(a, str):
        action = a.strip(WS).lower()
    elif _falsy(a):
        action = ""
    else:
        return "quarantine", "bad_action", None
    try:
        i = _rule_int(doc.get("emp_id"))
    except ValueError:
        return "dlq", "validation exception: emp_id", None
    if i is not None and i < 0:
        return "dlq", "negative emp_id", None
    try:
        s = _rule_int(doc.get("emp_salary"))
    except ValueError:
        return "dlq", "validation exception: emp_salary", None
    if s is not None and s <= salary_floor:
        return "dlq", f"salary <= {salary_floor}", None
    dob = doc.get("emp_dob")
    if dob and not isinstance(dob, (bool, list, dict)):
        text = dob if isinstance(dob, str) else json.dumps(dob)
        if text < cutoff:
            return "dlq", f"dob < {cutoff}", None
    deleting = action == "delete"
    if not deleting:
        if doc.get("emp_id") is None:
            return "quarantine", "null_key", None
        emp_id, ok = _store_int(doc.get("emp_id"))
        if not ok:
            return "quarantine", "bad_integer", None
        sal = doc.get("emp_salary")
        if sal is not None:
            sal, ok = _store_int(sal)
            if not ok:
                return "quarantine", "bad_integer", None
        for f in ("emp_FN", "emp_LN", "emp_city"):
            v = doc.get(f)
            if isinstance(v, str) and len(v) > 100:
                return "quarantine", "too_long", None
        d = doc.get("emp_dob")
        day = None
        if d is not None:
            if not (isinstance(d, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d)):
                return "quarantine", "bad_date", None
            try:
                day = dt.date.fromisoformat(d)
            except ValueError:
                return "quarantine", "bad_date", None
    aid = doc.get("action_id")
    if not (isinstance(aid, int) and not isinstance(aid, (bool, float))):
        return "quarantine", "missing_sequence", None
    if deleting:
        return "delete", "", None
    image = (emp_id, doc.get("emp_FN"), doc.get("emp_LN"), day, doc.get("emp_city"), sal, aid)
    return "upsert", "", image


def replay_statements(table: dict, edits: list, ops=("INSERT", "UPDATE", "DELETE"), generate=True):
    """Run statements one by one on a dict {emp_id: image}; return (changes, final table).

    ``edits`` holds tuples (edit_seq, op, emp_id, new_emp_id, image).
    """
    rows = dict(table)
    next_key = max(table) if table else 0
    changes = []
    for seq, op, k, new_k, img in sorted(edits, key=lambda e: e[0]):
        op = op.upper()
        if op not in ops:
            continue
        if op == "INSERT":
            if k is None:
                if not generate:
                    continue
                next_key += 1
                k = next_key
            if k in rows:
                continue
            rows[k] = img
            changes.append((seq, "INSERT", k, img))
        elif op == "UPDATE":
            if k is None or k not in rows:
                continue
            if new_k is not None and new_k != k:
                if new_k in rows:
                    continue
                del rows[k]
                rows[new_k] = img
                changes.append((seq, "UPDATE", new_k, img))
            else:
                rows[k] = img
                changes.append((seq, "UPDATE", k, img))
        elif op == "DELETE":
            if k is None or k not in rows:
                continue
            changes.append((seq, "DELETE", k, rows.pop(k)))
    return changes, rows
