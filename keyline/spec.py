"""Layout of the employee table, its change log and its wire format.

Everything that must match the source system exactly lives here: column
names, wire field names, the three validation rules and the text limits of
the destination table.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "emp_id"
SEQ = "action_id"

# The five non-key attributes of an employee row, in table order.
ATTRS = ["first_name", "last_name", "dob", "city", "salary"]
TEXT_ATTRS = ["first_name", "last_name", "city"]
TABLE_COLUMNS = [KEY] + ATTRS
CHANGELOG_COLUMNS = [SEQ, KEY] + ATTRS + ["action"]

# Wire (message) field names for each change-log column, in message order.
WIRE_NAMES = {
    "action_id": "action_id",
    "emp_id": "emp_id",
    "first_name": "emp_FN",
    "last_name": "emp_LN",
    "dob": "emp_dob",
    "city": "emp_city",
    "salary": "emp_salary",
    "action": "action",
}
WIRE_FIELDS = list(WIRE_NAMES.values())

# Destination text columns are VARCHAR(100); integers are 32-bit.
MAX_TEXT_CHARS = 100
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Actions: only a trimmed, lower-cased 'delete' deletes; everything else upserts.
DELETE_ACTION = "delete"

# Quarantine causes, in the order they are checked.
CAUSE_MALFORMED = "malformed_json"
CAUSE_NOT_OBJECT = "not_an_object"
CAUSE_BAD_ACTION = "bad_action"
CAUSE_NULL_KEY = "null_key"
CAUSE_BAD_INTEGER = "bad_integer"
CAUSE_TOO_LONG = "too_long"
CAUSE_BAD_DATE = "bad_date"
CAUSE_MISSING_SEQUENCE = "missing_sequence"

DLQ_REASON_FIELD = "_dlq_reason"


@dataclass(frozen=True)
class Rules:
    """The three validation rules, checked in this order.

    A change is rejected when its id is negative, its salary is at or below
    ``salary_floor`` or its birth date is before ``dob_cutoff``. NULL values
    pass every rule. The date rule rejects people born *before* the cutoff, as
    the source system does.
    """

    salary_floor: int = 10000
    dob_cutoff: str = "2007-01-01"

    @property
    def negative_id_reason(self) -> str:
        return "negative emp_id"

    @property
    def salary_reason(self) -> str:
        return f"salary <= {self.salary_floor}"

    @property
    def dob_reason(self) -> str:
        return f"dob < {self.dob_cutoff}"

    def reasons(self) -> list[str]:
        return [self.negative_id_reason, self.salary_reason, self.dob_reason]


DEFAULT_RULES = Rules()

# Spark DDL of the tables this library reads and writes.
TABLE_DDL = (
    "emp_id BIGINT, first_name STRING, last_name STRING, dob DATE, city STRING, salary INT"
)
CHANGELOG_DDL = (
    "action_id BIGINT, emp_id BIGINT, first_name STRING, last_name STRING, dob DATE, "
    "city STRING, salary INT, action STRING"
)
TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
