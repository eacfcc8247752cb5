"""Operators over the change log: cursors, ordering, compaction, replica state.

The replica a change log yields is, per key, the last accepted change unless
that change is a delete. ``latest_change_per_key`` computes it with one
grouped ``max_by`` so each map task reduces its rows before the shuffle, which
keeps a hot key cheap. History-style reports (versions, audits, resurrected
keys) need each change's neighbour within its key; they use the range-bucketed
scans of :mod:`keyline.operators.ordering` so that no key lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline import spec
from keyline.functions import rules as R
from keyline.operators import ordering, quality
from keyline.operators.quality import ACCEPTED_CHANGES_SQL, accepted_changes

IMAGE = spec.TABLE_COLUMNS  # emp_id + five attributes
REPLICA_COLUMNS = spec.TABLE_COLUMNS + ["action_id"]
LATEST_COLUMNS = ["emp_id", "action_id", "action"] + spec.ATTRS


def scan_changes_since(changes: DataFrame, cursor: int = 0, lookback: int = 0) -> DataFrame:
    """Rows strictly past ``cursor - lookback``, unchanged, whatever their file order.

    The comparison reaches the Parquet scan as a pushed filter.
    """
    if lookback < 0:
        raise ValueError("lookback must be >= 0")
    return changes.where(F.col("action_id") > F.lit(cursor - lookback)).select(*spec.CHANGELOG_COLUMNS)


def high_water_mark(changes: DataFrame, cursor: int = 0) -> DataFrame:
    """One row: the next cursor (largest id past ``cursor``, or ``cursor``) and rows read."""
    past = changes.where(F.col("action_id") > F.lit(cursor))
    return past.agg(
        F.coalesce(F.max("action_id"), F.lit(cursor)).cast("bigint").alias("cursor"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def order_changes(changes: DataFrame, buckets: int | None = None) -> DataFrame:
    """Global and per-key rank of every change by action_id.

    Both ranks come from :func:`ordering.number_rows`, so neither the global
    order nor a hot key runs on a single task.
    """
    base = changes.select("action_id", "emp_id")
    cuts = ordering.cut_points(base, "action_id", buckets or ordering.RANGES)
    ranked = ordering.number_rows(base, "action_id", name="position", cuts=cuts)
    ranked = ordering.number_rows(ranked, "action_id", ["emp_id"], name="key_position", cuts=cuts)
    return ranked.select("action_id", "emp_id", "position", "key_position")


def compact_changelog(changes: DataFrame) -> DataFrame:
    """Latest row per non-NULL emp_id with all eight columns as logged (delete markers kept)."""
    keyed = changes.where(F.col("emp_id").isNotNull()).select(*spec.CHANGELOG_COLUMNS)
    return ordering.latest_per_key(keyed, ["emp_id"], "action_id").select(*spec.CHANGELOG_COLUMNS)


def latest_change_per_key(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Last accepted change per emp_id, deletes kept; action normalised."""
    acc = accepted_changes(changes, rules).select(*LATEST_COLUMNS)
    return ordering.latest_per_key(acc, ["emp_id"], "action_id").select(*LATEST_COLUMNS)


def replica_from_latest(latest: DataFrame) -> DataFrame:
    """Replica rows from per-key latest changes: drop deletes, keep image and action_id."""
    return latest.where(F.col("action") != spec.DELETE_ACTION).select(*REPLICA_COLUMNS)


def replicate_changelog(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """The replica that replaying the whole change log yields."""
    return replica_from_latest(latest_change_per_key(changes, rules))


def preview_rule_change(
    changes: DataFrame, new_rules: quality.RuleSet, rules: quality.RuleSet = spec.DEFAULT_RULES
) -> DataFrame:
    """Replica rows that ``new_rules`` would add, remove or alter, and why they reject the present row's change.

    Both replicas come from one aggregation: a change rejected by a rule set has a NULL
    order there, which ``max_by`` passes over.
    """
    judged = quality.with_reason(quality.classify_changes(changes, rules), new_rules, "new_reason")
    storable = F.col("emp_id").isNotNull() & F.col("cause").isNull()
    row = F.struct("action_id", F.col("action_norm").alias("action"), "new_reason")
    latest = judged.where(storable).groupBy("emp_id").agg(
        F.max_by(row, F.when(F.col("reason") == "", F.col("action_id"))).alias("old"),
        F.max_by(row, F.when(F.col("new_reason") == "", F.col("action_id"))).alias("new"),
    )

    def present(side: str):
        return F.when(F.col(f"{side}.action") != spec.DELETE_ACTION, F.col(f"{side}.action_id"))

    both = latest.select(
        "emp_id", present("old").alias("old_action_id"), present("new").alias("new_action_id"),
        F.col("old.new_reason").alias("__reason"),
    )
    effect = (
        F.when(F.col("old_action_id").isNull(), F.lit("added"))
        .when(F.col("new_action_id").isNull(), F.lit("removed"))
        .otherwise(F.lit("altered"))
    )
    reason = F.when(F.col("old_action_id").isNotNull() & (F.col("__reason") != ""), F.col("__reason"))
    return both.where(~F.col("old_action_id").eqNullSafe(F.col("new_action_id"))).select(
        "emp_id", effect.alias("effect"), "old_action_id", "new_action_id", reason.alias("reason")
    )


def replica_as_of(changes: DataFrame, upto: int, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """The replica right after sequence number ``upto``."""
    return replicate_changelog(changes.where(F.col("action_id") <= F.lit(upto)), rules)


def net_changes_between(changes: DataFrame, start: int, end: int, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Net effect per key between the replicas at ``start`` and ``end``."""
    if start >= end:
        raise ValueError("start must be below end")
    a = replica_as_of(changes, start, rules).alias("a")
    b = replica_as_of(changes, end, rules).alias("b")
    j = a.join(b, F.col("a.emp_id") == F.col("b.emp_id"), "full_outer")
    change = (
        F.when(F.col("a.emp_id").isNull(), F.lit("insert"))
        .when(F.col("b.emp_id").isNull(), F.lit("delete"))
        .when(R.attrs_differ("a", "b"), F.lit("update"))
    )
    return j.select(
        F.coalesce(F.col("a.emp_id"), F.col("b.emp_id")).alias("emp_id"),
        change.alias("change"),
        *[F.col(f"b.{c}").alias(c) for c in spec.ATTRS],
    ).where(F.col("change").isNotNull())


def _accepted_with_flags(changes: DataFrame, rules: spec.Rules) -> DataFrame:
    acc = accepted_changes(changes, rules).select(*LATEST_COLUMNS)
    return acc.withColumn("is_delete", F.col("action") == spec.DELETE_ACTION)


def scd2_history(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Versions per key: each accepted upsert opens one, the next accepted change ends it."""
    acc = _accepted_with_flags(changes, rules)
    nxt = ordering.prior_value(acc, ["emp_id"], "action_id", F.col("action_id"), "valid_to", reverse=True)
    return nxt.where(~F.col("is_delete")).select(
        "emp_id",
        F.col("action_id").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *spec.ATTRS,
    )


def column_change_audit(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """For accepted upserts after an accepted upsert of the same key: which columns changed."""
    acc = _accepted_with_flags(changes, rules)
    prev_struct = F.struct(F.col("action_id"), F.col("is_delete"), *[F.col(c) for c in spec.ATTRS])
    with_prev = ordering.prior_value(acc, ["emp_id"], "action_id", prev_struct, "prev")
    kept = with_prev.where(~F.col("is_delete") & F.col("prev").isNotNull() & ~F.col("prev.is_delete"))
    changed = F.concat_ws(
        ",", *[F.when(~F.col(c).eqNullSafe(F.col(f"prev.{c}")), F.lit(c)) for c in spec.ATTRS]
    )
    return kept.select(
        "action_id", "emp_id", F.col("prev.action_id").alias("prev_action_id"), changed.alias("changed")
    )


def noop_updates(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Per key: accepted changes that repeat the previous image, and the last of them."""
    audit = column_change_audit(changes, rules).where(F.col("changed") == "")
    return audit.groupBy("emp_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("noop_changes"),
        F.max("action_id").alias("last_noop_action_id"),
    )


def resurrected_keys(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Accepted deletes followed, for the same key, by an accepted upsert."""
    acc = _accepted_with_flags(changes, rules)
    nxt = ordering.prior_value(
        acc, ["emp_id"], "action_id", F.struct("action_id", "is_delete"), "next", reverse=True
    )
    return nxt.where(F.col("is_delete") & F.col("next").isNotNull() & ~F.col("next.is_delete")).select(
        "emp_id", F.col("action_id").alias("delete_action_id"), F.col("next.action_id").alias("return_action_id")
    )


def orphan_deletes(changes: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES) -> DataFrame:
    """Accepted deletes of keys absent just before them ('none' or after a 'delete')."""
    acc = _accepted_with_flags(changes, rules)
    prev = ordering.prior_value(acc, ["emp_id"], "action_id", F.col("is_delete"), "prev_is_delete")
    previous = F.when(F.col("prev_is_delete").isNull(), F.lit("none")).when(F.col("prev_is_delete"), F.lit("delete"))
    return prev.where(F.col("is_delete")).select("action_id", "emp_id", previous.alias("previous")).where(
        F.col("previous").isNotNull()
    )


def purge_delete_markers(latest: DataFrame, horizon: int) -> DataFrame:
    """Compacted state minus delete markers at or below ``horizon``; live rows stay."""
    purge = (F.col("action") == spec.DELETE_ACTION) & (F.col("action_id") <= F.lit(horizon))
    return latest.where(~purge).select(*LATEST_COLUMNS)


def sequence_gaps(changes: DataFrame) -> DataFrame:
    """Holes in the action_id sequence: the ids on either side and how many numbers are missing.

    A number missing from the log was either never used or belongs to a
    transaction that has not committed yet. The widest hole near the head of
    the log bounds the look-back a cursor scan needs to pick up late commits.
    Each id's successor comes from :func:`ordering.prior_value` over quantile
    ranges of action_id, so the log is never sorted on a single task.
    Repeated ids count once.
    """
    ids = changes.where(F.col("action_id").isNotNull()).select("action_id")
    nxt = ordering.prior_value(ids, [], "action_id", F.col("action_id"), "__next", reverse=True)
    return nxt.where(F.col("__next") > F.col("action_id") + 1).select(
        F.col("action_id").alias("after_action_id"),
        F.col("__next").alias("before_action_id"),
        (F.col("__next") - F.col("action_id") - 1).alias("missing"),
    )


def late_commits(scanned: DataFrame) -> DataFrame:
    """Changes read after a larger action_id, and how many scan positions the hole stayed open.

    ``scanned`` is the change log with ``scan_position`` (its order in a
    plain read). A change is late when an earlier position already carried a
    larger action_id: a cursor scan that had reached that position saw a hole
    where this change now sits. ``first_overtaking_position`` is where the
    hole first became visible and ``positions_waited`` how many positions
    later it filled, which is the look-back (in rows) a cursor scan needs to
    pick the change up. Repeated ids are not late against themselves.
    """
    d = scanned.select("scan_position", "action_id", "emp_id")
    late = ordering.overtaken_rows(d, [], "scan_position", "action_id", name="late-commits")
    return late.select(
        "action_id",
        "emp_id",
        "scan_position",
        F.col("max_prior").alias("max_prior_action_id"),
        F.col("first_overtaking").alias("first_overtaking_position"),
        F.col("depth").alias("positions_waited"),
    )


def replica_freshness(
    changes: DataFrame, replica_state: DataFrame, rules: spec.Rules = spec.DEFAULT_RULES
) -> DataFrame:
    """Per key: the log's latest accepted change, the change the replica holds, and how far behind it is.

    ``replica_state`` has one row per key with the ``action_id`` of the last
    change the replica applied (delete markers included, since a deleted key
    is up to date when the log's last change is that delete).
    ``changes_behind`` counts the key's accepted log changes past that
    change, or all of them when the replica has no position for the key.

    The count is a rank: the replica's position is placed as a marker among
    the key's log changes and numbered with :func:`ordering.number_rows`,
    which works per (key, range of action_id). A key holding a third of the
    log is spread over many tasks instead of being joined on one; every other
    step joins one row per key on each side.
    """
    acc = accepted_changes(changes, rules).select("emp_id", "action_id")
    per_key = acc.groupBy("emp_id").agg(
        F.max("action_id").alias("log_action_id"), F.count(F.lit(1)).alias("__log_changes")
    )
    # NULL keys are dropped after the joins: a filter on the key here would be
    # pushed into whatever computed the state (often a grouping on emp_id).
    state = replica_state.select("emp_id", F.col("action_id").alias("replica_action_id"))
    # Log changes sit on even positions, the replica's marker just after its own change.
    marks = acc.where(F.col("action_id").isNotNull()).select(
        "emp_id", (F.col("action_id") * 2).alias("__pos"), F.lit(False).alias("__mark")
    ).unionByName(
        state.where(F.col("replica_action_id").isNotNull()).select(
            "emp_id", (F.col("replica_action_id") * 2 + 1).alias("__pos"), F.lit(True).alias("__mark")
        )
    )
    # Range bounds from the log alone, so the replica state is not computed an extra time for them.
    log_pos = acc.select((F.col("action_id") * 2).alias("__pos"))
    cuts = ordering.cut_points(log_pos, "__pos", ordering.RANGES)
    ranked = ordering.number_rows(marks, "__pos", ["emp_id"], name="__rank", cuts=cuts)
    upto = ranked.where(F.col("__mark")).select("emp_id", (F.col("__rank") - 1).alias("__upto"))
    keys = per_key.join(state, "emp_id", "full_outer").join(upto, "emp_id", "left")
    total = F.coalesce(F.col("__log_changes"), F.lit(0))
    behind = total - F.coalesce(F.col("__upto"), F.lit(0))
    return keys.where(F.col("emp_id").isNotNull()).select(
        "emp_id",
        F.col("log_action_id").cast("bigint").alias("log_action_id"),
        F.col("replica_action_id").cast("bigint").alias("replica_action_id"),
        behind.cast("bigint").alias("changes_behind"),
    )


def lower_median(changes: DataFrame, col: str = "action_id") -> int:
    """The lower median of a column: the value of rank ceil(n / 2) in ascending order."""
    return quantile_value(changes, col, 0.5)


def quantile_value(changes: DataFrame, col: str, q: float) -> int:
    """Exact lower quantile of an integer column (rank ceil(q * n)), one small result row."""
    vals = changes.where(F.col(col).isNotNull())
    n = vals.count()
    if n == 0:
        return 0
    import math

    rank = max(1, math.ceil(q * n))
    ranked = ordering.number_rows(vals.select(col), col, name="__rank")
    return ranked.where(F.col("__rank") == rank).first()[0]


# Reference SQL (DuckDB dialect, tables registered as views under their names).
LATEST_CHANGE_PER_KEY_SQL = f"""
SELECT emp_id, action_id, action, first_name, last_name, dob, city, salary
FROM ({ACCEPTED_CHANGES_SQL}) a
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1
"""

REPLICATE_CHANGELOG_SQL = f"""
SELECT emp_id, first_name, last_name, dob, city, salary, action_id
FROM ({LATEST_CHANGE_PER_KEY_SQL}) l
WHERE action <> 'delete'
"""

COMPACT_CHANGELOG_SQL = """
SELECT action_id, emp_id, first_name, last_name, dob, city, salary, action
FROM emp_changelog WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1
"""

SCAN_CHANGES_SINCE_SQL = """
SELECT action_id, emp_id, first_name, last_name, dob, city, salary, action
FROM emp_changelog WHERE action_id > 0
"""

HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(action_id), 0) AS cursor, count(*) AS rows FROM emp_changelog WHERE action_id > 0
"""

ORDER_CHANGES_SQL = """
SELECT action_id, emp_id,
       row_number() OVER (ORDER BY action_id) AS position,
       row_number() OVER (PARTITION BY emp_id ORDER BY action_id) AS key_position
FROM emp_changelog
"""

# The lower median and the terciles of action_id, as used by the default parameters.
_ACTION_ID_RANKS = """
SELECT action_id, row_number() OVER (ORDER BY action_id) AS r, count(*) OVER () AS n
FROM emp_changelog
"""
LOWER_MEDIAN_SQL = f"(SELECT action_id FROM ({_ACTION_ID_RANKS}) x WHERE r = CAST(ceil(n / 2.0) AS BIGINT))"
LOWER_TERCILE_SQL = f"(SELECT action_id FROM ({_ACTION_ID_RANKS}) x WHERE r = CAST(ceil(n / 3.0) AS BIGINT))"
UPPER_TERCILE_SQL = f"(SELECT action_id FROM ({_ACTION_ID_RANKS}) x WHERE r = CAST(ceil(2 * n / 3.0) AS BIGINT))"


def _replica_upto_sql(bound: str) -> str:
    return f"""
SELECT emp_id, first_name, last_name, dob, city, salary, action_id
FROM ({ACCEPTED_CHANGES_SQL}) a
WHERE action_id <= {bound}
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1 AND action <> 'delete'
"""


REPLICA_AS_OF_SQL = f"""
SELECT * FROM ({_replica_upto_sql(LOWER_MEDIAN_SQL)}) r
"""

NET_CHANGES_BETWEEN_SQL = f"""
WITH a AS ({_replica_upto_sql(LOWER_TERCILE_SQL)}),
     b AS ({_replica_upto_sql(UPPER_TERCILE_SQL)})
SELECT coalesce(a.emp_id, b.emp_id) AS emp_id,
       CASE WHEN a.emp_id IS NULL THEN 'insert' WHEN b.emp_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       b.first_name, b.last_name, b.dob, b.city, b.salary
FROM a FULL OUTER JOIN b ON a.emp_id = b.emp_id
WHERE a.emp_id IS NULL OR b.emp_id IS NULL
   OR a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
   OR a.dob IS DISTINCT FROM b.dob OR a.city IS DISTINCT FROM b.city OR a.salary IS DISTINCT FROM b.salary
"""

PURGE_DELETE_MARKERS_SQL = f"""
SELECT emp_id, action_id, action, first_name, last_name, dob, city, salary
FROM ({LATEST_CHANGE_PER_KEY_SQL}) l
WHERE NOT (action = 'delete' AND action_id <= {LOWER_MEDIAN_SQL})
"""

_NEIGHBOURS_SQL = f"""
SELECT *,
       lag(action_id) OVER w AS prev_action_id, lag(action) OVER w AS prev_action,
       lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name,
       lag(dob) OVER w AS p_dob, lag(city) OVER w AS p_city, lag(salary) OVER w AS p_salary,
       lead(action_id) OVER w AS next_action_id, lead(action) OVER w AS next_action
FROM ({ACCEPTED_CHANGES_SQL}) a
WINDOW w AS (PARTITION BY emp_id ORDER BY action_id)
"""

SCD2_HISTORY_SQL = f"""
SELECT emp_id, action_id AS valid_from, next_action_id AS valid_to, next_action_id IS NULL AS is_current,
       first_name, last_name, dob, city, salary
FROM ({_NEIGHBOURS_SQL}) n WHERE action <> 'delete'
"""

COLUMN_CHANGE_AUDIT_SQL = f"""
SELECT action_id, emp_id, prev_action_id,
       concat_ws(',',
         CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
         CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END,
         CASE WHEN dob IS DISTINCT FROM p_dob THEN 'dob' END,
         CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
         CASE WHEN salary IS DISTINCT FROM p_salary THEN 'salary' END) AS changed
FROM ({_NEIGHBOURS_SQL}) n
WHERE action <> 'delete' AND prev_action_id IS NOT NULL AND prev_action <> 'delete'
"""

NOOP_UPDATES_SQL = f"""
SELECT emp_id, count(*) AS noop_changes, max(action_id) AS last_noop_action_id
FROM ({COLUMN_CHANGE_AUDIT_SQL}) a WHERE changed = '' GROUP BY emp_id
"""

RESURRECTED_KEYS_SQL = f"""
SELECT emp_id, action_id AS delete_action_id, next_action_id AS return_action_id
FROM ({_NEIGHBOURS_SQL}) n
WHERE action = 'delete' AND next_action_id IS NOT NULL AND next_action <> 'delete'
"""

ORPHAN_DELETES_SQL = f"""
SELECT action_id, emp_id, CASE WHEN prev_action_id IS NULL THEN 'none' ELSE 'delete' END AS previous
FROM ({_NEIGHBOURS_SQL}) n
WHERE action = 'delete' AND (prev_action_id IS NULL OR prev_action = 'delete')
"""

# The present rules against a list that requires a city in place of the birth-date rule.
PREVIEW_RULE_CHANGE_SQL = f"""
WITH j AS (SELECT l.*, lower(regexp_replace(coalesce(action, ''), '^\\s+|\\s+$', '', 'g')) AS act,
                  a.action_id IS NOT NULL AS old_ok,
                  CASE WHEN l.emp_id < 0 THEN 'negative emp_id' WHEN l.salary <= 10000 THEN 'salary <= 10000'
                       WHEN l.city IS NULL THEN 'missing city' END AS new_reason
           FROM emp_changelog l LEFT JOIN (SELECT action_id FROM ({ACCEPTED_CHANGES_SQL}) x) a ON a.action_id = l.action_id),
     s AS (SELECT * FROM j WHERE emp_id IS NOT NULL AND (act = 'delete' OR (emp_id BETWEEN -2147483648 AND 2147483647
             AND coalesce(length(first_name), 0) <= 100 AND coalesce(length(last_name), 0) <= 100
             AND coalesce(length(city), 0) <= 100))),
     o AS (SELECT * FROM s WHERE old_ok QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1),
     n AS (SELECT * FROM s WHERE new_reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY action_id DESC) = 1),
     b AS (SELECT coalesce(o.emp_id, n.emp_id) AS emp_id, o.action_id AS old_id, n.action_id AS new_id, o.new_reason
           FROM (SELECT * FROM o WHERE act <> 'delete') o
           FULL JOIN (SELECT * FROM n WHERE act <> 'delete') n ON o.emp_id = n.emp_id)
SELECT emp_id, CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'altered' END,
       old_id, new_id, new_reason
FROM b WHERE old_id IS DISTINCT FROM new_id
"""

SEQUENCE_GAPS_SQL = """
SELECT action_id AS after_action_id, next_id AS before_action_id, next_id - action_id - 1 AS missing
FROM (SELECT action_id, lead(action_id) OVER (ORDER BY action_id) AS next_id
      FROM (SELECT DISTINCT action_id FROM emp_changelog WHERE action_id IS NOT NULL) d) n
WHERE next_id > action_id + 1
"""

# Needs a view replica_state(emp_id, action_id): the replica's position per key.
REPLICA_FRESHNESS_SQL = f"""
WITH a AS (SELECT emp_id, action_id FROM ({ACCEPTED_CHANGES_SQL}) x),
     k AS (SELECT emp_id, max(action_id) AS log_action_id FROM a GROUP BY emp_id),
     s AS (SELECT emp_id, action_id AS replica_action_id FROM replica_state WHERE emp_id IS NOT NULL),
     keys AS (SELECT coalesce(k.emp_id, s.emp_id) AS emp_id, k.log_action_id, s.replica_action_id
              FROM k FULL OUTER JOIN s ON k.emp_id = s.emp_id)
SELECT emp_id, log_action_id, replica_action_id,
       (SELECT count(*) FROM a WHERE a.emp_id = keys.emp_id
          AND (keys.replica_action_id IS NULL OR a.action_id > keys.replica_action_id)) AS changes_behind
FROM keys
"""
