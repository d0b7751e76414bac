"""Applying correction messages (upserts and deletes) to the assignment table.

For each corrected shift the winning message is the one with the latest
``recorded_at``, ties going to the larger ``correction_id``; an upsert sets
all shift columns (NULLs included) and adds the shift if it is new, a delete
removes it. ``max`` over a struct led by (recorded_at, correction_id) picks
the winner, which makes the merge independent of arrival order and of
re-delivered copies, and lets each map task keep only its local winner per
shift before the shuffle, however many messages one shift receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.model import SHIFT_COLUMNS, Roster
from rosterlens.operators.staffing import DEPT_UNDERSTAFFING_SQL
from rosterlens.sources.keyed_table import KeyedTable

VALUE_COLUMNS = SHIFT_COLUMNS[1:]


def winning_corrections(corrections: DataFrame, columns: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """The deciding message per shift_id: latest recorded_at, then larger correction_id; of the new values, ``columns``."""
    fields = ["recorded_at", "correction_id", "op", *columns]
    return (
        corrections.groupBy("shift_id")
        .agg(F.max(F.struct(*fields)).alias("w"))
        .select("shift_id", *[F.col(f"w.{c}").alias(c) for c in fields])
    )


def apply_corrections(shifts: DataFrame, corrections: DataFrame) -> DataFrame:
    """The corrected assignment table: one row per surviving shift_id, with the columns of ``shifts``.

    ``shifts`` must hold one row per shift_id. Shifts without messages keep
    their stored values.
    """
    winners = winning_corrections(corrections, tuple(c for c in shifts.columns if c != "shift_id"))
    untouched = shifts.join(winners.select("shift_id"), "shift_id", "left_anti")
    upserts = winners.filter(F.col("op") == "upsert").select(*shifts.columns)
    return untouched.select(*shifts.columns).unionByName(upserts)


def corrected_roster(r: Roster, corrections: DataFrame, columns: tuple[str, ...] = SHIFT_COLUMNS) -> Roster:
    """The roster with corrections applied to its fact, which then holds no copies and only ``shift_id`` and ``columns``."""
    fixed = apply_corrections(r.distinct_shifts(*columns), corrections)
    return r.with_shifts(fixed, shifts_distinct=True)


def shifts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The maintained assignment table in ``folder``: per shift its deciding message, deletions included.

    Keeping each shift's ``recorded_at`` lets a message that arrives months
    late be judged against the one it would replace.
    """
    return KeyedTable(spark, folder, ("shift_id",), ("recorded_at", "correction_id"))


def as_messages(shifts: DataFrame) -> DataFrame:
    """Stored assignments as messages that any correction outranks."""
    never = {"recorded_at": F.lit(None).cast("timestamp"), "correction_id": F.lit(None).cast("long"), "op": F.lit("upsert")}
    return shifts.select("shift_id", *(value.alias(name) for name, value in never.items()), *VALUE_COLUMNS)


def current_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The assignments in the maintained table at this moment, one row per shift_id."""
    return shifts_table(spark, folder).current().filter(F.col("op") == "upsert").select(*SHIFT_COLUMNS)


def merge_corrections(r: Roster, corrections: DataFrame, folder: str) -> DataFrame:
    """Merge correction messages into the maintained assignment table in ``folder`` and return the table.

    The first merge starts the table from the roster's assignments; later ones
    go on from what is stored. Messages can come in any order, in any number
    of merges and more than once: the table is the same.
    """
    spark = r.shifts.sparkSession
    table = shifts_table(spark, folder)
    messages = corrections.select("shift_id", "recorded_at", "correction_id", "op", *VALUE_COLUMNS)
    table.merge(messages if table.exists() else as_messages(r.shifts).unionByName(messages))
    return current_shifts(spark, folder)


SHIFT_CORRECTIONS_MERGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts),
c AS (SELECT DISTINCT * FROM shift_corrections),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY recorded_at DESC, correction_id DESC) = 1)
SELECT s.* FROM s WHERE s.shift_id NOT IN (SELECT shift_id FROM w)
UNION ALL
SELECT shift_id, staff_id, dept_id, date_id, shift_date, shift_type, hours_worked, overtime_hrs, patients_attended,
       absent_flag
FROM w WHERE op = 'upsert'
"""

DEPT_UNDERSTAFFING_CORRECTED_SQL = (
    f"WITH corrected_shifts AS ({SHIFT_CORRECTIONS_MERGE_SQL}) SELECT * FROM ("
    + DEPT_UNDERSTAFFING_SQL.replace("FROM shifts", "FROM corrected_shifts")
    + ") ORDER BY avg_staffing_gap DESC NULLS LAST, dept_name"
)
