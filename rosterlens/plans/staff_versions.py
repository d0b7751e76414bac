"""Employee records over time: applying the payroll change feed and dating each version.

The feed carries full records. A staff row is the version in force before any
update; each update starts a version on its ``effective_date`` (the latest
``updated_at`` wins among updates with the same effective date). Versions of
one person are ordered by start date, so a person has at most one version
per calendar day plus the stored row: the per-person window that dates the
versions is bounded by the calendar, not by the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.model import STAFF_COLUMNS, Roster
from rosterlens.sources.keyed_table import KeyedTable
from rosterlens.sources.storage import write_table

RECORD_COLUMNS = STAFF_COLUMNS[1:]


def staff_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The maintained staff table in ``folder``: each person's record with the dates that decide which one is latest."""
    return KeyedTable(spark, folder, ("staff_id",), ("effective_date", "updated_at"))


def upsert_staff(staff: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Merge the payroll change feed into the maintained staff table in ``folder`` and return the table.

    The winner per staff_id has the latest effective_date, then the latest
    updated_at; any update outranks the stored row. The first merge starts the
    table from ``staff``, later ones go on from what is stored, and applying a
    feed again, whole or in part, changes nothing.
    """
    table = staff_table(staff.sparkSession, folder)
    changes = updates.select("staff_id", "effective_date", "updated_at", *RECORD_COLUMNS)
    if not table.exists():
        undated = {"effective_date": F.lit(None).cast("date"), "updated_at": F.lit(None).cast("timestamp")}
        changes = staff.select("staff_id", *(value.alias(name) for name, value in undated.items()), *RECORD_COLUMNS).unionByName(changes)
    table.merge(changes)
    return table.current().select(*STAFF_COLUMNS)


def staff_versions(staff: DataFrame, updates: DataFrame) -> DataFrame:
    """Dated versions of every employee record: (staff_id, valid_from, valid_to, is_current, record).

    ``valid_from`` is NULL for the stored row; ``valid_to`` is the next
    version's start, NULL for the current version.
    """
    stored = staff.select("staff_id", F.lit(None).cast("date").alias("valid_from"), *RECORD_COLUMNS)
    per_day = (
        updates.groupBy("staff_id", "effective_date")
        .agg(F.max(F.struct("updated_at", *RECORD_COLUMNS)).alias("v"))
        .select("staff_id", F.col("effective_date").alias("valid_from"), *[F.col(f"v.{c}").alias(c) for c in RECORD_COLUMNS])
    )
    w = Window.partitionBy("staff_id").orderBy(F.asc_nulls_first("valid_from"))
    return (
        stored.unionByName(per_day)
        .withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("is_current", F.lead(F.lit(1)).over(w).isNull())
        .select("staff_id", "valid_from", "valid_to", "is_current", *RECORD_COLUMNS)
    )


def rate_in_force(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Attach to each (staff_id, shift_date, ...) row the hourly rate of the version in force.

    A dated version applies from its start until the next one; the stored row
    applies before the first update and to rows with no date. Rows whose
    person has no version in force drop.

    This is an as-of lookup, not a join: a person's versions and rows are
    ordered together by date (the stored row first, then on each day the
    version starting that day before the rows it prices), and every row
    carries forward the latest version before it. No row meets more than one
    version, and a person's window holds their versions plus their rows,
    both bounded by the calendar when ``facts`` is one row per person and day.
    """
    v = versions.select(
        "staff_id",
        F.col("valid_from").alias("shift_date"),
        F.lit(0).alias("_side"),
        F.struct("hourly_rate").alias("_version"),
    )
    rows = facts.withColumn("_side", F.lit(1))
    w = (
        Window.partitionBy("staff_id")
        .orderBy(F.asc_nulls_first("shift_date"), "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        v.unionByName(rows, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(w))
        .filter((F.col("_side") == 1) & F.col("_in_force").isNotNull())
        .select(*facts.columns, F.col("_in_force.hourly_rate").alias("hourly_rate"))
    )


def dept_overtime_cost_effective_rate(r: Roster, updates: DataFrame) -> DataFrame:
    """Department overtime cost with each assignment priced at the rate in force on its date.

    The fact is collapsed to (person, department, date) before the dated
    lookup, so a person's lookup window holds at most one row per department
    and day plus their versions, however many assignments they work.
    """
    per_day = (
        r.distinct_shifts("staff_id", "dept_id", "shift_date", "overtime_hrs")
        .join(r.department.select("dept_id", "dept_name"), "dept_id")
        .groupBy("staff_id", "dept_name", "shift_date")
        .agg(F.sum("overtime_hrs").alias("ot_sum"))
    )
    priced = rate_in_force(staff_versions(r.staff, updates), per_day)
    return (
        priced.groupBy("dept_name")
        .agg(
            F.round(F.sum(F.col("ot_sum") * F.col("hourly_rate")), 0).cast("long").alias("total_overtime_cost"),
            F.sum("ot_sum").cast("decimal(15,1)").alias("total_overtime_hrs"),
        )
        .orderBy(F.desc_nulls_last("total_overtime_cost"), F.asc_nulls_last("dept_name"))
    )


def store_staff_history(staff: DataFrame, updates: DataFrame, target: str) -> DataFrame:
    """Write the dated record history to ``target`` and return it read back."""
    history = staff_versions(staff, updates)
    write_table(history, target)
    return staff.sparkSession.read.schema(history.schema).parquet(target)


STAFF_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT * FROM staff_updates),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY effective_date DESC, updated_at DESC) = 1)
SELECT s.* FROM staff s WHERE s.staff_id NOT IN (SELECT staff_id FROM w)
UNION ALL
SELECT staff_id, staff_name, role, experience_yrs, contract_type, hourly_rate FROM w
"""

STAFF_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM staff_updates),
d AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY staff_id, effective_date ORDER BY updated_at DESC) = 1),
v AS (SELECT staff_id, NULL::DATE AS valid_from, staff_name, role, experience_yrs, contract_type, hourly_rate FROM staff
      UNION ALL
      SELECT staff_id, effective_date, staff_name, role, experience_yrs, contract_type, hourly_rate FROM d)
SELECT staff_id, valid_from,
       lead(valid_from) OVER (PARTITION BY staff_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       lead(1) OVER (PARTITION BY staff_id ORDER BY valid_from NULLS FIRST) IS NULL AS is_current,
       staff_name, role, experience_yrs, contract_type, hourly_rate
FROM v
"""

DEPT_OVERTIME_COST_EFFECTIVE_RATE_SQL = f"""
WITH h AS ({STAFF_HISTORY_SQL}),
s AS (SELECT DISTINCT * FROM shifts),
j AS (SELECT d.dept_name, s.overtime_hrs, h.hourly_rate
      FROM s JOIN department d ON s.dept_id = d.dept_id
      JOIN h ON s.staff_id = h.staff_id
       AND ((h.valid_from IS NULL AND (s.shift_date IS NULL OR h.valid_to IS NULL OR s.shift_date < h.valid_to))
         OR (h.valid_from IS NOT NULL AND s.shift_date >= h.valid_from
             AND (h.valid_to IS NULL OR s.shift_date < h.valid_to))))
SELECT dept_name, round(sum(overtime_hrs * hourly_rate), 0)::BIGINT AS total_overtime_cost,
       sum(overtime_hrs)::DECIMAL(15,1) AS total_overtime_hrs
FROM j GROUP BY dept_name ORDER BY total_overtime_cost DESC NULLS LAST, dept_name
"""
