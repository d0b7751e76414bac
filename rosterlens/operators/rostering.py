"""Unsafe rosters and how to mend short-staffed ones: runs of shifts without a break, and moves between departments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.labels import known_shift_type, shift_order
from rosterlens.model import Roster
from rosterlens.operators.staffing import present


def _worked(r: Roster, *columns: str) -> DataFrame:
    """Attended assignments with a date and a standard shift type."""
    known = F.col("shift_date").isNotNull() & known_shift_type("shift_type").isNotNull()
    rows = r.distinct_shifts("shift_date", "shift_type", *columns, where=present() & known)
    return rows.withColumn("shift_type", known_shift_type("shift_type"))


def back_to_back_shifts(r: Roster) -> DataFrame:
    """Runs of consecutive shifts that one person worked without a free shift between.

    One row per run with at least two attended assignments; two assignments in
    one shift are a run too. Departments play no part. ``total_hours`` skips
    NULL hours. A person's assignments collapse to one row per shift before
    they are put in order, so a window holds the shifts of the calendar at most.
    """
    slot = F.unix_date("shift_date") * 3 + shift_order("shift_type")
    shifts = (
        _worked(r, "staff_id", "hours_worked")
        .filter(F.col("staff_id").isNotNull())
        .groupBy("staff_id", "shift_date", "shift_type")
        .agg(F.count(F.lit(1)).alias("assignments"), F.sum("hours_worked").alias("hours"))
        .withColumn("slot", slot)
    )
    # Consecutive slots keep the same distance to their row number.
    run = F.col("slot") - F.row_number().over(Window.partitionBy("staff_id").orderBy("slot"))
    at = F.struct("slot", "shift_date", "shift_type")
    runs = (
        shifts.withColumn("run", run)
        .groupBy("staff_id", "run")
        .agg(
            F.min(at).alias("first"),
            F.max(at).alias("last"),
            F.count(F.lit(1)).alias("shifts_in_run"),
            F.sum("assignments").alias("assignments"),
            F.sum("hours").cast("decimal(15,1)").alias("total_hours"),
        )
    )
    return runs.filter(F.col("assignments") > 1).select(
        "staff_id",
        F.col("first.shift_date").alias("first_date"),
        F.col("first.shift_type").alias("first_shift"),
        F.col("last.shift_date").alias("last_date"),
        F.col("last.shift_type").alias("last_shift"),
        "shifts_in_run",
        "assignments",
        "total_hours",
    )


def _queue(gaps: DataFrame, people: Column, order: list[Column], name: str) -> DataFrame:
    """Departments lined up within their date and shift: where each one's people start, and where the queue ends."""
    slot = Window.partitionBy("shift_date", "shift_type")
    before = F.sum(people).over(slot.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - people
    return gaps.filter(people > 0).select(
        "shift_date", "shift_type", before.alias("start"), F.col("dept_id").alias(name), F.sum(people).over(slot).alias(f"{name}_end")
    )


def redeployment_plan(r: Roster) -> DataFrame:
    """Moves of spare people to short-staffed departments on the same date and shift.

    Spare people queue by their department's surplus, open places by
    criticality (High, Medium, Low, other) and then by the size of the gap;
    the n-th person takes the n-th place. Only departments with someone
    present take part, and roles do not matter.

    Both queues are cut at each department's first person or place. Between
    two cuts, lender and receiver stay the same, so one pass over the cuts
    gives all moves without pairing departments.
    """
    present_by_slot = _worked(r, "dept_id").groupBy("dept_id", "shift_date", "shift_type").agg(F.count(F.lit(1)).alias("n"))
    needs = r.department.select("dept_id", "required_staff_per_shift", "criticality")
    gaps = present_by_slot.join(needs, "dept_id").withColumn("gap", F.col("required_staff_per_shift") - F.col("n"))
    level = F.col("criticality")
    urgency = F.when(level == "High", 0).when(level == "Medium", 1).when(level == "Low", 2).otherwise(3)
    spare = _queue(gaps, -F.col("gap"), [F.col("gap"), F.col("dept_id")], "from_dept_id")
    places = _queue(gaps, F.col("gap"), [urgency, F.desc("gap"), F.col("dept_id")], "to_dept_id")

    names = ("from_dept_id", "to_dept_id", "from_dept_id_end", "to_dept_id_end")
    cuts = spare.unionByName(places, allowMissingColumns=True)
    cuts = cuts.groupBy("shift_date", "shift_type", "start").agg(*[F.max(c).alias(c) for c in names])
    along = Window.partitionBy("shift_date", "shift_type").orderBy("start")
    end = F.least("from_dept_id_end", "to_dept_id_end")
    moves = cuts.select(
        "shift_date", "shift_type", "start", F.lead("start").over(along).alias("next"), *[F.last(c, ignorenulls=True).over(along).alias(c) for c in names]
    )
    moves = moves.filter("from_dept_id IS NOT NULL AND to_dept_id IS NOT NULL").filter(F.col("start") < end)
    moved = F.least("next", "from_dept_id_end", "to_dept_id_end") - F.col("start")
    return moves.select("shift_date", "shift_type", "from_dept_id", "to_dept_id", moved.cast("long").alias("staff_moved"))


# Equivalent SQL (DuckDB) over views named after the tables.

_WORKED_SQL = """
SELECT DISTINCT shift_id, staff_id, dept_id, shift_date, hours_worked,
       CASE lower(trim(shift_type, ' ')) WHEN 'morning' THEN 'Morning' WHEN 'evening' THEN 'Evening' WHEN 'night' THEN 'Night' END AS shift_type
FROM shifts
WHERE absent_flag = false AND shift_date IS NOT NULL AND lower(trim(shift_type, ' ')) IN ('morning', 'evening', 'night')
"""

BACK_TO_BACK_SHIFTS_SQL = f"""
WITH w AS ({_WORKED_SQL}),
s AS (
  SELECT *, (shift_date - DATE '1970-01-01') * 3 + CASE shift_type WHEN 'Morning' THEN 0 WHEN 'Evening' THEN 1 ELSE 2 END AS slot
  FROM w WHERE staff_id IS NOT NULL),
b AS (SELECT *, CASE WHEN slot - lag(slot) OVER (PARTITION BY staff_id ORDER BY slot) <= 1 THEN 0 ELSE 1 END AS starts FROM s),
g AS (SELECT *, sum(starts) OVER (PARTITION BY staff_id ORDER BY slot) AS run FROM b)
SELECT staff_id, min(shift_date) AS first_date, arg_min(shift_type, slot) AS first_shift, max(shift_date) AS last_date,
       arg_max(shift_type, slot) AS last_shift, count(DISTINCT slot)::BIGINT AS shifts_in_run, count(*)::BIGINT AS assignments,
       sum(hours_worked)::DECIMAL(15,1) AS total_hours
FROM g GROUP BY staff_id, run HAVING count(*) > 1
"""

# Every spare person and every open place is a row of its own here.
REDEPLOYMENT_PLAN_SQL = f"""
WITH w AS ({_WORKED_SQL}),
g AS (
  SELECT w.shift_date, w.shift_type, w.dept_id, d.criticality, d.required_staff_per_shift - count(*) AS gap
  FROM w JOIN department d ON w.dept_id = d.dept_id WHERE d.required_staff_per_shift IS NOT NULL
  GROUP BY w.shift_date, w.shift_type, w.dept_id, d.criticality, d.required_staff_per_shift),
people AS (SELECT *, unnest(range(-gap)) AS k FROM g WHERE gap < 0),
places AS (SELECT *, unnest(range(gap)) AS k FROM g WHERE gap > 0),
p AS (SELECT *, row_number() OVER (PARTITION BY shift_date, shift_type ORDER BY gap, dept_id, k) AS n FROM people),
o AS (
  SELECT *, row_number() OVER (PARTITION BY shift_date, shift_type ORDER BY
    CASE criticality WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2 ELSE 3 END, gap DESC, dept_id, k) AS n
  FROM places)
SELECT p.shift_date, p.shift_type, p.dept_id AS from_dept_id, o.dept_id AS to_dept_id, count(*)::BIGINT AS staff_moved
FROM p JOIN o ON p.shift_date = o.shift_date AND p.shift_type = o.shift_type AND p.n = o.n
GROUP BY p.shift_date, p.shift_type, p.dept_id, o.dept_id
"""
