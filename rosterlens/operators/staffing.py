"""Staffing against requirement: present rows, department slots and understaffing.

A *slot* is one department on one date in one shift type. Only slots where at
least one person was present are observed: slots where everyone was absent
or nobody was rostered add no row and no deficit. The gap is signed, so a
surplus slot reduces a department's total deficit.

Plan shape: the fact is projected to five columns, filtered to present rows at
the Parquet scan, deduplicated, and partially aggregated per slot before the
only large shuffle. The slot grid (departments x days x shift types) does not
grow with the number of assignments, so everything after the first aggregate
is small; the department dimension joins after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import pct, round_ratio
from rosterlens.model import SHIFT_COLUMNS, Roster

SLOT_KEYS = ("dept_id", "shift_date", "shift_type")


def present() -> Column:
    """Rows where the person attended: absent_flag false (true and NULL are not present)."""
    return ~F.col("absent_flag")


def present_shifts(r: Roster) -> DataFrame:
    """Assignments the person attended: absent_flag false (true and NULL drop)."""
    return r.distinct_shifts(*SHIFT_COLUMNS, where=present())


def staffing_actual(r: Roster) -> DataFrame:
    """People present per observed department slot.

    One row per (dept_id, dept_name, shift_date, shift_type,
    required_staff_per_shift) with ``actual_staff``, the number of present
    assignments (not of distinct people). Departments join exactly on dept_id;
    NULL slot values form their own group.
    """
    slots = (
        r.distinct_shifts(*SLOT_KEYS, where=present())
        .groupBy(*SLOT_KEYS)
        .agg(F.count(F.lit(1)).alias("actual_staff"))
    )
    dept = r.department.select("dept_id", "dept_name", "required_staff_per_shift")
    return slots.join(dept, "dept_id").select(
        "dept_id", "dept_name", "shift_date", "shift_type", "required_staff_per_shift", "actual_staff"
    )


def staffing_gap(r: Roster) -> DataFrame:
    """Observed slots with the signed gap and an understaffed indicator.

    ``staffing_gap`` = required - present (negative for surplus, NULL when the
    requirement is unknown); ``understaffed`` is 1 when the gap is above zero.
    """
    gap = F.col("required_staff_per_shift") - F.col("actual_staff")
    return (
        staffing_actual(r)
        .withColumn("staffing_gap", gap)
        .withColumn("understaffed", F.when(F.col("staffing_gap") > 0, 1).otherwise(0))
    )


def _gap_measures() -> list:
    gap = F.col("staffing_gap")
    return [
        F.count(F.lit(1)).alias("total_shift_instances"),
        F.sum("understaffed").cast("long").alias("understaffed_instances"),
        round_ratio(F.sum(gap), F.count(gap), 1).alias("avg_staffing_gap"),
        F.sum(gap).alias("total_staffing_deficit"),
    ]


def dept_understaffing(r: Roster) -> DataFrame:
    """Departments ranked by how far their observed slots fall short.

    Per department name (same-named departments merge): slots, understaffed
    slots, mean gap (1 place), signed total deficit and the share of slots
    understaffed (1 place); mean gap descending.
    """
    return (
        staffing_gap(r)
        .groupBy("dept_name")
        .agg(*_gap_measures())
        .withColumn("understaffed_pct", pct("understaffed_instances", "total_shift_instances"))
        .orderBy(F.desc("avg_staffing_gap"), F.asc_nulls_last("dept_name"))
    )


def shift_understaffing(r: Roster) -> DataFrame:
    """Understaffing per shift type over observed department slots; mean gap descending."""
    return (
        staffing_gap(r)
        .groupBy("shift_type")
        .agg(*_gap_measures())
        .orderBy(F.desc("avg_staffing_gap"), F.asc_nulls_last("shift_type"))
    )


def dept_monthly_understaffing(r: Roster) -> DataFrame:
    """Understaffing per department and calendar month, in date order within each department.

    Tells a shortfall that persists all year from a seasonal one. The month
    is that of the slot's ``shift_date``; the measures are those of
    ``dept_understaffing``. Slots with no date form their own month (NULL).
    """
    return (
        staffing_gap(r)
        .groupBy("dept_name", F.year("shift_date").alias("year"), F.month("shift_date").alias("month"))
        .agg(*_gap_measures())
        .withColumn("understaffed_pct", pct("understaffed_instances", "total_shift_instances"))
        .orderBy(F.asc_nulls_last("dept_name"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def weekend_understaffing(r: Roster) -> DataFrame:
    """Understaffing on weekend slots (Saturday, Sunday) beside weekday slots.

    The day comes from the slot's ``shift_date``; weekdays first, slots with
    no date last (``is_weekend`` NULL).
    """
    weekend = F.dayofweek("shift_date").isin(1, 7)
    return (
        staffing_gap(r)
        .groupBy(weekend.alias("is_weekend"))
        .agg(*_gap_measures())
        .withColumn("understaffed_pct", pct("understaffed_instances", "total_shift_instances"))
        .orderBy(F.asc_nulls_last("is_weekend"))
    )


def slot_coverage(r: Roster, shifts_per_day: int = 3) -> DataFrame:
    """Possible slots (departments x calendar days x shifts per day) beside observed ones.

    Observed slots are distinct (dept_id, shift_date, shift_type) of present
    rows whose department exists. The grid size comes from the data.
    """
    observed = (
        r.shifts.filter(present())
        .select(*SLOT_KEYS)
        .distinct()
        .join(r.department.select("dept_id"), "dept_id", "left_semi")
    )
    tagged = (
        r.department.select(F.lit("dept").alias("kind"))
        .unionByName(r.dates.select(F.lit("day").alias("kind")))
        .unionByName(observed.select(F.lit("slot").alias("kind")))
    )
    kind = F.col("kind")
    return tagged.agg(
        (F.count_if(kind == "dept") * F.count_if(kind == "day") * F.lit(shifts_per_day))
        .cast("long")
        .alias("possible_slots"),
        F.count_if(kind == "slot").cast("long").alias("observed_slots"),
    )


# Equivalent SQL (DuckDB) over views named after the tables. Ratios are rounded
# half away from zero in integer arithmetic: sign(n) * ((2|n|p + d) // 2d) / p.

PRESENT_SHIFTS_SQL = """
SELECT DISTINCT * FROM shifts WHERE absent_flag = false
"""

STAFFING_ACTUAL_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT s.dept_id, d.dept_name, s.shift_date, s.shift_type, d.required_staff_per_shift,
       count(*)::BIGINT AS actual_staff
FROM s JOIN department d ON s.dept_id = d.dept_id
WHERE s.absent_flag = false
GROUP BY s.dept_id, d.dept_name, s.shift_date, s.shift_type, d.required_staff_per_shift
"""

STAFFING_GAP_SQL = f"""
WITH a AS ({STAFFING_ACTUAL_SQL})
SELECT *, (required_staff_per_shift - actual_staff)::BIGINT AS staffing_gap,
       CASE WHEN required_staff_per_shift - actual_staff > 0 THEN 1 ELSE 0 END::INTEGER AS understaffed
FROM a
"""

DEPT_UNDERSTAFFING_SQL = f"""
WITH g AS ({STAFFING_GAP_SQL}),
t AS (
  SELECT dept_name, count(*) AS n, sum(understaffed) AS u, sum(staffing_gap) AS s, count(staffing_gap) AS c
  FROM g GROUP BY dept_name)
SELECT dept_name,
       n::BIGINT AS total_shift_instances,
       u::BIGINT AS understaffed_instances,
       CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 10.0 END AS avg_staffing_gap,
       s::BIGINT AS total_staffing_deficit,
       ((2 * u * 1000 + n) // (2 * n)) / 10.0 AS understaffed_pct
FROM t
ORDER BY avg_staffing_gap DESC NULLS LAST, dept_name
"""

SHIFT_UNDERSTAFFING_SQL = f"""
WITH g AS ({STAFFING_GAP_SQL}),
t AS (
  SELECT shift_type, count(*) AS n, sum(understaffed) AS u, sum(staffing_gap) AS s, count(staffing_gap) AS c
  FROM g GROUP BY shift_type)
SELECT shift_type,
       n::BIGINT AS total_shift_instances,
       u::BIGINT AS understaffed_instances,
       CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 10.0 END AS avg_staffing_gap,
       s::BIGINT AS total_staffing_deficit
FROM t
ORDER BY avg_staffing_gap DESC NULLS LAST, shift_type
"""

SLOT_COVERAGE_SQL = """
SELECT ((SELECT count(*) FROM department) * (SELECT count(*) FROM dates) * 3)::BIGINT AS possible_slots,
       (SELECT count(*) FROM (
          SELECT DISTINCT s.dept_id, s.shift_date, s.shift_type FROM shifts s
          WHERE s.absent_flag = false AND s.dept_id IN (SELECT dept_id FROM department)))::BIGINT
         AS observed_slots
"""

DEPT_MONTHLY_UNDERSTAFFING_SQL = f"""
WITH g AS ({STAFFING_GAP_SQL}),
t AS (
  SELECT dept_name, year(shift_date) AS yr, month(shift_date) AS mo,
         count(*) AS n, sum(understaffed) AS u, sum(staffing_gap) AS s, count(staffing_gap) AS c
  FROM g GROUP BY dept_name, yr, mo)
SELECT dept_name,
       yr::INTEGER AS year,
       mo::INTEGER AS month,
       n::BIGINT AS total_shift_instances,
       u::BIGINT AS understaffed_instances,
       CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 10.0 END AS avg_staffing_gap,
       s::BIGINT AS total_staffing_deficit,
       ((2 * u * 1000 + n) // (2 * n)) / 10.0 AS understaffed_pct
FROM t
ORDER BY dept_name NULLS LAST, year NULLS LAST, month NULLS LAST
"""

WEEKEND_UNDERSTAFFING_SQL = f"""
WITH g AS ({STAFFING_GAP_SQL}),
t AS (
  SELECT isodow(shift_date) IN (6, 7) AS is_weekend,
         count(*) AS n, sum(understaffed) AS u, sum(staffing_gap) AS s, count(staffing_gap) AS c
  FROM g GROUP BY is_weekend)
SELECT is_weekend,
       n::BIGINT AS total_shift_instances,
       u::BIGINT AS understaffed_instances,
       CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 10.0 END AS avg_staffing_gap,
       s::BIGINT AS total_staffing_deficit,
       ((2 * u * 1000 + n) // (2 * n)) / 10.0 AS understaffed_pct
FROM t
ORDER BY is_weekend NULLS LAST
"""
