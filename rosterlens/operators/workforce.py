"""Staffing norms per weekday, fair productivity comparisons, and absence after heavy overtime.

All three read the cleaned roster, so that spellings of one label count as
one. Assignments collapse per person or slot before anything is joined or put
in order; a window or list then holds calendar days at most.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.measures import count_true, exact_quotient, pct
from rosterlens.model import Roster
from rosterlens.sources.cleaning import ROSTER_CLEAN_SQL, clean_shifts, clean_staff

#: Days before an assignment whose overtime counts, and the width of the overtime bands in hours.
LOOK_BACK_DAYS, BAND_HOURS = 28, 5


def absence_after_overtime(r: Roster) -> DataFrame:
    """Absence rate per role and band of overtime in the four weeks before an assignment.

    The overtime of the same day does not count, and people without earlier
    assignments fall in the band from 0.
    """
    rows = clean_shifts(r, "staff_id", "shift_date", "overtime_hrs", "absent_flag").dropna(subset=["staff_id", "shift_date"])
    days = rows.groupBy("staff_id", F.unix_date("shift_date").alias("day")).agg(
        F.sum("overtime_hrs").alias("overtime"), F.count("*").alias("assignments"), count_true("absent_flag").alias("absences")
    )
    before = Window.partitionBy("staff_id").orderBy("day").rangeBetween(-LOOK_BACK_DAYS, -1)
    recent = F.coalesce(F.sum("overtime").over(before), F.lit(0))
    banded = days.withColumn("overtime_from", (F.floor(recent / BAND_HOURS) * BAND_HOURS).cast("int"))
    totals = [F.sum(c).alias(c) for c in ("assignments", "absences")]
    people = banded.groupBy("staff_id", "overtime_from").agg(*totals).join(clean_staff(r).select("staff_id", "role"), "staff_id", "left")
    rate = pct("absences", "assignments", 2).alias("absence_rate_pct")
    return people.groupBy("role", "overtime_from").agg(*totals).select("role", "overtime_from", "assignments", "absences", rate)


def staff_productivity(r: Roster) -> DataFrame:
    """Patients per person against what peers in the same role, department and shift type would have seen in those hours.

    An index of 1 is the usual pace of the person's posts. NULL labels are posts of their own.
    """
    columns = ("staff_id", "dept_id", "shift_type", "hours_worked", "patients_attended")
    rows = clean_shifts(r, *columns, "absent_flag").filter("NOT absent_flag AND hours_worked > 0").dropna(subset=["staff_id", "patients_attended"])
    totals = [F.sum(c).alias(c) for c in ("shifts", "hours", "patients")]
    worked = rows.groupBy("staff_id", "dept_id", "shift_type").agg(
        F.count("*").alias("shifts"), F.sum("hours_worked").alias("hours"), F.sum("patients_attended").alias("patients")
    )
    worked = worked.join(clean_staff(r).select("staff_id", "role"), "staff_id", "left")
    post = ("role", "dept_id", "shift_type")
    paces = worked.groupBy(*post).agg((F.sum("patients").cast("double") / F.sum("hours").cast("double")).alias("pace"))
    paces = paces.select(*(F.col(c).alias(f"post_{c}") for c in post), "pace")
    same = [F.col(c).eqNullSafe(F.col(f"post_{c}")) for c in post]
    people = worked.join(paces, same).groupBy("staff_id", "role").agg(*totals, F.sum(F.col("hours").cast("double") * F.col("pace")).alias("expected"))
    return people.select(
        "staff_id",
        "role",
        F.col("shifts").alias("shifts_worked"),
        F.col("hours").cast("decimal(15,1)").alias("total_hours"),
        F.col("patients").alias("total_patients"),
        F.col("expected").alias("expected_patients"),
        F.try_divide(F.col("patients").cast("double"), "expected").alias("productivity_index"),
    )


def staffing_norms(r: Roster, share: Fraction = Fraction(9, 10)) -> DataFrame:
    """People of each role that a department needs per weekday and shift to keep patients within safe limits on ``share`` of its days.

    Days without attended assignments of the role play no part.
    """
    columns = ("dept_id", "shift_date", "shift_type", "patients_attended")
    rows = clean_shifts(r, "staff_id", *columns, "absent_flag").filter("NOT absent_flag").dropna(subset=list(columns))
    limits = r.role_benchmark.filter("max_patients_per_shift >= 1").select("role", "max_patients_per_shift")
    staffed = rows.join(clean_staff(r).select("staff_id", "role"), "staff_id").groupBy("dept_id", "shift_date", "shift_type", "role")
    slots = staffed.agg(F.sum("patients_attended").alias("patients"), F.count("*").alias("present")).join(limits, "role")
    most = F.col("max_patients_per_shift")
    slots = slots.withColumn("need", exact_quotient(F.greatest("patients", F.lit(0)) + most - 1, most))
    days = F.count("*")
    covered = exact_quotient(days * share.numerator + (share.denominator - 1), F.lit(share.denominator)).cast("int")
    needs = F.sort_array(F.collect_list("need"))
    return slots.groupBy("dept_id", F.date_format("shift_date", "EEEE").alias("day_of_week"), "shift_type", "role").agg(
        days.alias("days"),
        F.when(covered > 0, F.get(needs, covered - 1)).otherwise(0).alias("recommended_staff"),
        F.max("need").alias("peak_staff"),
        (F.sum("present").cast("double") / days).alias("avg_present"),
    )


# Equivalent SQL (DuckDB) over views named after the tables.
ABSENCE_AFTER_OVERTIME_SQL = f"""
WITH c AS (SELECT * FROM ({ROSTER_CLEAN_SQL}) WHERE staff_id IS NOT NULL AND shift_date IS NOT NULL),
d AS (SELECT staff_id, shift_date, sum(overtime_hrs) AS overtime FROM c GROUP BY ALL),
b AS (SELECT a.staff_id, a.shift_date, (floor(coalesce(sum(e.overtime), 0) / 5) * 5)::INTEGER AS overtime_from
      FROM d a LEFT JOIN d e ON a.staff_id = e.staff_id AND e.shift_date BETWEEN a.shift_date - 28 AND a.shift_date - 1 GROUP BY ALL)
SELECT role, overtime_from, count(*)::BIGINT AS assignments, count(*) FILTER (WHERE absent_flag)::BIGINT AS absences,
       (20000 * count(*) FILTER (WHERE absent_flag) + count(*)) // (2 * count(*)) / 100.0 AS absence_rate_pct
FROM c JOIN b USING (staff_id, shift_date) GROUP BY role, overtime_from
"""

STAFF_PRODUCTIVITY_SQL = f"""
WITH c AS (SELECT * FROM ({ROSTER_CLEAN_SQL}) WHERE NOT absent_flag AND staff_id IS NOT NULL AND patients_attended IS NOT NULL AND hours_worked > 0),
p AS (SELECT *, sum(patients_attended) OVER post / sum(hours_worked::DOUBLE) OVER post AS pace
      FROM c WINDOW post AS (PARTITION BY role, dept_id, shift_type))
SELECT staff_id, role, count(*)::BIGINT AS shifts_worked, sum(hours_worked)::DECIMAL(15,1) AS total_hours,
       sum(patients_attended)::BIGINT AS total_patients, sum(hours_worked::DOUBLE * pace) AS expected_patients,
       sum(patients_attended) / nullif(sum(hours_worked::DOUBLE * pace), 0) AS productivity_index
FROM p GROUP BY staff_id, role
"""

STAFFING_NORMS_SQL = f"""
WITH n AS (
  SELECT dept_id, shift_date, shift_type, role, count(*) AS present,
         greatest(ceil(sum(patients_attended) / any_value(max_patients_per_shift)), 0)::BIGINT AS need
  FROM ({ROSTER_CLEAN_SQL}) JOIN role_benchmark USING (role)
  WHERE NOT absent_flag AND dept_id IS NOT NULL AND shift_date IS NOT NULL AND shift_type IS NOT NULL
    AND patients_attended IS NOT NULL AND max_patients_per_shift >= 1
  GROUP BY ALL)
SELECT dept_id, dayname(shift_date) AS day_of_week, shift_type, role, count(*)::BIGINT AS days,
       list_sort(list(need))[(9 * count(*) + 9) // 10] AS recommended_staff, max(need) AS peak_staff, sum(present) / count(*) AS avg_present
FROM n GROUP BY ALL
"""
