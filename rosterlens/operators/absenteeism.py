"""Absence rates of rostered assignments by department, weekday and role.

True in absent_flag means absent. A NULL flag is neither present nor absent
but stays in the denominator. Each report deduplicates the fact on the two
columns it needs, pre-aggregates on the dimension key (dept_id, date_id or
staff_id) so the join sees one row per key, and only then attaches the
dimension attribute it groups by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import count_true, pct, sql_round_ratio, weekday_number
from rosterlens.model import Roster


def _absence_by(r: Roster, key: str) -> DataFrame:
    return (
        r.distinct_shifts(key, "absent_flag")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), count_true("absent_flag").alias("a"))
    )


def _rate(df: DataFrame, places: int, *groups: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.sum("n").alias("total_shifts"),
        F.sum("a").alias("absent_shifts"),
        pct(F.sum("a"), F.sum("n"), places).alias("absenteeism_rate_pct"),
    )


def dept_absenteeism(r: Roster) -> DataFrame:
    """Absence rate per department name (1 place), rate descending."""
    joined = _absence_by(r, "dept_id").join(r.department.select("dept_id", "dept_name"), "dept_id")
    return _rate(joined, 1, "dept_name").orderBy(
        F.desc("absenteeism_rate_pct"), F.asc_nulls_last("dept_name")
    )


def weekday_absenteeism(r: Roster) -> DataFrame:
    """Absence rate per calendar day name, Monday first."""
    joined = _absence_by(r, "date_id").join(r.dates.select("date_id", "day_of_week"), "date_id")
    return (
        _rate(joined, 1, "day_of_week")
        .withColumn("day_of_week_num", weekday_number("day_of_week"))
        .select("day_of_week", "day_of_week_num", "total_shifts", "absent_shifts", "absenteeism_rate_pct")
        .orderBy(F.asc_nulls_last("day_of_week_num"), F.asc_nulls_last("day_of_week"))
    )


def role_absenteeism(r: Roster) -> DataFrame:
    """Absence rate per staff role as stored (2 places), rate descending."""
    joined = _absence_by(r, "staff_id").join(r.staff.select("staff_id", "role"), "staff_id")
    return _rate(joined, 2, "role").orderBy(F.desc("absenteeism_rate_pct"), F.asc_nulls_last("role"))



def dept_monthly_absenteeism(r: Roster) -> DataFrame:
    """Absence rate per department name and calendar month of the assignment date (1 place).

    Rows are in date order within each department; assignments with no date
    form their own month (NULL).
    """
    per_month = (
        r.distinct_shifts("dept_id", "shift_date", "absent_flag")
        .groupBy("dept_id", F.year("shift_date").alias("year"), F.month("shift_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), count_true("absent_flag").alias("a"))
    )
    joined = per_month.join(r.department.select("dept_id", "dept_name"), "dept_id")
    return _rate(joined, 1, "dept_name", "year", "month").orderBy(
        F.asc_nulls_last("dept_name"), F.asc_nulls_last("year"), F.asc_nulls_last("month")
    )

def absent_flag_counts(r: Roster) -> DataFrame:
    """Stored rows per value of the absence flag, NULL included, repeats counted."""
    return r.shifts.groupBy("absent_flag").agg(F.count(F.lit(1)).alias("row_count"))


def highest_absence_staff(r: Roster) -> DataFrame:
    """The person with the most absences (a count, not a rate); ties to the smaller staff_id."""
    counts = (
        r.distinct_shifts("staff_id", where=F.col("absent_flag"))
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("absent_count"))
    )
    return (
        counts.join(r.staff.select("staff_id", "staff_name", "role"), "staff_id")
        .orderBy(F.desc("absent_count"), "staff_id")
        .limit(1)
        .select("staff_name", "role", "absent_count")
    )


def _sql_rate(group_sql: str, places: int, order: str) -> str:
    rate = sql_round_ratio("100 * a", "n", places)
    return f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
t AS ({group_sql})
SELECT g, n::BIGINT AS total_shifts, a::BIGINT AS absent_shifts, {rate} AS absenteeism_rate_pct
FROM t ORDER BY {order}
"""


DEPT_ABSENTEEISM_SQL = _sql_rate(
    "SELECT d.dept_name AS g, count(*) AS n, count(*) FILTER (WHERE s.absent_flag) AS a "
    "FROM s JOIN department d ON s.dept_id = d.dept_id GROUP BY d.dept_name",
    1,
    "absenteeism_rate_pct DESC NULLS LAST, g NULLS LAST",
).replace("SELECT g,", "SELECT g AS dept_name,")

ROLE_ABSENTEEISM_SQL = _sql_rate(
    "SELECT st.role AS g, count(*) AS n, count(*) FILTER (WHERE s.absent_flag) AS a "
    "FROM s JOIN staff st ON s.staff_id = st.staff_id GROUP BY st.role",
    2,
    "absenteeism_rate_pct DESC NULLS LAST, g NULLS LAST",
).replace("SELECT g,", "SELECT g AS role,")

WEEKDAY_ABSENTEEISM_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
t AS (SELECT d.day_of_week, count(*) AS n, count(*) FILTER (WHERE s.absent_flag) AS a
      FROM s JOIN dates d ON s.date_id = d.date_id GROUP BY d.day_of_week)
SELECT day_of_week,
       (CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
          WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END)::INTEGER
         AS day_of_week_num,
       n::BIGINT AS total_shifts, a::BIGINT AS absent_shifts, {sql_round_ratio("100 * a", "n", 1)} AS absenteeism_rate_pct
FROM t ORDER BY day_of_week_num NULLS LAST, day_of_week NULLS LAST
"""

ABSENT_FLAG_COUNTS_SQL = """
SELECT absent_flag, count(*)::BIGINT AS row_count FROM shifts GROUP BY absent_flag
"""

HIGHEST_ABSENCE_STAFF_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts WHERE absent_flag),
c AS (SELECT staff_id, count(*) AS absent_count FROM s GROUP BY staff_id)
SELECT st.staff_name, st.role, c.absent_count::BIGINT AS absent_count
FROM c JOIN staff st ON c.staff_id = st.staff_id
ORDER BY c.absent_count DESC, c.staff_id LIMIT 1
"""

DEPT_MONTHLY_ABSENTEEISM_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
t AS (SELECT d.dept_name, year(s.shift_date) AS yr, month(s.shift_date) AS mo,
             count(*) AS n, count(*) FILTER (WHERE s.absent_flag) AS a
      FROM s JOIN department d ON s.dept_id = d.dept_id GROUP BY 1, 2, 3)
SELECT dept_name, yr::INTEGER AS year, mo::INTEGER AS month, n::BIGINT AS total_shifts, a::BIGINT AS absent_shifts,
       {sql_round_ratio("100 * a", "n", 1)} AS absenteeism_rate_pct
FROM t ORDER BY dept_name NULLS LAST, year NULLS LAST, month NULLS LAST
"""
