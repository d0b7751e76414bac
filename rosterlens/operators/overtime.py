"""Overtime hours and their cost, by person, role, shift type and department.

Absences are not filtered out: they count as shifts worked and carry zero
hours. Every report first collapses the deduplicated fact to one row per
person (or person and department), so the join with ``staff`` (which grows
with the workforce) sees one row per key: a person who holds a large share
of all assignments costs one row after the map-side partial aggregate, not
a skewed join partition. Cost is overtime hours times the hourly rate with
no premium, summed exactly in decimal: per person, rate x sum(hours) equals
the sum of the per-row products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import round_ratio, sql_round_ratio
from rosterlens.model import Roster

HOURS = "decimal(15,1)"


def _overtime_by(r: Roster, *keys: str) -> DataFrame:
    return (
        r.distinct_shifts(*keys, "overtime_hrs")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("overtime_hrs").alias("ot_sum"),
            F.count("overtime_hrs").alias("ot_n"),
        )
    )


def staff_overtime(r: Roster) -> DataFrame:
    """Per person: total overtime (1 place), shifts worked, overtime per shift (2 places)."""
    return (
        _overtime_by(r, "staff_id")
        .join(r.staff.select("staff_id", "staff_name", "role", "contract_type"), "staff_id")
        .select(
            "staff_id",
            "staff_name",
            "role",
            "contract_type",
            F.col("ot_sum").cast(HOURS).alias("total_overtime_hrs"),
            F.col("n").alias("shifts_worked"),
            round_ratio("ot_sum", "ot_n", 2).alias("avg_overtime_per_shift"),
        )
    )


def top_staff_by_overtime(r: Roster, k: int = 10) -> DataFrame:
    """The k people with the most total overtime; ties to the smaller staff_id."""
    return staff_overtime(r).orderBy(F.desc_nulls_last("total_overtime_hrs"), "staff_id").limit(k)


def top_staff_by_overtime_intensity(r: Roster, k: int = 10) -> DataFrame:
    """The k people with the most overtime per shift (rounded), with no minimum shift count."""
    return staff_overtime(r).orderBy(F.desc_nulls_last("avg_overtime_per_shift"), "staff_id").limit(k)


def highest_overtime_staff(r: Roster) -> DataFrame:
    """The person with the most total overtime, grouped by ID so namesakes stay apart."""
    return (
        _overtime_by(r, "staff_id")
        .join(r.staff.select("staff_id", "staff_name", "role"), "staff_id")
        .orderBy(F.desc_nulls_last("ot_sum"), "staff_id")
        .limit(1)
        .select("staff_name", "role", F.col("ot_sum").cast(HOURS).alias("total_overtime_hrs"))
    )


def _per_person_in_role(r: Roster) -> DataFrame:
    return _overtime_by(r, "staff_id").join(r.staff.select("staff_id", "role"), "staff_id")


def role_overtime(r: Roster) -> DataFrame:
    """Per role, pooled over assignments: total, per shift (2 places), people, per person (2 places)."""
    total = F.sum("ot_sum")
    return (
        _per_person_in_role(r)
        .groupBy("role")
        .agg(
            total.cast(HOURS).alias("total_overtime_hrs"),
            round_ratio(total, F.sum("ot_n"), 2).alias("avg_overtime_per_shift"),
            F.count(F.lit(1)).alias("staff_count"),
            round_ratio(total, F.count(F.lit(1)), 2).alias("overtime_per_staff"),
        )
        .orderBy(F.desc_nulls_last("total_overtime_hrs"), F.asc_nulls_last("role"))
    )


def role_overtime_staff_weighted(r: Roster) -> DataFrame:
    """Per role with every person weighted equally: mean of personal means and of personal totals."""
    person_mean = F.col("ot_sum") / F.col("ot_n")
    return (
        _per_person_in_role(r)
        .groupBy("role")
        .agg(
            F.sum("ot_sum").cast("double").alias("total_overtime_hrs"),
            F.avg(F.when(F.col("ot_n") > 0, person_mean).cast("double")).alias("avg_overtime_per_shift"),
            F.avg(F.col("ot_sum").cast("double")).alias("overtime_per_staff"),
        )
    )


def shift_overtime(r: Roster) -> DataFrame:
    """Per shift type as stored: total (1 place), per shift (2 places) and row count; no join."""
    return (
        _overtime_by(r, "shift_type")
        .select(
            "shift_type",
            F.col("ot_sum").cast(HOURS).alias("total_overtime_hrs"),
            round_ratio("ot_sum", "ot_n", 2).alias("avg_overtime_per_shift"),
            F.col("n").alias("shifts_count"),
        )
        .orderBy(F.desc_nulls_last("avg_overtime_per_shift"), F.asc_nulls_last("shift_type"))
    )


def dept_overtime_cost(r: Roster) -> DataFrame:
    """Per department name: overtime cost (whole number, rounded after summing) and hours."""
    rate = r.staff.select("staff_id", "hourly_rate")
    dept = r.department.select("dept_id", "dept_name")
    return (
        _overtime_by(r, "staff_id", "dept_id")
        .join(rate, "staff_id")
        .join(dept, "dept_id")
        .groupBy("dept_name")
        .agg(
            F.round(F.sum(F.col("ot_sum") * F.col("hourly_rate")), 0).cast("long").alias("total_overtime_cost"),
            F.sum("ot_sum").cast(HOURS).alias("total_overtime_hrs"),
        )
        .orderBy(F.desc_nulls_last("total_overtime_cost"), F.asc_nulls_last("dept_name"))
    )



def dept_monthly_overtime_cost(r: Roster) -> DataFrame:
    """Per department name and calendar month of the assignment date: overtime cost and hours.

    The monthly view of ``dept_overtime_cost``: cost is rounded to a whole
    number after summing, rows are in date order within each department, and
    assignments with no date form their own month (NULL). Each person's
    overtime is summed per department and month before the rate is attached.
    """
    per_month = (
        r.distinct_shifts("staff_id", "dept_id", "shift_date", "overtime_hrs")
        .groupBy("staff_id", "dept_id", F.year("shift_date").alias("year"), F.month("shift_date").alias("month"))
        .agg(F.sum("overtime_hrs").alias("ot_sum"))
    )
    return (
        per_month.join(r.staff.select("staff_id", "hourly_rate"), "staff_id")
        .join(r.department.select("dept_id", "dept_name"), "dept_id")
        .groupBy("dept_name", "year", "month")
        .agg(
            F.round(F.sum(F.col("ot_sum") * F.col("hourly_rate")), 0).cast("long").alias("total_overtime_cost"),
            F.sum("ot_sum").cast(HOURS).alias("total_overtime_hrs"),
        )
        .orderBy(F.asc_nulls_last("dept_name"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )

# Equivalent SQL (DuckDB). Hours are scaled to integer tenths for exact rounding.

STAFF_OVERTIME_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
p AS (SELECT st.staff_id, st.staff_name, st.role, st.contract_type,
             sum(s.overtime_hrs) AS t, count(*) AS n,
             sum((s.overtime_hrs * 10)::BIGINT) AS t10, count(s.overtime_hrs) AS c
      FROM s JOIN staff st ON s.staff_id = st.staff_id
      GROUP BY st.staff_id, st.staff_name, st.role, st.contract_type)
SELECT staff_id, staff_name, role, contract_type, t::DECIMAL(15,1) AS total_overtime_hrs,
       n::BIGINT AS shifts_worked, {sql_round_ratio("t10", "10 * c", 2)} AS avg_overtime_per_shift
FROM p
"""

TOP_STAFF_BY_OVERTIME_SQL = f"""
SELECT * FROM ({STAFF_OVERTIME_SQL}) ORDER BY total_overtime_hrs DESC NULLS LAST, staff_id LIMIT 10
"""

TOP_STAFF_BY_OVERTIME_INTENSITY_SQL = f"""
SELECT * FROM ({STAFF_OVERTIME_SQL}) ORDER BY avg_overtime_per_shift DESC NULLS LAST, staff_id LIMIT 10
"""

HIGHEST_OVERTIME_STAFF_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT st.staff_name, st.role, sum(s.overtime_hrs)::DECIMAL(15,1) AS total_overtime_hrs
FROM s JOIN staff st ON s.staff_id = st.staff_id
GROUP BY st.staff_id, st.staff_name, st.role
ORDER BY total_overtime_hrs DESC NULLS LAST, st.staff_id LIMIT 1
"""

ROLE_OVERTIME_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
j AS (SELECT st.role, s.staff_id, s.overtime_hrs FROM s JOIN staff st ON s.staff_id = st.staff_id),
g AS (SELECT role, sum(overtime_hrs) AS t, sum((overtime_hrs * 10)::BIGINT) AS t10,
             count(overtime_hrs) AS c, count(DISTINCT staff_id) AS k
      FROM j GROUP BY role)
SELECT role, t::DECIMAL(15,1) AS total_overtime_hrs, {sql_round_ratio("t10", "10 * c", 2)} AS avg_overtime_per_shift,
       k::BIGINT AS staff_count, {sql_round_ratio("t10", "10 * k", 2)} AS overtime_per_staff
FROM g ORDER BY total_overtime_hrs DESC NULLS LAST, role NULLS LAST
"""

ROLE_OVERTIME_STAFF_WEIGHTED_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts),
p AS (SELECT st.role, s.staff_id, sum(s.overtime_hrs) AS t, avg(s.overtime_hrs::DOUBLE) AS m
      FROM s JOIN staff st ON s.staff_id = st.staff_id GROUP BY st.role, s.staff_id)
SELECT role, sum(t)::DOUBLE AS total_overtime_hrs, avg(m) AS avg_overtime_per_shift,
       avg(t::DOUBLE) AS overtime_per_staff
FROM p GROUP BY role
"""

SHIFT_OVERTIME_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
g AS (SELECT shift_type, sum(overtime_hrs) AS t, sum((overtime_hrs * 10)::BIGINT) AS t10,
             count(overtime_hrs) AS c, count(*) AS n
      FROM s GROUP BY shift_type)
SELECT shift_type, t::DECIMAL(15,1) AS total_overtime_hrs, {sql_round_ratio("t10", "10 * c", 2)} AS avg_overtime_per_shift,
       n::BIGINT AS shifts_count
FROM g ORDER BY avg_overtime_per_shift DESC NULLS LAST, shift_type NULLS LAST
"""

DEPT_OVERTIME_COST_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT d.dept_name, round(sum(s.overtime_hrs * st.hourly_rate), 0)::BIGINT AS total_overtime_cost,
       sum(s.overtime_hrs)::DECIMAL(15,1) AS total_overtime_hrs
FROM s JOIN staff st ON s.staff_id = st.staff_id JOIN department d ON s.dept_id = d.dept_id
GROUP BY d.dept_name
ORDER BY total_overtime_cost DESC NULLS LAST, d.dept_name
"""

DEPT_MONTHLY_OVERTIME_COST_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT d.dept_name, year(s.shift_date)::INTEGER AS year, month(s.shift_date)::INTEGER AS month,
       round(sum(s.overtime_hrs * st.hourly_rate), 0)::BIGINT AS total_overtime_cost,
       sum(s.overtime_hrs)::DECIMAL(15,1) AS total_overtime_hrs
FROM s JOIN staff st ON s.staff_id = st.staff_id JOIN department d ON s.dept_id = d.dept_id
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""
