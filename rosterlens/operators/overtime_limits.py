"""People whose monthly overtime exceeds their role's threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.model import Roster


def overtime_threshold_breaches(r: Roster) -> DataFrame:
    """Person-months with more overtime than the role allows, and for how many months in a row.

    The role's threshold is read as hours per calendar month; people without a
    listed role drop. Assignments collapse to one row per person and month
    before they meet ``staff``.
    """
    month = F.trunc("shift_date", "month").alias("month_start")
    dated = r.distinct_shifts("staff_id", "shift_date", "overtime_hrs", where=F.col("shift_date").isNotNull() & F.col("staff_id").isNotNull())
    monthly = dated.groupBy("staff_id", month).agg(F.sum("overtime_hrs").cast("decimal(15,1)").alias("total_overtime_hrs"))
    breaches = (
        monthly.join(r.staff.select("staff_id", "staff_name", "role"), "staff_id")
        .join(r.role_benchmark.select("role", "overtime_threshold_hrs"), "role")
        .filter(F.col("total_overtime_hrs") > F.col("overtime_threshold_hrs"))
    )
    # Months in a row keep the same distance to their row number.
    number = F.year("month_start") * 12 + F.month("month_start")
    run = number - F.row_number().over(Window.partitionBy("staff_id").orderBy("month_start"))
    so_far = F.row_number().over(Window.partitionBy("staff_id", "run").orderBy("month_start"))
    return breaches.withColumn("run", run).select(
        "staff_id",
        "month_start",
        "staff_name",
        "role",
        "total_overtime_hrs",
        "overtime_threshold_hrs",
        so_far.cast("long").alias("months_in_a_row"),
    )


# Equivalent SQL (DuckDB) over views named after the tables.
OVERTIME_THRESHOLD_BREACHES_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts WHERE shift_date IS NOT NULL),
b AS (
  SELECT s.staff_id, date_trunc('month', s.shift_date)::DATE AS month_start, p.staff_name, p.role,
         sum(s.overtime_hrs) AS total_overtime_hrs, l.overtime_threshold_hrs
  FROM s JOIN staff p ON s.staff_id = p.staff_id JOIN role_benchmark l ON p.role = l.role
  GROUP BY ALL HAVING sum(s.overtime_hrs) > l.overtime_threshold_hrs),
f AS (
  SELECT *, CASE WHEN lag(month_start) OVER (PARTITION BY staff_id ORDER BY month_start) = month_start - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS starts
  FROM b),
g AS (SELECT *, sum(starts) OVER (PARTITION BY staff_id ORDER BY month_start) AS run FROM f)
SELECT staff_id, month_start, staff_name, role, total_overtime_hrs::DECIMAL(15,1), overtime_threshold_hrs,
       row_number() OVER (PARTITION BY staff_id, run ORDER BY month_start)::BIGINT AS months_in_a_row
FROM g
"""
