"""Reliance on contract and part-time staff, and assignment counts by category.

Contract types and roles are matched exactly as stored: other spellings and
NULL count in no named column but still count in totals. Pivots are
conditional sums over listed values, so Spark needs no job to discover the
pivot values and an empty cell is 0 rather than NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import pct, sql_round_ratio
from rosterlens.model import Roster

CONTRACT_TYPES = ("Full-Time", "Contract", "Part-Time")
ROLES = ("Nurse", "Doctor", "Technician")


def _assignments_by(r: Roster, *keys: str) -> DataFrame:
    return r.distinct_shifts(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _count_where(c: str, value: str):
    return F.sum(F.when(F.col(c) == value, F.col("n")).otherwise(0)).cast("long")


def dept_contract_reliance(r: Roster) -> DataFrame:
    """Per department name: assignments by contract type and the contract plus part-time share."""
    joined = (
        _assignments_by(r, "staff_id", "dept_id")
        .join(r.staff.select("staff_id", "contract_type"), "staff_id")
        .join(r.department.select("dept_id", "dept_name"), "dept_id")
    )
    return (
        joined.groupBy("dept_name")
        .agg(
            _count_where("contract_type", "Full-Time").alias("full_time"),
            _count_where("contract_type", "Contract").alias("contract"),
            _count_where("contract_type", "Part-Time").alias("part_time"),
            F.sum("n").alias("total"),
        )
        .withColumn("contract_pct", pct(F.col("contract") + F.col("part_time"), "total", 1))
        .orderBy(F.desc_nulls_last("contract_pct"), F.asc_nulls_last("dept_name"))
    )


def _shift_by_contract(r: Roster) -> DataFrame:
    return _assignments_by(r, "staff_id", "shift_type").join(
        r.staff.select("staff_id", "contract_type"), "staff_id"
    )


def shift_contract_mix(r: Roster) -> DataFrame:
    """Assignments per observed (shift type, contract type), values as stored."""
    return (
        _shift_by_contract(r)
        .groupBy("shift_type", "contract_type")
        .agg(F.sum("n").alias("shift_count"))
        .orderBy(F.asc_nulls_last("shift_type"), F.asc_nulls_last("contract_type"))
    )


def shift_contract_pivot(r: Roster, contract_types: Sequence[str] = CONTRACT_TYPES) -> DataFrame:
    """One row per shift type, one column per listed contract type, counting assignments."""
    return (
        _shift_by_contract(r)
        .groupBy("shift_type")
        .agg(*[_count_where("contract_type", c).alias(c) for c in contract_types])
        .orderBy(F.asc_nulls_last("shift_type"))
    )


def dept_role_pivot(
    r: Roster, roles: Sequence[str] = ROLES, departments: Sequence[str] | None = None
) -> DataFrame:
    """Assignments by department name (rows, in the order given) and role (columns).

    ``departments`` defaults to every department name, ascending; names with
    no joined assignment give no row.
    """
    dept = r.department.select("dept_id", "dept_name")
    if departments is not None:
        dept = dept.filter(F.col("dept_name").isin(list(departments)))
    pivot = (
        _assignments_by(r, "staff_id", "dept_id")
        .join(dept, "dept_id")
        .join(r.staff.select("staff_id", "role"), "staff_id")
        .groupBy("dept_name")
        .agg(*[_count_where("role", role).alias(role) for role in roles])
    )
    if departments is None:
        return pivot.orderBy("dept_name")
    order = F.array_position(F.array(*[F.lit(d) for d in departments]), F.col("dept_name"))
    return pivot.orderBy(order)


DEPT_CONTRACT_RELIANCE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
g AS (SELECT d.dept_name,
             count(*) FILTER (WHERE st.contract_type = 'Full-Time') AS f,
             count(*) FILTER (WHERE st.contract_type = 'Contract') AS c,
             count(*) FILTER (WHERE st.contract_type = 'Part-Time') AS p,
             count(*) AS n
      FROM s JOIN staff st ON s.staff_id = st.staff_id JOIN department d ON s.dept_id = d.dept_id
      GROUP BY d.dept_name)
SELECT dept_name, f::BIGINT AS full_time, c::BIGINT AS contract, p::BIGINT AS part_time, n::BIGINT AS total,
       {sql_round_ratio("100 * (c + p)", "n", 1)} AS contract_pct
FROM g ORDER BY contract_pct DESC NULLS LAST, dept_name
"""

SHIFT_CONTRACT_MIX_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT s.shift_type, st.contract_type, count(*)::BIGINT AS shift_count
FROM s JOIN staff st ON s.staff_id = st.staff_id
GROUP BY s.shift_type, st.contract_type
ORDER BY s.shift_type NULLS LAST, st.contract_type NULLS LAST
"""

SHIFT_CONTRACT_PIVOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT s.shift_type,
       count(*) FILTER (WHERE st.contract_type = 'Full-Time')::BIGINT AS "Full-Time",
       count(*) FILTER (WHERE st.contract_type = 'Contract')::BIGINT AS "Contract",
       count(*) FILTER (WHERE st.contract_type = 'Part-Time')::BIGINT AS "Part-Time"
FROM s JOIN staff st ON s.staff_id = st.staff_id
GROUP BY s.shift_type ORDER BY s.shift_type NULLS LAST
"""

DEPT_ROLE_PIVOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT d.dept_name,
       count(*) FILTER (WHERE st.role = 'Nurse')::BIGINT AS "Nurse",
       count(*) FILTER (WHERE st.role = 'Doctor')::BIGINT AS "Doctor",
       count(*) FILTER (WHERE st.role = 'Technician')::BIGINT AS "Technician"
FROM s JOIN staff st ON s.staff_id = st.staff_id JOIN department d ON s.dept_id = d.dept_id
GROUP BY d.dept_name ORDER BY d.dept_name
"""
