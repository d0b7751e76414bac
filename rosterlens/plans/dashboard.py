"""Staffing measures for every combination of dashboard filters."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.measures import count_true
from rosterlens.functions.spread import spread
from rosterlens.model import Roster
from rosterlens.sources.storage import write_table

#: Dashboard filters, each with the flag that says whether a row is split by it.
DIMENSIONS = {"by_dept": "dept_name", "by_role": "role", "by_shift_type": "shift_type", "by_month": "month_start"}


def _place(dims: list[str], subset: tuple[str, ...]) -> int:
    """The ``grouping_id`` of a ``subset`` of ``dims``: a bit for each one outside it."""
    return sum(1 << (len(dims) - 1 - i) for i, dim in enumerate(dims) if dim not in subset)


def _mark_firsts(cells: DataFrame, dims: list[str]) -> DataFrame:
    """Add ``firsts``: a bit for each subset of the three ``dims``, set in one of each person's rows of a combination.

    The bit's place is the subset's ``grouping_id``. The three orders have
    every subset as a beginning, so that three sorts serve all eight: a
    combination starts where a row differs from the one before it.
    """
    a, b, c = dims
    cells, done = cells.withColumn("firsts", F.lit(0)), set()
    for order in ((a, b, c), (b, c, a), (c, a, b)):
        cells = cells.withColumn("previous", F.lag(F.struct(*order)).over(Window.partitionBy("staff_id").orderBy(*order)))
        for n in range(len(order) + 1):
            place = _place(dims, order[:n])
            if place not in done:
                done.add(place)
                cells = cells.withColumn("firsts", F.col("firsts") + F.when(_starts(*order[:n]), 1 << place).otherwise(0))
    return cells.drop("previous")


def _starts(*columns: str) -> Column:
    """Whether there is no ``previous`` row or it has other values in ``columns``."""
    return reduce(lambda starts, c: starts | ~F.col(c).eqNullSafe(F.col("previous")[c]), columns, F.col("previous").isNull())


def _staff_records(staff: DataFrame) -> DataFrame:
    """What the cube needs of ``staff``, with one record of each person and one of each of their roles marked.

    People have one record; should one be repeated, they still count once.
    """
    previous = F.lag(F.struct("role")).over(Window.partitionBy("staff_id").orderBy("role"))
    records = staff.select("staff_id", "role", "contract_type", "hourly_rate", previous.alias("previous"))
    return records.select("*", _starts().alias("first_record"), _starts("role").alias("first_in_role")).drop("previous")


def dashboard_cube(r: Roster) -> DataFrame:
    """Counts, people, patients and overtime for all subsets of department, role, shift type and month.

    A dimension outside a row's subset has its flag false and its column NULL;
    inside the subset, NULL is a value like any other. The grand total exists
    even without assignments. Sums skip NULL terms.

    Assignments collapse to one row per person, department, shift type and
    month before they meet ``staff``. A person counts once per subset and
    combination: in one of their rows that have it. The role belongs to
    the person, so a person's firsts are the same with it and without it, and
    are marked before ``staff`` is joined. With them marked, all rows collapse
    to one per combination of the four dimensions, and only those few are
    spread over the 16 subsets.
    """
    columns = ("staff_id", "dept_id", "shift_date", "shift_type", "overtime_hrs", "patients_attended", "absent_flag")
    per_person = (
        r.distinct_shifts(*columns, by=("staff_id", "dept_id", "shift_type"))
        .groupBy("staff_id", "dept_id", "shift_type", F.trunc("shift_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("assignments"),
            count_true("absent_flag").alias("absent_assignments"),
            F.sum("patients_attended").alias("total_patients"),
            F.sum("overtime_hrs").alias("total_overtime_hrs"),
        )
    )
    flexible = F.when(F.col("contract_type").isin("Contract", "Part-Time"), F.col("assignments")).otherwise(0)
    if not r.shifts_distinct:  # the sorts that follow hold a task's rows more than once
        per_person = spread(per_person, r.shift_rows, "staff_id", direct=False)
    by_person = [dim for dim in DIMENSIONS.values() if dim != "role"]
    cells = (
        _mark_firsts(per_person.join(r.department.select("dept_id", "dept_name"), "dept_id", "left"), by_person)
        .join(_staff_records(r.staff), "staff_id", "left")
        .withColumn("flexible_assignments", flexible)
        .withColumn("total_overtime_cost", F.col("total_overtime_hrs") * F.col("hourly_rate"))
    )
    dims = list(DIMENSIONS.values())
    counts = ["assignments", "absent_assignments", "flexible_assignments"]
    sums = {"total_patients": "bigint", "total_overtime_hrs": "decimal(15,1)", "total_overtime_cost": "decimal(25,3)"}
    people = {}
    for subset in (kept for n in range(len(dims) + 1) for kept in combinations(dims, n)):
        first = F.col("firsts").bitwiseAND(1 << _place(by_person, subset)) != 0
        record = F.coalesce("first_in_role" if "role" in subset else "first_record", F.lit(True))
        people[_place(dims, subset)] = F.count_if(F.col("staff_id").isNotNull() & first & record)
    combined = cells.groupBy(*dims).agg(
        *[F.sum(c).alias(c) for c in [*counts, *sums]],
        *[people[k].alias(f"people_{k}") for k in sorted(people)],
    )
    subsets = combined.cube(*dims).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in DIMENSIONS.items()],
        *[F.sum(c).alias(c) for c in [*counts, *sums]],
        F.get(F.array(*[F.sum(f"people_{k}") for k in sorted(people)]), F.grouping_id(*dims).cast("int")).alias("staff_count"),
    )
    no_one = r.shifts.sparkSession.range(1).select(*[F.lit(False).alias(flag) for flag in DIMENSIONS], *[F.lit(0).alias(c) for c in [*counts, "staff_count"]])
    cube = (
        subsets.unionByName(no_one, allowMissingColumns=True)
        .groupBy(*DIMENSIONS, *dims)
        .agg(
            *[F.sum(c).cast("bigint").alias(c) for c in [*counts, "staff_count"]],
            *[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()],
        )
    )
    return cube.select(*DIMENSIONS, *dims, *counts, "staff_count", *sums)


def store_dashboard_cube(r: Roster, target: str) -> DataFrame:
    """Write the cube to a new ``target`` and return it read back."""
    cube = dashboard_cube(r)
    write_table(cube, target)
    return r.shifts.sparkSession.read.schema(cube.schema).parquet(target)


# Equivalent SQL (DuckDB) over views named after the tables.
DASHBOARD_CUBE_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts),
j AS (
  SELECT s.*, date_trunc('month', s.shift_date)::DATE AS month_start, p.role, p.contract_type, p.hourly_rate, d.dept_name
  FROM s LEFT JOIN staff p ON s.staff_id = p.staff_id LEFT JOIN department d ON s.dept_id = d.dept_id)
SELECT grouping(dept_name) = 0 AS by_dept, grouping(role) = 0 AS by_role, grouping(shift_type) = 0 AS by_shift_type,
       grouping(month_start) = 0 AS by_month, dept_name, role, shift_type, month_start,
       count(*)::BIGINT AS assignments, count(*) FILTER (WHERE absent_flag)::BIGINT AS absent_assignments,
       count(*) FILTER (WHERE contract_type IN ('Contract', 'Part-Time'))::BIGINT AS flexible_assignments,
       count(DISTINCT staff_id)::BIGINT AS staff_count, sum(patients_attended)::BIGINT AS total_patients,
       sum(overtime_hrs)::DECIMAL(15,1) AS total_overtime_hrs, sum(overtime_hrs * hourly_rate)::DECIMAL(25,3) AS total_overtime_cost
FROM j GROUP BY CUBE (dept_name, role, shift_type, month_start)
"""
