"""Laws that tie reports to each other, checked on the tables with NULLs, copies and odd keys."""

from __future__ import annotations

from roster_rows import sorted_rows, spark_rows
from pyspark.sql import functions as F

from rosterlens.model import SHIFT_COLUMNS, Roster, read_table
from rosterlens.operators import contracts, staffing, workload
from rosterlens.plans import corrections


def test_pivot_cells_equal_long_form_counts(spark, odd):
    r = Roster.load(spark, odd)
    pivot = {row.shift_type: row for row in contracts.shift_contract_pivot(r).collect()}
    for row in contracts.shift_contract_mix(r).collect():
        if row.contract_type in contracts.CONTRACT_TYPES:
            assert pivot[row.shift_type][row.contract_type] == row.shift_count


def test_role_pivot_cells_equal_joined_counts(spark, odd):
    r = Roster.load(spark, odd)
    joined = (
        r.distinct_shifts("staff_id", "dept_id")
        .join(r.staff.select("staff_id", "role"), "staff_id")
        .join(r.department.select("dept_id", "dept_name"), "dept_id")
        .groupBy("dept_name", "role")
        .count()
    )
    long_form = {(row.dept_name, row.role): row["count"] for row in joined.collect()}
    for row in contracts.dept_role_pivot(r).collect():
        for role in contracts.ROLES:
            assert row[role] == long_form.get((row.dept_name, role), 0)


def test_no_corrections_leave_the_distinct_fact(spark, odd):
    r = Roster.load(spark, odd)
    none = read_table(spark, odd, "shift_corrections").filter(F.lit(False))
    fixed = corrections.apply_corrections(r.distinct_shifts(*SHIFT_COLUMNS), none)
    assert sorted_rows(spark_rows(fixed)) == sorted_rows(spark_rows(r.shifts.distinct()))


def test_violation_count_equals_violation_rows(spark, odd):
    r = Roster.load(spark, odd)
    assert workload.benchmark_violation_count(r).first().total_violations == workload.benchmark_violations(r).count()


def test_curated_flag_gives_the_same_report_on_distinct_input(spark, odd):
    r = Roster.load(spark, odd)
    marked = r.with_shifts(r.shifts.distinct(), shifts_distinct=True)
    assert spark_rows(staffing.dept_understaffing(r)) == spark_rows(staffing.dept_understaffing(marked))
