"""Slots, staffing gaps and understaffing against the DuckDB equivalent SQL."""

from __future__ import annotations

import pytest
from roster_rows import assert_same_rows, roster, sorted_rows, spark_rows

from rosterlens.operators import staffing


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dept_understaffing_matches_sql(spark, which, request):
    root = request.getfixturevalue(which)
    df = staffing.dept_understaffing(roster(spark, root))
    assert df.columns == [
        "dept_name",
        "total_shift_instances",
        "understaffed_instances",
        "avg_staffing_gap",
        "total_staffing_deficit",
        "understaffed_pct",
    ]
    assert_same_rows(df, root, staffing.DEPT_UNDERSTAFFING_SQL, ordered=True)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (staffing.present_shifts, staffing.PRESENT_SHIFTS_SQL),
        (staffing.staffing_actual, staffing.STAFFING_ACTUAL_SQL),
        (staffing.staffing_gap, staffing.STAFFING_GAP_SQL),
        (staffing.slot_coverage, staffing.SLOT_COVERAGE_SQL),
    ],
)
def test_slot_reports_match_sql(spark, odd, fn, sql):
    assert_same_rows(fn(roster(spark, odd)), odd, sql)


def test_shift_understaffing_matches_and_deficits_agree(spark, odd):
    r = roster(spark, odd)
    by_shift = staffing.shift_understaffing(r)
    assert_same_rows(by_shift, odd, staffing.SHIFT_UNDERSTAFFING_SQL, ordered=True)
    by_dept = staffing.dept_understaffing(r)
    total_shift = sum(row.total_staffing_deficit or 0 for row in by_shift.collect())
    total_dept = sum(row.total_staffing_deficit or 0 for row in by_dept.collect())
    assert total_shift == total_dept


def test_slot_aggregate_is_independent_of_partitioning(spark, odd):
    r = roster(spark, odd)
    again = r.with_shifts(r.shifts.repartition(3, "staff_id"))
    assert sorted_rows(spark_rows(staffing.staffing_actual(r))) == sorted_rows(
        spark_rows(staffing.staffing_actual(again))
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (staffing.dept_monthly_understaffing, staffing.DEPT_MONTHLY_UNDERSTAFFING_SQL, ["dept_name", "year", "month"]),
        (staffing.weekend_understaffing, staffing.WEEKEND_UNDERSTAFFING_SQL, ["is_weekend"]),
    ],
)
def test_calendar_understaffing_matches_sql(spark, which, request, fn, sql, key):
    root = request.getfixturevalue(which)
    df = fn(roster(spark, root))
    assert df.columns == key + [
        "total_shift_instances",
        "understaffed_instances",
        "avg_staffing_gap",
        "total_staffing_deficit",
        "understaffed_pct",
    ]
    assert_same_rows(df, root, sql, ordered=True)


def test_calendar_splits_add_up_to_department_totals(spark, odd):
    r = roster(spark, odd)
    by_dept = {row.dept_name: row for row in staffing.dept_understaffing(r).collect()}
    summed: dict = {}
    for row in staffing.dept_monthly_understaffing(r).collect():
        slots, deficit = summed.get(row.dept_name, (0, 0))
        summed[row.dept_name] = (slots + row.total_shift_instances, deficit + (row.total_staffing_deficit or 0))
    assert summed == {k: (v.total_shift_instances, v.total_staffing_deficit or 0) for k, v in by_dept.items()}
    weekend = staffing.weekend_understaffing(r).collect()
    assert sum(row.total_shift_instances for row in weekend) == sum(v.total_shift_instances for v in by_dept.values())
