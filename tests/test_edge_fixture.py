"""Hand-checkable roster: nine assignments over four departments, five people and two limits.

The rows are made up for the test. They cover a slot with a surplus, an
absence in a slot, a department with only absences, a person with no staff
row, a department and a date with no dimension row, a role with no limit, a
patient count exactly at the limit and ties between people.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from rosterlens.model import (
    DATES_SCHEMA,
    DEPARTMENT_SCHEMA,
    ROLE_BENCHMARK_SCHEMA,
    SHIFTS_SCHEMA,
    STAFF_SCHEMA,
    Roster,
)
from rosterlens.operators import absenteeism, overtime, quality, staffing, workload
from rosterlens.plans import summary


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


SHIFTS = [
    ("R1", "E1", "U1", "DT20250303", _d("2025-03-03"), "Morning", D("9.0"), D("1.0"), 10, False),
    ("R2", "E2", "U1", "DT20250303", _d("2025-03-03"), "Morning", D("12.0"), D("4.0"), 11, False),
    ("R3", "E1", "U1", "DT20250304", _d("2025-03-04"), "Night", D("8.0"), D("0.0"), 6, False),
    ("R4", "E3", "U1", "DT20250304", _d("2025-03-04"), "Night", D("0.0"), D("0.0"), 0, True),
    ("R5", "E3", "U2", "DT20250303", _d("2025-03-03"), "Evening", D("8.5"), D("0.5"), 7, False),
    ("R6", "E4", "U2", "DT20250303", _d("2025-03-03"), "Evening", D("8.0"), D("0.0"), 20, False),
    ("R7", "E1", "U3", "DT20250308", _d("2025-03-08"), "Morning", D("0.0"), D("0.0"), 0, True),
    ("R8", "E9", "U2", "DT20250308", _d("2025-03-08"), "Night", D("10.0"), D("2.0"), 5, False),
    ("R9", "E4", "U9", "DT20251231", _d("2025-12-31"), "Night", D("8.0"), D("0.0"), 3, False),
]
STAFF = [
    ("E1", "Ada", "Nurse", 5, "Full-Time", D("200")),
    ("E2", "Bo", "Nurse", 2, "Contract", D("250")),
    ("E3", "Cy", "Doctor", 9, "Part-Time", D("905")),
    ("E4", "Di", "Porter", 1, "Full-Time", D("100")),
    ("E5", "Ed", "Doctor", 3, "Full-Time", D("800")),
]
DEPARTMENT = [("U1", "Alpha", 2, "High"), ("U2", "Beta", 1, "Medium"), ("U3", "Gamma", 3, "Medium"), ("U4", "Delta", 2, "Low")]
DATES = [
    ("DT20250303", "03-03-2025", "Monday", 3, 1, 2025, False),
    ("DT20250304", "04-03-2025", "Tuesday", 3, 1, 2025, False),
    ("DT20250308", "08-03-2025", "Saturday", 3, 1, 2025, True),
]
ROLE_BENCHMARK = [("Nurse", 10, 8, 16), ("Doctor", 6, 8, 12)]


@pytest.fixture(scope="module")
def r(spark) -> Roster:
    return Roster(
        spark.createDataFrame(SHIFTS, SHIFTS_SCHEMA),
        spark.createDataFrame(STAFF, STAFF_SCHEMA),
        spark.createDataFrame(DEPARTMENT, DEPARTMENT_SCHEMA),
        spark.createDataFrame(DATES, DATES_SCHEMA),
        spark.createDataFrame(ROLE_BENCHMARK, ROLE_BENCHMARK_SCHEMA),
    )


def _by(df, key):
    return {row[key]: row for row in df.collect()}


def test_orphans(r):
    got = {(row.key_column, row.shift_id) for row in quality.orphan_shifts(r).collect()}
    assert got == {("staff_id", "R8"), ("dept_id", "R9"), ("date_id", "R9")}


def test_understaffing_signed_and_sparse(r):
    got = _by(staffing.dept_understaffing(r), "dept_name")
    assert set(got) == {"Alpha", "Beta"}
    a, b = got["Alpha"], got["Beta"]
    assert (a.total_shift_instances, a.understaffed_instances, a.avg_staffing_gap, a.total_staffing_deficit) == (
        2,
        1,
        0.5,
        1,
    )
    assert (b.total_shift_instances, b.understaffed_instances, b.avg_staffing_gap, b.total_staffing_deficit) == (
        2,
        0,
        -0.5,
        -1,
    )



def test_weekend_slots_come_from_the_slot_date(r):
    got = [
        (row.is_weekend, row.total_shift_instances, row.understaffed_instances, row.avg_staffing_gap, row.total_staffing_deficit)
        for row in staffing.weekend_understaffing(r).collect()
    ]
    assert got == [(False, 3, 1, 0.0, 0), (True, 1, 0, 0.0, 0)]


def test_monthly_understaffing_keeps_departments_apart(r):
    got = [
        (row.dept_name, row.year, row.month, row.total_shift_instances, row.avg_staffing_gap)
        for row in staffing.dept_monthly_understaffing(r).collect()
    ]
    assert got == [("Alpha", 2025, 3, 2, 0.5), ("Beta", 2025, 3, 2, -0.5)]

def test_absenteeism(r):
    got = {k: v.absenteeism_rate_pct for k, v in _by(absenteeism.dept_absenteeism(r), "dept_name").items()}
    assert got == {"Gamma": 100.0, "Alpha": 25.0, "Beta": 0.0}



def test_monthly_absenteeism(r):
    got = [
        (row.dept_name, row.year, row.month, row.total_shifts, row.absent_shifts, row.absenteeism_rate_pct)
        for row in absenteeism.dept_monthly_absenteeism(r).collect()
    ]
    assert got == [("Alpha", 2025, 3, 4, 1, 25.0), ("Beta", 2025, 3, 3, 0, 0.0), ("Gamma", 2025, 3, 1, 1, 100.0)]

def test_role_overtime_pooled_and_staff_weighted(r):
    nurse = _by(overtime.role_overtime(r), "role")["Nurse"]
    assert (float(nurse.total_overtime_hrs), nurse.avg_overtime_per_shift, nurse.staff_count, nurse.overtime_per_staff) == (
        5.0,
        1.25,
        2,
        2.5,
    )
    weighted = _by(overtime.role_overtime_staff_weighted(r), "role")["Nurse"]
    assert weighted.avg_overtime_per_shift == pytest.approx(2.166667, abs=1e-6)


def test_both_standard_deviations(r):
    doctor = _by(workload.role_workload_spread(r), "role")["Doctor"]
    assert (doctor.mean_patients, doctor.std_patients_pop, doctor.std_patients_samp) == (3.5, 3.5, 4.9)


def test_limit_breaches_are_strict(r):
    names = sorted(row.staff_name for row in workload.benchmark_violations(r).collect())
    assert names == ["Bo", "Cy"]
    assert workload.benchmark_violation_count(r).collect()[0].total_violations == 2


def test_overtime_cost_rounds_once_after_summing(r):
    got = _by(overtime.dept_overtime_cost(r), "dept_name")
    assert got["Alpha"].total_overtime_cost == 1200
    assert (got["Beta"].total_overtime_cost, float(got["Beta"].total_overtime_hrs)) == (453, 0.5)
    assert got["Gamma"].total_overtime_cost == 0



def test_monthly_overtime_cost_matches_the_single_month_total(r):
    got = [
        (row.dept_name, row.year, row.month, row.total_overtime_cost, float(row.total_overtime_hrs))
        for row in overtime.dept_monthly_overtime_cost(r).collect()
    ]
    assert got == [("Alpha", 2025, 3, 1200, 5.0), ("Beta", 2025, 3, 453, 0.5), ("Gamma", 2025, 3, 0, 0.0)]

def test_absence_tie_goes_to_smaller_id(r):
    row = absenteeism.highest_absence_staff(r).collect()[0]
    assert (row.staff_name, row.absent_count) == ("Ada", 1)


def test_summary_and_its_comparisons(r):
    s = summary.dept_summary(r)
    got = _by(s, "dept_name")
    assert set(got) == {"Alpha", "Beta"}
    assert got["Alpha"].contract_pct == 50.0 and got["Beta"].contract_pct == 50.0
    corr = summary.gap_correlations(s).collect()[0]
    assert corr.correlation_gap_vs_absenteeism == pytest.approx(1.0)
    assert corr.correlation_gap_vs_overtime_cost == pytest.approx(1.0)
    assert corr.correlation_gap_vs_contract_pct is None
    comp = [tuple(row) for row in summary.criticality_comparison(summary.dept_summary(r, round_gap=False)).collect()]
    assert comp == [("High", 1, 0.5, 1.0), ("Medium", 2, -0.5, -1.0), ("Low", 3, None, None)]


def test_fused_summary_equals_composition_of_reports(r):
    from rosterlens.operators.contracts import dept_contract_reliance

    fused = _by(summary.dept_summary(r), "dept_name")
    gaps = _by(staffing.dept_understaffing(r), "dept_name")
    absence = _by(absenteeism.dept_absenteeism(r), "dept_name")
    cost = _by(overtime.dept_overtime_cost(r), "dept_name")
    mix = _by(dept_contract_reliance(r), "dept_name")
    for name, row in fused.items():
        assert row.avg_staffing_gap == gaps[name].avg_staffing_gap
        assert row.total_staffing_deficit == gaps[name].total_staffing_deficit
        assert row.absenteeism_rate_pct == absence[name].absenteeism_rate_pct
        assert row.total_overtime_cost == cost[name].total_overtime_cost
        assert row.contract_pct == mix[name].contract_pct
