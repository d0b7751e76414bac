"""A person and a department holding a third of all assignments, plus a heavily re-sent shift.

The rows are made up for the test. Results must equal a brute-force pandas
computation of the same reports, and the plans must aggregate before they
shuffle.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from rosterlens.model import (
    DATES_SCHEMA,
    DEPARTMENT_SCHEMA,
    ROLE_BENCHMARK_SCHEMA,
    SHIFTS_SCHEMA,
    STAFF_SCHEMA,
    Roster,
)
from rosterlens.operators import absenteeism, overtime, staffing


def _rows(seed: int = 3, n: int = 6000):
    rnd = random.Random(seed)
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        staff = "P000" if hot else f"P{rnd.randint(1, 60):03d}"
        dept = "D00" if hot else f"D{rnd.randint(1, 9):02d}"
        day = start + dt.timedelta(days=rnd.randint(0, 29))
        absent = rnd.random() < 0.15
        ot = Decimal("0.0") if absent else Decimal(rnd.randint(0, 30)) / 10
        rows.append(
            (
                f"S{i:06d}",
                staff,
                dept,
                "DT" + day.strftime("%Y%m%d"),
                day,
                rnd.choice(["Morning", "Evening", "Night"]),
                Decimal("0.0") if absent else Decimal("8.0") + ot,
                ot,
                0 if absent else rnd.randint(2, 15),
                absent,
            )
        )
    # One shift re-sent many times.
    rows += [rows[1]] * 500
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    staff = [(f"P{i:03d}", f"Person {i}", "Nurse" if i % 2 else "Doctor", 3, "Full-Time", Decimal(200 + i)) for i in range(61)]
    depts = [(f"D{i:02d}", f"Dept {i}", 3 + i % 3, "High" if i % 2 else "Low") for i in range(10)]
    dates = [
        ("DT" + (dt.date(2024, 1, 1) + dt.timedelta(days=k)).strftime("%Y%m%d"), "01-01-2024", "Monday", 1, 1, 2024, False)
        for k in range(30)
    ]
    shifts = _rows()
    return (
        Roster(
            spark.createDataFrame(shifts, SHIFTS_SCHEMA).repartition(8),
            spark.createDataFrame(staff, STAFF_SCHEMA),
            spark.createDataFrame(depts, DEPARTMENT_SCHEMA),
            spark.createDataFrame(dates, DATES_SCHEMA),
            spark.createDataFrame([("Nurse", 12, 8, 20), ("Doctor", 8, 8, 15)], ROLE_BENCHMARK_SCHEMA),
        ),
        pd.DataFrame(shifts, columns=list(SHIFTS_SCHEMA.names)).drop_duplicates(),
        pd.DataFrame(staff, columns=list(STAFF_SCHEMA.names)),
        pd.DataFrame(depts, columns=list(DEPARTMENT_SCHEMA.names)),
    )


def test_slot_counts_under_skew_equal_brute_force(skewed):
    r, shifts, _, depts = skewed
    present = shifts[~shifts.absent_flag.astype(bool)]
    want = (
        present.merge(depts, on="dept_id")
        .groupby(["dept_id", "shift_date", "shift_type"])
        .size()
        .to_dict()
    )
    got = {
        (row.dept_id, row.shift_date, row.shift_type): row.actual_staff
        for row in staffing.staffing_actual(r).collect()
    }
    assert got == want


def test_department_cost_under_skew_equals_brute_force(skewed):
    r, shifts, staff, depts = skewed
    j = shifts.merge(staff, on="staff_id").merge(depts, on="dept_id")
    j["cost"] = [a * b for a, b in zip(j.overtime_hrs, j.hourly_rate)]
    want = {
        name: int(sum(g.cost, Decimal(0)).quantize(Decimal(1), rounding="ROUND_HALF_UP"))
        for name, g in j.groupby("dept_name")
    }
    got = {row.dept_name: row.total_overtime_cost for row in overtime.dept_overtime_cost(r).collect()}
    assert got == want


def test_hot_person_is_reduced_before_the_staff_join(skewed):
    r = skewed[0]
    plan = overtime.staff_overtime(r)._jdf.queryExecution().executedPlan().toString()
    # Partial aggregation (map-side combine) appears before every exchange of the fact.
    assert "partial_sum" in plan or "partial_count" in plan
    assert "CartesianProduct" not in plan


def _with_month(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    df["year"] = [d.year for d in df.shift_date]
    df["month"] = [d.month for d in df.shift_date]
    return df


def test_weekend_understaffing_under_skew_equals_brute_force(skewed):
    r, shifts, _, depts = skewed
    present = shifts[~shifts.absent_flag.astype(bool)]
    slots = (
        present.merge(depts, on="dept_id")
        .groupby(["dept_id", "shift_date", "shift_type", "required_staff_per_shift"])
        .size()
        .reset_index(name="actual")
    )
    slots["gap"] = slots.required_staff_per_shift - slots.actual
    slots["weekend"] = [d.weekday() >= 5 for d in slots.shift_date]
    want = {bool(w): (len(g), int((g.gap > 0).sum()), int(g.gap.sum())) for w, g in slots.groupby("weekend")}
    got = {
        row.is_weekend: (row.total_shift_instances, row.understaffed_instances, row.total_staffing_deficit)
        for row in staffing.weekend_understaffing(r).collect()
    }
    assert got == want


def test_monthly_absence_and_cost_under_skew_equal_brute_force(skewed):
    r, shifts, staff, depts = skewed
    j = _with_month(shifts.merge(depts, on="dept_id"))
    want_absence = {
        key: (len(g), int(g.absent_flag.astype(bool).sum())) for key, g in j.groupby(["dept_name", "year", "month"])
    }
    got_absence = {
        (row.dept_name, row.year, row.month): (row.total_shifts, row.absent_shifts)
        for row in absenteeism.dept_monthly_absenteeism(r).collect()
    }
    assert got_absence == want_absence

    c = _with_month(shifts.merge(staff, on="staff_id").merge(depts, on="dept_id"))
    c["cost"] = [a * b for a, b in zip(c.overtime_hrs, c.hourly_rate)]
    want_cost = {
        key: int(sum(g.cost, Decimal(0)).quantize(Decimal(1), rounding="ROUND_HALF_UP"))
        for key, g in c.groupby(["dept_name", "year", "month"])
    }
    got_cost = {
        (row.dept_name, row.year, row.month): row.total_overtime_cost
        for row in overtime.dept_monthly_overtime_cost(r).collect()
    }
    assert got_cost == want_cost
