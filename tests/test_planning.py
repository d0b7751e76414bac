"""Cleaning, dashboard, redeployment and roster-safety reports against equivalent SQL, and the absence forecast's quality."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from roster_rows import assert_same_rows, data_dir, roster, sorted_rows, spark_rows

from rosterlens import jobs
from rosterlens.model import SCHEMAS, table_path
from rosterlens.operators import overtime_limits, rostering, workforce
from rosterlens.operators.forecast import CUTOFF, absence_forecast
from rosterlens.plans import dashboard, settlement
from rosterlens.sources import cleaning

CASES = [
    (jobs.roster_clean, cleaning.ROSTER_CLEAN_SQL),
    (jobs.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    (jobs.redeployment_plan, rostering.REDEPLOYMENT_PLAN_SQL),
    (jobs.back_to_back_shifts, rostering.BACK_TO_BACK_SHIFTS_SQL),
    (jobs.overtime_threshold_breaches, overtime_limits.OVERTIME_THRESHOLD_BREACHES_SQL),
    (jobs.absence_after_overtime, workforce.ABSENCE_AFTER_OVERTIME_SQL),
    (jobs.staff_productivity, workforce.STAFF_PRODUCTIVITY_SQL),
    (jobs.staffing_norms, workforce.STAFFING_NORMS_SQL),
    (jobs.pay_settlement, settlement.PAY_SETTLEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_cleaning_twice_changes_nothing(spark, odd):
    r = roster(spark, odd)
    once = r.with_shifts(cleaning.clean_shifts(r), shifts_distinct=True)
    assert sorted_rows(spark_rows(cleaning.clean_shifts(once))) == sorted_rows(spark_rows(once.shifts))
    staff = cleaning.clean_staff(r)
    again = cleaning.clean_staff(type(r)(r.shifts, staff, r.department, r.dates, r.role_benchmark))
    assert sorted_rows(spark_rows(again)) == sorted_rows(spark_rows(staff))


def test_cube_of_no_assignments_is_one_grand_total(spark, odd):
    r = roster(spark, odd)
    (total,) = dashboard.dashboard_cube(r.with_shifts(r.shifts.limit(0))).collect()
    assert (total.by_dept, total.by_month, total.assignments, total.staff_count, total.total_patients) == (False, False, 0, 0, None)


def test_settlement_reads_and_sorts_each_assignment_once_for_paid_and_due(spark, odd):
    plan = jobs.pay_settlement(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [shift_id") == 1
    assert plan.count("lead(recorded_at") == 1


def test_settlement_of_late_changes_missing_values_and_copies(spark, odd):
    """Rows made up for the test: two people, one raise recorded late, corrections before and after payday."""

    def table(name, rows):
        return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])

    def shift(shift_id, staff_id, day, hours):
        return {"shift_id": shift_id, "staff_id": staff_id, "shift_date": day, "hours_worked": hours and Decimal(hours)}

    def at(month, day):
        return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)

    jan, feb = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
    shifts = [shift("A", "P1", jan, 8), shift("A", "P1", jan, 8), shift("B", "P1", feb, 8), shift("C", "P2", jan, 8), shift("D", "P2", feb, 8)]
    shifts += [shift("E", None, jan, 8), shift("F", "P1", None, 8), shift("G", "P2", jan, None), shift("H", "unknown", jan, 8)]
    staff = [{"staff_id": "P1", "hourly_rate": Decimal(10)}, {"staff_id": "P2", "hourly_rate": Decimal(10)}, {"staff_id": "P3"}]
    late_raise = {"staff_id": "P1", "hourly_rate": Decimal(15), "effective_date": dt.date(2024, 1, 5), "updated_at": at(2, 3)}
    undated = {"staff_id": "P2", "hourly_rate": Decimal(20), "updated_at": at(2, 3)}
    corrections = [
        {"correction_id": 1, "op": "upsert", "recorded_at": at(1, 20), **shift("C", "P2", jan, 6)},
        {"correction_id": 2, "op": "upsert", "recorded_at": at(1, 21), **shift("C", "P2", jan, 5)},
        {"correction_id": 3, "op": "delete", "recorded_at": at(3, 1), **shift("D", None, None, None)},
        {"correction_id": 4, "op": "upsert", "recorded_at": at(3, 1), **shift("H", None, jan, 8)},
    ]
    r = roster(spark, odd).with_shifts(table("shifts", shifts))
    r = type(r)(r.shifts, table("staff", staff), r.department, r.dates, r.role_benchmark)
    found = settlement.pay_settlement(r, table("shift_corrections", corrections * 2), table("staff_updates", [late_raise, undated] * 2))
    assert sorted(map(tuple, found.collect())) == [
        ("P1", dt.date(2024, 1, 1), 80, 120, 40),
        ("P2", dt.date(2024, 1, 1), 50, 100, 50),
        ("P2", dt.date(2024, 2, 1), 160, 0, -160),
    ]


def test_cube_sorts_each_persons_rows_three_times(spark, odd):
    plan = dashboard.dashboard_cube(roster(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [staff_id") <= 4  # the fourth is of the staff records


def test_cube_counts_people_with_repeated_records_once(spark, odd, tmp_path):
    """Staff made up for the test: some people twice in one role, some in two roles, one without a role."""
    for name in SCHEMAS:
        if name != "staff":
            os.symlink(table_path(odd, name), table_path(str(tmp_path), name))
    staff = roster(spark, odd).staff
    some = staff.orderBy("staff_id").limit(30)
    repeated = staff.unionByName(some.limit(20)).unionByName(some.withColumn("role", F.lit("Porter"))).unionByName(some.limit(1).withColumn("role", F.lit(None).cast("string")))
    pq.write_table(repeated.toArrow(), table_path(str(tmp_path), "staff"))
    assert_same_rows(dashboard.dashboard_cube(roster(spark, str(tmp_path))), str(tmp_path), dashboard.DASHBOARD_CUBE_SQL)


def test_forecast_is_as_good_as_weekday_rates_and_ignores_outcomes(spark):
    r = roster(spark, data_dir("sf0.01"))
    forecast = {row.shift_id: row.absence_probability for row in absence_forecast(r).collect()}
    assert all(0 < p < 1 for p in forecast.values())

    rows = r.distinct_shifts("shift_date", "absent_flag", where="shift_date IS NOT NULL").toPandas()
    rows["day"] = [d.weekday() for d in rows.shift_date]
    upcoming = rows.shift_date >= CUTOFF
    assert set(rows.shift_id[upcoming]) == set(forecast)
    known = rows[rows.absent_flag.notna()]
    days = known[known.shift_date < CUTOFF].groupby("day").absent_flag.agg(["sum", "count"])
    weekday = ((days["sum"] + 1) / (days["count"] + 2)).to_dict()
    judged = known[known.shift_date >= CUTOFF]

    def loss(chances):
        return sum(-math.log(p if absent else 1 - p) for p, absent in zip(chances, judged.absent_flag)) / len(judged)

    assert loss(forecast[i] for i in judged.shift_id) <= 1.005 * loss(weekday[d] for d in judged.day)

    later = F.col("shift_date") >= F.lit(CUTOFF)
    flipped = r.shifts.withColumn("absent_flag", F.when(later, ~F.col("absent_flag")).otherwise(F.col("absent_flag")))
    assert {x.shift_id: x.absence_probability for x in absence_forecast(r.with_shifts(flipped)).collect()} == pytest.approx(forecast)
