"""Large tables are dealt to more tasks than the session's shuffle partitions, with the same results.

A low number of rows for one task makes a small roster count as large.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from roster_rows import assert_same_rows

from rosterlens import jobs
from rosterlens.functions import spread
from rosterlens.model import SCHEMAS, table_path
from rosterlens.operators import quality, staffing
from rosterlens.plans import corrections, dashboard, settlement
from rosterlens.sources import cleaning, curate


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder with a roster that is made up for the test: copies, unknown and missing references, late corrections."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]

    def values(i: int) -> tuple:
        day, overtime = days[i * 7 % 60], Decimal(i % 30) / 10
        staff = None if i % 41 == 0 else f"P{i * i % 23:02d}"
        return staff, f"D{i % 7}", f"DT{day:%Y%m%d}", day, ("Morning", "evening", " Night")[i % 3], 8 + overtime, overtime, i % 13, (False, False, True, None)[i % 4]

    shifts = [(f"S{i:04d}", *values(i)) for i in range(500)]
    sent = [dt.datetime(2024, 3, 1 + i * 11 % 28, tzinfo=dt.timezone.utc) for i in range(60)]
    rows = {
        "shifts": shifts + shifts[:40],
        "staff": [(f"P{i:02d}", f"Person {i}", ("Nurse", "Doctor")[i % 2], i, ("Full-Time", "Contract")[i % 2], Decimal(200 + i)) for i in range(20)],
        "department": [(f"D{i}", f"Ward {i // 2}", 3, "High") for i in range(6)],
        "dates": [(f"DT{d:%Y%m%d}", f"{d:%d-%m-%Y}", f"{d:%A}", d.month, 1, d.year, d.weekday() > 4) for d in days],
        "role_benchmark": [("Nurse", 8, 8, 20), ("Doctor", 6, 8, 15)],
        "staff_updates": [],
        "shift_corrections": [(i, f"S{i * 9 % 520:04d}", "delete" if i % 5 == 0 else "upsert", *values(i + 3), sent[i]) for i in range(60)],
    }
    folder = str(tmp_path_factory.mktemp("roster"))
    for name, schema in SCHEMAS.items():
        pq.write_table(spark.createDataFrame(rows[name], schema).toArrow(), table_path(folder, name))
    return folder


CASES = [
    (jobs.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    (jobs.dept_understaffing_corrected, corrections.DEPT_UNDERSTAFFING_CORRECTED_SQL),
    (jobs.describe_all, quality.DESCRIBE_SHIFTS_SQL),
    (jobs.duplicate_row_count, quality.DUPLICATE_ROW_COUNT_SQL),
    (jobs.shift_corrections_stream, corrections.SHIFT_CORRECTIONS_MERGE_SQL),
    (jobs.present_shifts, staffing.PRESENT_SHIFTS_SQL),
    (jobs.roster_clean, cleaning.ROSTER_CLEAN_SQL),
    (jobs.roster_load, curate.ROSTER_LOAD_SQL),
    (jobs.shift_corrections_merge, corrections.SHIFT_CORRECTIONS_MERGE_SQL),
    (jobs.pay_settlement, settlement.PAY_SETTLEMENT_SQL),
    (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_large_table_is_dealt_to_more_tasks(spark, small, monkeypatch, job, sql):
    rows = jobs.read_table(spark, small, "shifts").count()
    monkeypatch.setattr(spread, "TASK_ROWS", rows // 11)
    monkeypatch.setattr(quality, "TASK_ROWS", rows // 11)
    dealt, frame = [], type(spark.range(0))
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys: dealt.append(n) or repartition(df, n, *keys))
    assert_same_rows(job(spark, small), small, sql)
    assert max(dealt) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("rows,direct,tasks", [(75_000_000, True, 150), (450_000_000, True, 200), (450_000_000, False, 900), (600_000_000, True, 1200)])
def test_reading_tasks_pass_rows_on_while_partitions_stay_small_enough(spark, rows, direct, tasks):
    assert spread.spread(spark.range(10), rows, "id", direct=direct).rdd.getNumPartitions() == tasks


DIRECT = [
    (jobs.dept_understaffing_corrected, corrections.DEPT_UNDERSTAFFING_CORRECTED_SQL),
    (jobs.present_shifts, staffing.PRESENT_SHIFTS_SQL),
    (jobs.roster_clean, cleaning.ROSTER_CLEAN_SQL),
    (jobs.shift_corrections_merge, corrections.SHIFT_CORRECTIONS_MERGE_SQL),
    (jobs.pay_settlement, settlement.PAY_SETTLEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", DIRECT, ids=[c[0].__name__ for c in DIRECT])
def test_assignments_are_passed_on_without_being_collected(spark, small, monkeypatch, job, sql):
    monkeypatch.setattr(spread, "TASK_ROWS", 2)
    dealt, frame = [], type(spark.range(0))
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys: dealt.append(n) or repartition(df, n, *keys))
    assert_same_rows(job(spark, small), small, sql)
    assert max(dealt) == 200
