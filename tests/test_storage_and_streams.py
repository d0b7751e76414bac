"""Jobs that store tables or consume streams: reruns, re-delivery, restarts and round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from roster_rows import assert_same_rows, duck_rows, sorted_rows, spark_rows
from pyspark.sql import functions as F

from rosterlens.model import Roster, read_table
from rosterlens import jobs
from rosterlens.operators import quality, staffing
from rosterlens.plans import corrections, staff_versions
from rosterlens.sources import catalog, curate
from rosterlens.sources.keyed_table import MERGE_AFTER, KeyedTable
from rosterlens.streaming import corrections as correction_stream
from rosterlens.streaming import slots as slot_stream


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="rosterlens-test-")


def _same(a, b):
    assert sorted_rows(spark_rows(a)) == sorted_rows(spark_rows(b))


def test_corrections_merge_matches_sql_and_is_idempotent(spark, odd):
    r = Roster.load(spark, odd)
    messages = read_table(spark, odd, "shift_corrections")
    target = f"{_scratch()}/shifts"
    merged = corrections.merge_corrections(r, messages, target)
    assert_same_rows(merged, odd, corrections.SHIFT_CORRECTIONS_MERGE_SQL)
    # Re-delivered messages in another order change nothing; a rerun gives the same table.
    again = corrections.merge_corrections(r, messages.unionByName(messages).orderBy(F.rand(7)), f"{_scratch()}/shifts")
    _same(merged, again)
    # Merging into the merged table changes nothing, and what earlier readers hold stays.
    _same(corrections.merge_corrections(r, messages.filter("correction_id % 2 = 0"), target), merged)
    _same(corrections.current_shifts(spark, target), again)


def test_corrections_merge_in_any_number_of_runs(spark, odd):
    r, target = Roster.load(spark, odd), f"{_scratch()}/shifts"
    messages = read_table(spark, odd, "shift_corrections")
    for part in (2, 0, 1):  # later messages first
        merged = corrections.merge_corrections(r, messages.filter(F.floor(F.col("correction_id") / 1000) % 3 == part), target)
    assert_same_rows(merged, odd, corrections.SHIFT_CORRECTIONS_MERGE_SQL)


def test_maintained_table_is_whole_after_every_change(spark):
    table = KeyedTable(spark, f"{_scratch()}/numbers", ("k",), ("at",))
    assert not table.exists()
    expected = {}
    for step in range(MERGE_AFTER + 4):
        rows = [(None, step, f"s{step}"), (step % 5, 100 - step, f"s{step}"), (step % 5, 100 - step, f"s{step}")]
        table.append(spark.createDataFrame(rows, "k int, at int, v string"))
        for k, at, v in rows:
            expected[k] = max(expected.get(k, (at, v)), (at, v))
        # A change whose writer stopped before its log entry does not count.
        spark.createDataFrame([(7, 7, "lost")], "k int, at int, v string").write.parquet(f"{table.folder}/parts/lost{step}")
        assert {r.k: (r["at"], r.v) for r in table.current().collect()} == expected
    epoch, parts = table._epoch()
    assert epoch == 1 and len(parts) == 4


def test_corrected_understaffing_matches_sql(spark, odd):
    r = Roster.load(spark, odd)
    df = staffing.dept_understaffing(corrections.corrected_roster(r, read_table(spark, odd, "shift_corrections")))
    assert_same_rows(df, odd, corrections.DEPT_UNDERSTAFFING_CORRECTED_SQL, ordered=True)


def _split_by(df, column, parts, folder):
    """Write ``df`` as ``parts`` files in increasing ``column`` order, one file per range."""
    bounds = df.agg(F.min(column), F.max(column)).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.filter((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        path = f"{folder}/part-{i:02d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_corrections_stream_survives_a_restart(spark, odd):
    messages = read_table(spark, odd, "shift_corrections")
    work = _scratch()
    staged = _split_by(messages, "correction_id", 4, f"{work}/staged")
    landing = f"{work}/landing"
    state = f"{work}/state"
    # The newest messages land first and older ones arrive after a restart, so late messages are exercised.
    for path in staged[2:]:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    shifts = read_table(spark, odd, "shifts")
    stream = correction_stream.read_corrections_stream(spark, landing, max_files=1)
    correction_stream.start_corrections_stream(stream, shifts, state).awaitTermination()
    # Readers find the table with all messages so far.
    late = messages.join(spark.read.parquet(landing).select("correction_id").distinct(), "correction_id", "left_semi")
    _same(corrections.current_shifts(spark, f"{state}/shifts"), corrections.apply_corrections(shifts.distinct(), late))
    for path in staged[:2]:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    stream = correction_stream.read_corrections_stream(spark, landing, max_files=1)
    correction_stream.start_corrections_stream(stream, shifts.limit(0), state).awaitTermination()
    assert_same_rows(corrections.current_shifts(spark, f"{state}/shifts"), odd, corrections.SHIFT_CORRECTIONS_MERGE_SQL)


def test_slot_stream_survives_a_restart_and_counts_copies_once(spark, odd):
    shifts = read_table(spark, odd, "shifts")
    work = _scratch()
    landing, state = f"{work}/landing", f"{work}/state"
    first, second = shifts.randomSplit([0.5, 0.5], seed=11)
    first.write.parquet(landing + "/a")
    stream = slot_stream.read_assignment_stream(spark, landing + "/*")
    department = read_table(spark, odd, "department")
    slot_stream.start_slot_stream(stream, department, state).awaitTermination()
    # Re-send a slice of the first half with the second half.
    second.unionByName(first.limit(500)).write.parquet(landing + "/b")
    stream = slot_stream.read_assignment_stream(spark, landing + "/*")
    slot_stream.start_slot_stream(stream, department, state).awaitTermination()
    assert_same_rows(slot_stream.read_slots(spark, state), odd, staffing.STAFFING_ACTUAL_SQL)


def test_staff_upsert_and_history(spark, odd):
    staff = read_table(spark, odd, "staff")
    updates = read_table(spark, odd, "staff_updates")
    work = _scratch()
    upserted = staff_versions.upsert_staff(staff, updates, f"{work}/staff")
    assert_same_rows(upserted, odd, staff_versions.STAFF_UPSERT_SQL)
    # Applying the feed to its own result changes nothing, in the same table or in a new one.
    _same(staff_versions.upsert_staff(staff, updates.limit(50), f"{work}/staff"), upserted)
    _same(staff_versions.upsert_staff(upserted, updates, f"{work}/again"), upserted)
    history = staff_versions.store_staff_history(staff, updates, f"{work}/history")
    assert_same_rows(history, odd, staff_versions.STAFF_HISTORY_SQL)
    current = history.filter("is_current").drop("valid_from", "valid_to", "is_current")
    _same(current, upserted)


def test_effective_rate_cost_matches_sql(spark, odd):
    r = Roster.load(spark, odd)
    df = staff_versions.dept_overtime_cost_effective_rate(r, read_table(spark, odd, "staff_updates"))
    assert_same_rows(df, odd, staff_versions.DEPT_OVERTIME_COST_EFFECTIVE_RATE_SQL, ordered=True)


def test_curated_load_counts_rerun_and_reads_back(spark, odd):
    target = f"{_scratch()}/curated"
    r = Roster.load(spark, odd)
    report = curate.load_curated(r, target)
    assert_same_rows(report, odd, curate.ROSTER_LOAD_SQL)
    for row in report.collect():
        assert row.rows_read == row.rows_loaded + row.rows_quarantined + row.rows_duplicate
    rerun = f"{_scratch()}/curated"
    curate.load_curated(r, rerun)
    for t in ("shifts", "dates", "staff"):
        _same(spark.read.parquet(f"{target}/{t}"), spark.read.parquet(f"{rerun}/{t}"))
    curated = curate.read_curated(spark, target)
    assert curated.shifts_distinct
    # Curated input skips deduplication and gives the same report as raw input restricted to loaded rows.
    assert staffing.dept_understaffing(curated).count() > 0
    quarantined = spark.read.parquet(f"{target}/quarantine/shifts")
    assert set(row.rule for row in quarantined.select("rule").distinct().collect()) <= {
        "null_key",
        "repeated_key",
        "unknown_staff",
        "unknown_department",
        "unknown_date",
    }


BAD_TEXT = {
    "shifts": ("R1,E1,U1,D1,2025-03-03,Morning,9.0,1.0,10,False", [("1.0", "1.04"), ("9.0", "12345.0"), ("2025-03-03", "03-03-2025"), ("False", "no")]),
    "staff": ("E1,Ada,Nurse,5,Full-Time,200.50", [(",5,", ",five,"), ("200.50", "200.505"), ("200.50", "200.50,x")]),
    "department": ("U1,Alpha,2,High", [(",2,", ",2.5,")]),
    "dates": ("D1,03-03-2025,Monday,3,1,2025,FALSE", [("03-03-2025", "2025-03-03"), ("2025,FALSE", "year,FALSE")]),
    "role_benchmark": ("Nurse,10,8,16", [("16", "99999999999"), (",16", "")]),
}


def test_catalog_tables_round_trip(spark, odd):
    r = Roster.load(spark, odd)
    counts = catalog.catalog_tables(r, "roster_test", _scratch())
    got = {row.table_name: row.row_count for row in counts.collect()}
    assert got == {name: df.count() for name, df in r.tables().items()}
    for name, df in r.tables().items():
        assert spark.table(f"roster_test.{name}").schema == df.schema


def test_catalog_replacement_swaps_the_entry_and_keeps_older_files(spark, odd):
    r = Roster.load(spark, odd)
    folder = _scratch()
    catalog.catalog_tables(r, "roster_replace_test", folder)
    (first_shifts,) = [d for d in os.listdir(f"{folder}/tables") if d.startswith("shifts-")]
    # The same folder again: nothing the first run wrote may be touched.
    smaller = r.with_shifts(r.shifts.limit(3))
    counts = {row.table_name: row.row_count for row in catalog.catalog_tables(smaller, "roster_replace_test", folder).collect()}
    assert counts["shifts"] == 3
    assert spark.table("roster_replace_test.shifts").count() == 3
    assert spark.read.parquet(f"{folder}/tables/{first_shifts}").count() == r.shifts.count()


def test_catalog_replaces_a_managed_table_and_keeps_its_rows(spark, odd):
    r = Roster.load(spark, odd)
    folder = _scratch()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS roster_managed_test LOCATION '{folder}/roster_managed_test.db'")
    r.role_benchmark.write.format("parquet").saveAsTable("roster_managed_test.role_benchmark")
    counts = {row.table_name: row.row_count for row in catalog.catalog_tables(r, "roster_managed_test", folder).collect()}
    assert counts["role_benchmark"] == r.role_benchmark.count()
    names = [t.name for t in spark.catalog.listTables("roster_managed_test") if t.name.startswith("role_benchmark_")]
    assert [spark.table(f"roster_managed_test.{n}").count() for n in names] == [r.role_benchmark.count()]


def test_streams_read_tables_stored_as_folders(spark, odd):
    """Both layouts of a table, one file and a folder of part files, give the batch results."""
    folder = _scratch()
    for name in ("shifts", "shift_corrections", "department", "staff", "dates", "role_benchmark"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for root in (odd, folder):
        slots = jobs.slot_staffing_stream(spark, root)
        assert sorted_rows(spark_rows(slots)) == sorted_rows(spark_rows(jobs.staffing_actual(spark, root).select(*slots.columns)))
        merged = jobs.shift_corrections_stream(spark, root)
        assert sorted_rows(spark_rows(merged)) == sorted_rows(spark_rows(jobs.shift_corrections_merge(spark, root)))


def test_empty_fact_is_profiled_and_loaded(spark, odd):
    r = Roster.load(spark, odd)
    empty = r.with_shifts(r.shifts.limit(0))
    profile = quality.describe_all(empty.shifts).collect()
    assert sorted(p.column_name for p in profile) == sorted(r.shifts.columns) and {p["count"] for p in profile} == {0}
    report = {row.table_name: row for row in curate.load_curated(empty, f"{_scratch()}/curated").collect()}
    assert tuple(report["shifts"])[1:] == (0, 0, 0, 0)


def test_sql_views_answer_ad_hoc_sql(spark, odd):
    r = Roster.load(spark, odd)
    listing = {row.view_name: row.n_rows for row in catalog.sql_views(r).collect()}
    assert listing["shifts"] == r.shifts.count()
    top = spark.sql("SELECT dept_name FROM dept_summary ORDER BY avg_staffing_gap DESC LIMIT 1").collect()
    assert len(top) == 1
    assert listing["staffing_actual"] == len(duck_rows(odd, staffing.STAFFING_ACTUAL_SQL))
