"""Runnable jobs: each reads the roster stored under ``roster_dir`` and returns one report.

Every function takes ``(spark, roster_dir)``, so a scheduler or notebook can
run any report by name against a folder of stored tables
(``<roster_dir>/<table>.parquet``). Jobs that store tables write under a new
run folder inside the cluster's shared work folder (``spark.checkpoint.dir``)
and return what they read back. Jobs that maintain a table take its folder as
``table_dir``: the first run starts the table there, later runs go on with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.model import Roster, read_table, table_path
from rosterlens.operators import (
    absenteeism,
    contracts,
    enrich,
    forecast,
    overtime,
    overtime_limits,
    quality,
    ranking,
    rostering,
    staffing,
    workforce,
    workload,
)
from rosterlens.plans import corrections, dashboard, settlement, staff_versions, summary
from rosterlens.sources import catalog, cleaning, curate, text
from rosterlens.sources.storage import run_dir, stream_path
from rosterlens.streaming import corrections as correction_stream
from rosterlens.streaming import slots as slot_stream


def _roster(spark: SparkSession, roster_dir: str) -> Roster:
    return Roster.load(spark, roster_dir)


# Staffing against requirement


def dept_understaffing(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.dept_understaffing(_roster(spark, roster_dir))


def present_shifts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.present_shifts(_roster(spark, roster_dir))


def staffing_actual(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.staffing_actual(_roster(spark, roster_dir))


def staffing_gap(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.staffing_gap(_roster(spark, roster_dir))


def shift_understaffing(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.shift_understaffing(_roster(spark, roster_dir))


def dept_monthly_understaffing(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.dept_monthly_understaffing(_roster(spark, roster_dir))


def weekend_understaffing(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.weekend_understaffing(_roster(spark, roster_dir))


def slot_coverage(spark: SparkSession, roster_dir: str) -> DataFrame:
    return staffing.slot_coverage(_roster(spark, roster_dir))


def back_to_back_shifts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return rostering.back_to_back_shifts(_roster(spark, roster_dir))


def redeployment_plan(spark: SparkSession, roster_dir: str) -> DataFrame:
    return rostering.redeployment_plan(_roster(spark, roster_dir))


# Absence


def absence_forecast(spark: SparkSession, roster_dir: str) -> DataFrame:
    return forecast.absence_forecast(_roster(spark, roster_dir))


def dept_absenteeism(spark: SparkSession, roster_dir: str) -> DataFrame:
    return absenteeism.dept_absenteeism(_roster(spark, roster_dir))


def dept_monthly_absenteeism(spark: SparkSession, roster_dir: str) -> DataFrame:
    return absenteeism.dept_monthly_absenteeism(_roster(spark, roster_dir))


def weekday_absenteeism(spark: SparkSession, roster_dir: str) -> DataFrame:
    return absenteeism.weekday_absenteeism(_roster(spark, roster_dir))


def role_absenteeism(spark: SparkSession, roster_dir: str) -> DataFrame:
    return absenteeism.role_absenteeism(_roster(spark, roster_dir))


def absent_flag_counts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return absenteeism.absent_flag_counts(_roster(spark, roster_dir))


def highest_absence_staff(spark: SparkSession, roster_dir: str) -> DataFrame:
    return absenteeism.highest_absence_staff(_roster(spark, roster_dir))


# Overtime


def overtime_threshold_breaches(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime_limits.overtime_threshold_breaches(_roster(spark, roster_dir))


def staff_overtime(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.staff_overtime(_roster(spark, roster_dir))


def top_staff_by_overtime(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.top_staff_by_overtime(_roster(spark, roster_dir))


def top_staff_by_overtime_intensity(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.top_staff_by_overtime_intensity(_roster(spark, roster_dir))


def highest_overtime_staff(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.highest_overtime_staff(_roster(spark, roster_dir))


def role_overtime(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.role_overtime(_roster(spark, roster_dir))


def role_overtime_staff_weighted(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.role_overtime_staff_weighted(_roster(spark, roster_dir))


def shift_overtime(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.shift_overtime(_roster(spark, roster_dir))


def dept_overtime_cost(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.dept_overtime_cost(_roster(spark, roster_dir))


def dept_monthly_overtime_cost(spark: SparkSession, roster_dir: str) -> DataFrame:
    return overtime.dept_monthly_overtime_cost(_roster(spark, roster_dir))


# Workload


def staff_workload(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.staff_workload(_roster(spark, roster_dir))


def top_staff_by_workload(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.top_staff_by_workload(_roster(spark, roster_dir))


def highest_workload_staff(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.highest_workload_staff(_roster(spark, roster_dir))


def role_workload_spread(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.role_workload_spread(_roster(spark, roster_dir))


def role_workload_vs_benchmark(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.role_workload_vs_benchmark(_roster(spark, roster_dir))


def role_patient_share(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.role_patient_share(_roster(spark, roster_dir))


def shift_workload(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.shift_workload(_roster(spark, roster_dir))


def benchmark_violations(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.benchmark_violations(_roster(spark, roster_dir))


def benchmark_violation_count(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workload.benchmark_violation_count(_roster(spark, roster_dir))


# Contract mix and pivots


def dept_contract_reliance(spark: SparkSession, roster_dir: str) -> DataFrame:
    return contracts.dept_contract_reliance(_roster(spark, roster_dir))


def shift_contract_mix(spark: SparkSession, roster_dir: str) -> DataFrame:
    return contracts.shift_contract_mix(_roster(spark, roster_dir))


def shift_contract_pivot(spark: SparkSession, roster_dir: str) -> DataFrame:
    return contracts.shift_contract_pivot(_roster(spark, roster_dir))


def dept_role_pivot(spark: SparkSession, roster_dir: str) -> DataFrame:
    return contracts.dept_role_pivot(_roster(spark, roster_dir))


# Profiling and audits


def table_row_counts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.table_row_counts(_roster(spark, roster_dir))


def table_shapes(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.table_shapes(_roster(spark, roster_dir))


def describe_all(spark: SparkSession, roster_dir: str) -> DataFrame:
    """Profile of the assignment table, one row per column."""
    return quality.describe_all(_roster(spark, roster_dir).shifts)


def null_counts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.null_counts(_roster(spark, roster_dir))


def duplicate_row_count(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.duplicate_row_count(_roster(spark, roster_dir))


def join_key_audit(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.join_key_audit(_roster(spark, roster_dir))


def role_domains(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.role_domains(_roster(spark, roster_dir))


def constraint_violations(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.constraint_violations(_roster(spark, roster_dir))


def orphan_shifts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.orphan_shifts(_roster(spark, roster_dir))


def dept_shift_counts(spark: SparkSession, roster_dir: str) -> DataFrame:
    return quality.dept_shift_counts(_roster(spark, roster_dir))


def master(spark: SparkSession, roster_dir: str) -> DataFrame:
    return enrich.master(_roster(spark, roster_dir))


# Ranked and previewed reports


def dept_ranking(spark: SparkSession, roster_dir: str) -> DataFrame:
    """Department understaffing ranked by mean gap, highlighting High-criticality departments."""
    r = _roster(spark, roster_dir)
    report = staffing.dept_understaffing(r).select("dept_name", "avg_staffing_gap")
    high = r.department.filter(F.col("criticality") == "High").select("dept_name")
    return ranking.dept_ranking(report, "avg_staffing_gap", highlight=high)


def preview_rows(spark: SparkSession, roster_dir: str) -> DataFrame:
    return ranking.preview_rows(_roster(spark, roster_dir).shifts, ["shift_id"], 5)


# Department summary and comparisons


def dept_summary(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.dept_summary(_roster(spark, roster_dir))


def criticality_summary(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.criticality_summary(summary.dept_summary(_roster(spark, roster_dir)))


def criticality_comparison(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.criticality_comparison(summary.dept_summary(_roster(spark, roster_dir), round_gap=False))


def gap_correlations(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.gap_correlations(summary.dept_summary(_roster(spark, roster_dir)))


def correlation_matrix(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.correlation_matrix(summary.dept_summary(_roster(spark, roster_dir), round_gap=False))


def focus_dept_impact(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.focus_dept_impact(_roster(spark, roster_dir))


def shift_gap_vs_overtime(spark: SparkSession, roster_dir: str) -> DataFrame:
    return summary.shift_gap_vs_overtime(_roster(spark, roster_dir))


def dashboard_cube(spark: SparkSession, roster_dir: str) -> DataFrame:
    return dashboard.store_dashboard_cube(_roster(spark, roster_dir), f"{run_dir(spark, 'dashboard_cube')}/cube")


# Norms, comparisons and pay


def absence_after_overtime(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workforce.absence_after_overtime(_roster(spark, roster_dir))


def staff_productivity(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workforce.staff_productivity(_roster(spark, roster_dir))


def staffing_norms(spark: SparkSession, roster_dir: str) -> DataFrame:
    return workforce.staffing_norms(_roster(spark, roster_dir))


def pay_settlement(spark: SparkSession, roster_dir: str) -> DataFrame:
    messages, updates = (read_table(spark, roster_dir, name) for name in ("shift_corrections", "staff_updates"))
    return settlement.pay_settlement(_roster(spark, roster_dir), messages, updates)


# Corrections and record history


def shift_corrections_merge(spark: SparkSession, roster_dir: str, table_dir: str | None = None) -> DataFrame:
    r = _roster(spark, roster_dir)
    messages = read_table(spark, roster_dir, "shift_corrections")
    return corrections.merge_corrections(r, messages, table_dir or run_dir(spark, "shift_corrections_merge"))


def dept_understaffing_corrected(spark: SparkSession, roster_dir: str) -> DataFrame:
    r = _roster(spark, roster_dir)
    messages = read_table(spark, roster_dir, "shift_corrections")
    return staffing.dept_understaffing(corrections.corrected_roster(r, messages, (*staffing.SLOT_KEYS, "absent_flag")))


def staff_upsert(spark: SparkSession, roster_dir: str, table_dir: str | None = None) -> DataFrame:
    staff = read_table(spark, roster_dir, "staff")
    updates = read_table(spark, roster_dir, "staff_updates")
    return staff_versions.upsert_staff(staff, updates, table_dir or run_dir(spark, "staff_upsert"))


def staff_history(spark: SparkSession, roster_dir: str) -> DataFrame:
    staff = read_table(spark, roster_dir, "staff")
    updates = read_table(spark, roster_dir, "staff_updates")
    return staff_versions.store_staff_history(staff, updates, f"{run_dir(spark, 'staff_history')}/staff_history")


def dept_overtime_cost_effective_rate(spark: SparkSession, roster_dir: str) -> DataFrame:
    updates = read_table(spark, roster_dir, "staff_updates")
    return staff_versions.dept_overtime_cost_effective_rate(_roster(spark, roster_dir), updates)


# Loading, storing and exporting


def roster_load(spark: SparkSession, roster_dir: str) -> DataFrame:
    return curate.load_curated(_roster(spark, roster_dir), run_dir(spark, "roster_load"))


def roster_clean(spark: SparkSession, roster_dir: str) -> DataFrame:
    return cleaning.store_clean_roster(_roster(spark, roster_dir), run_dir(spark, "roster_clean"))


def master_export(spark: SparkSession, roster_dir: str) -> DataFrame:
    return text.export_master_csv(_roster(spark, roster_dir), f"{run_dir(spark, 'master_export')}/master_csv")


def catalog_tables(spark: SparkSession, roster_dir: str) -> DataFrame:
    folder = run_dir(spark, "catalog_tables")
    return catalog.catalog_tables(_roster(spark, roster_dir), "roster", folder)


def sql_views(spark: SparkSession, roster_dir: str) -> DataFrame:
    return catalog.sql_views(_roster(spark, roster_dir))


# Streams


def shift_corrections_stream(spark: SparkSession, roster_dir: str, table_dir: str | None = None) -> DataFrame:
    """Consume the correction messages stored under ``roster_dir`` as a stream that keeps the assignment table current."""
    folder = table_dir or run_dir(spark, "shift_corrections_stream")
    messages = correction_stream.read_corrections_stream(spark, stream_path(table_path(roster_dir, "shift_corrections")))
    correction_stream.start_corrections_stream(messages, _roster(spark, roster_dir).shifts, folder).awaitTermination()
    return corrections.current_shifts(spark, f"{folder}/shifts")


def slot_staffing_stream(spark: SparkSession, roster_dir: str, table_dir: str | None = None) -> DataFrame:
    """Consume the assignments stored under ``roster_dir`` as a stream that keeps the slot headcounts current."""
    folder = table_dir or run_dir(spark, "slot_staffing_stream")
    assignments = slot_stream.read_assignment_stream(spark, stream_path(table_path(roster_dir, "shifts")))
    department = read_table(spark, roster_dir, "department")
    slot_stream.start_slot_stream(assignments, department, folder).awaitTermination()
    return slot_stream.read_slots(spark, folder)
