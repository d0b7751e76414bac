"""Every report with equivalent SQL, compared with DuckDB over the tables with NULLs, copies and odd keys."""

from __future__ import annotations

import pytest
from roster_rows import assert_same_rows

from rosterlens import jobs
from rosterlens.operators import absenteeism, contracts, overtime, quality, ranking, staffing, workload
from rosterlens.plans import summary

CASES = [
    # (job, equivalent SQL, compare in order)
    (jobs.dept_absenteeism, absenteeism.DEPT_ABSENTEEISM_SQL, True),
    (jobs.dept_monthly_absenteeism, absenteeism.DEPT_MONTHLY_ABSENTEEISM_SQL, True),
    (jobs.weekday_absenteeism, absenteeism.WEEKDAY_ABSENTEEISM_SQL, True),
    (jobs.role_absenteeism, absenteeism.ROLE_ABSENTEEISM_SQL, True),
    (jobs.absent_flag_counts, absenteeism.ABSENT_FLAG_COUNTS_SQL, False),
    (jobs.highest_absence_staff, absenteeism.HIGHEST_ABSENCE_STAFF_SQL, True),
    (jobs.staff_overtime, overtime.STAFF_OVERTIME_SQL, False),
    (jobs.top_staff_by_overtime, overtime.TOP_STAFF_BY_OVERTIME_SQL, True),
    (jobs.top_staff_by_overtime_intensity, overtime.TOP_STAFF_BY_OVERTIME_INTENSITY_SQL, True),
    (jobs.highest_overtime_staff, overtime.HIGHEST_OVERTIME_STAFF_SQL, True),
    (jobs.role_overtime, overtime.ROLE_OVERTIME_SQL, True),
    (jobs.role_overtime_staff_weighted, overtime.ROLE_OVERTIME_STAFF_WEIGHTED_SQL, False),
    (jobs.shift_overtime, overtime.SHIFT_OVERTIME_SQL, True),
    (jobs.dept_overtime_cost, overtime.DEPT_OVERTIME_COST_SQL, True),
    (jobs.dept_monthly_overtime_cost, overtime.DEPT_MONTHLY_OVERTIME_COST_SQL, True),
    (jobs.staff_workload, workload.STAFF_WORKLOAD_SQL, False),
    (jobs.top_staff_by_workload, workload.TOP_STAFF_BY_WORKLOAD_SQL, True),
    (jobs.highest_workload_staff, workload.HIGHEST_WORKLOAD_STAFF_SQL, True),
    (jobs.role_workload_spread, workload.ROLE_WORKLOAD_SPREAD_SQL, False),
    (jobs.role_workload_vs_benchmark, workload.ROLE_WORKLOAD_VS_BENCHMARK_SQL, False),
    (jobs.role_patient_share, workload.ROLE_PATIENT_SHARE_SQL, False),
    (jobs.shift_workload, workload.SHIFT_WORKLOAD_SQL, True),
    (jobs.benchmark_violations, workload.BENCHMARK_VIOLATIONS_SQL, False),
    (jobs.benchmark_violation_count, workload.BENCHMARK_VIOLATION_COUNT_SQL, False),
    (jobs.dept_contract_reliance, contracts.DEPT_CONTRACT_RELIANCE_SQL, True),
    (jobs.shift_contract_mix, contracts.SHIFT_CONTRACT_MIX_SQL, True),
    (jobs.shift_contract_pivot, contracts.SHIFT_CONTRACT_PIVOT_SQL, True),
    (jobs.dept_role_pivot, contracts.DEPT_ROLE_PIVOT_SQL, True),
    (jobs.table_row_counts, quality.TABLE_ROW_COUNTS_SQL, False),
    (jobs.table_shapes, quality.TABLE_SHAPES_SQL, False),
    (jobs.describe_all, quality.DESCRIBE_SHIFTS_SQL, False),
    (jobs.null_counts, quality.NULL_COUNTS_SQL, False),
    (jobs.duplicate_row_count, quality.DUPLICATE_ROW_COUNT_SQL, False),
    (jobs.join_key_audit, quality.JOIN_KEY_AUDIT_SQL, False),
    (jobs.role_domains, quality.ROLE_DOMAINS_SQL, False),
    (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL, False),
    (jobs.orphan_shifts, quality.ORPHAN_SHIFTS_SQL, False),
    (jobs.dept_shift_counts, quality.DEPT_SHIFT_COUNTS_SQL, False),
    (jobs.dept_ranking, ranking.DEPT_RANKING_SQL, True),
    (jobs.preview_rows, ranking.PREVIEW_SHIFTS_SQL, True),
    (jobs.dept_summary, summary.DEPT_SUMMARY_SQL, True),
    (jobs.criticality_summary, summary.CRITICALITY_SUMMARY_SQL, True),
    (jobs.criticality_comparison, summary.CRITICALITY_COMPARISON_SQL, True),
    (jobs.gap_correlations, summary.GAP_CORRELATIONS_SQL, False),
    (jobs.correlation_matrix, summary.CORRELATION_MATRIX_SQL, False),
    (jobs.focus_dept_impact, summary.FOCUS_DEPT_IMPACT_SQL, True),
    (jobs.shift_gap_vs_overtime, summary.SHIFT_GAP_VS_OVERTIME_SQL, True),
    (jobs.slot_coverage, staffing.SLOT_COVERAGE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def test_monthly_overtime_hours_add_up_to_department_totals(spark, odd):
    total = {row.dept_name: row.total_overtime_hrs for row in jobs.dept_overtime_cost(spark, odd).collect()}
    summed: dict = {}
    for row in jobs.dept_monthly_overtime_cost(spark, odd).collect():
        if row.total_overtime_hrs is not None:
            summed[row.dept_name] = summed.get(row.dept_name, 0) + row.total_overtime_hrs
    assert summed == {k: v for k, v in total.items() if v is not None}


def test_monthly_absences_add_up_to_department_totals(spark, odd):
    total = {row.dept_name: (row.total_shifts, row.absent_shifts) for row in jobs.dept_absenteeism(spark, odd).collect()}
    summed: dict = {}
    for row in jobs.dept_monthly_absenteeism(spark, odd).collect():
        n, a = summed.get(row.dept_name, (0, 0))
        summed[row.dept_name] = (n + row.total_shifts, a + row.absent_shifts)
    assert summed == total
