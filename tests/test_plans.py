"""Plan shape: reports stay in the JVM, never pair rows up, and read only what they need."""

from __future__ import annotations

import pytest

from rosterlens import jobs
from rosterlens.model import Roster
from rosterlens.operators import staffing

# Reports whose plan is built lazily (no writes or streams while planning).
LAZY_JOBS = [
    jobs.dept_understaffing,
    jobs.staffing_gap,
    jobs.shift_understaffing,
    jobs.slot_coverage,
    jobs.dept_absenteeism,
    jobs.weekday_absenteeism,
    jobs.role_absenteeism,
    jobs.highest_absence_staff,
    jobs.staff_overtime,
    jobs.top_staff_by_overtime,
    jobs.role_overtime,
    jobs.role_overtime_staff_weighted,
    jobs.dept_overtime_cost,
    jobs.role_workload_spread,
    jobs.role_workload_vs_benchmark,
    jobs.role_patient_share,
    jobs.benchmark_violations,
    jobs.dept_contract_reliance,
    jobs.shift_contract_mix,
    jobs.dept_role_pivot,
    jobs.table_row_counts,
    jobs.table_shapes,
    jobs.describe_all,
    jobs.null_counts,
    jobs.duplicate_row_count,
    jobs.join_key_audit,
    jobs.constraint_violations,
    jobs.orphan_shifts,
    jobs.dept_ranking,
    jobs.dept_summary,
    jobs.criticality_summary,
    jobs.gap_correlations,
    jobs.correlation_matrix,
    jobs.focus_dept_impact,
    jobs.shift_gap_vs_overtime,
    jobs.dept_understaffing_corrected,
    jobs.dept_overtime_cost_effective_rate,
    jobs.master,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_pairing(spark, sf001, job):
    plan = _physical(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_flagship_reads_five_columns_and_pushes_the_presence_filter(spark, sf001):
    plan = _physical(staffing.dept_understaffing(Roster.load(spark, sf001)))
    assert "NOT absent_flag" in plan or "Not(EqualTo(absent_flag,true))" in plan
    assert "struct<shift_id:string,dept_id:string,shift_date:date,shift_type:string,absent_flag:boolean>" in plan


def test_department_joins_after_the_slot_aggregate(spark, sf001):
    plan = staffing.staffing_actual(Roster.load(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The aggregate producing actual_staff sits below the join, so the join sees slots, not assignments.
    assert "actual_staff" in plan[join_at:]


def test_curated_input_skips_deduplication(spark, sf001):
    r = Roster.load(spark, sf001)
    raw = _physical(staffing.dept_understaffing(r))
    curated = _physical(staffing.dept_understaffing(r.with_shifts(r.shifts, shifts_distinct=True)))
    assert raw.count("Exchange") > curated.count("Exchange")
