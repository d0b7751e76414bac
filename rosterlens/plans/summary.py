"""Department summary and the root-cause comparisons built on it.

``dept_summary`` puts the staffing gap, deficit, absenteeism, overtime cost and
contract share of each department name side by side with its criticality.
All four measures come from one deduplicated projection of the fact, reduced
in one grouping-sets aggregate to two grains: department slots (present
headcount, all rows, absences) and people within departments (rows,
overtime). Both grains are bounded by the hospital's structure and workforce,
not by the number of assignments, so the summary costs one scan and one large
shuffle however many measures it has.

The comparisons that follow (criticality averages, correlations) run on the
summary's few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import pct, round_ratio, safe_corr, sql_round_ratio
from rosterlens.model import Roster
from rosterlens.operators.overtime import DEPT_OVERTIME_COST_SQL
from rosterlens.operators.staffing import STAFFING_GAP_SQL

SUMMARY_METRICS = (
    "avg_staffing_gap",
    "total_staffing_deficit",
    "absenteeism_rate_pct",
    "total_overtime_cost",
    "contract_pct",
)

CRITICALITY_LEVELS = ("High", "Medium", "Low")


def dept_summary(r: Roster, round_gap: bool = True) -> DataFrame:
    """Per department name and criticality: gap, deficit, absenteeism, overtime cost, contract share.

    A name missing from any of the four measures has no row. ``round_gap``
    rounds the mean gap to 1 place before it is compared or averaged.

    The plan is linear: one deduplicated projection of the fact, one
    grouping-sets aggregate that produces both grains (slot rows and
    person-in-department rows), the staff and department lookups, and one
    aggregate per department name whose conditional sums read each measure
    from the grain it belongs to. The fact is scanned and shuffled once.
    """
    base = r.distinct_shifts("staff_id", "dept_id", "shift_date", "shift_type", "overtime_hrs", "absent_flag")
    absent = F.coalesce(F.col("absent_flag"), F.lit(False))
    present = F.coalesce(~F.col("absent_flag"), F.lit(False))
    grains = base.groupingSets(
        [["dept_id", "shift_date", "shift_type"], ["staff_id", "dept_id"]],
        "dept_id",
        "shift_date",
        "shift_type",
        "staff_id",
    ).agg(
        (F.grouping("staff_id") == 1).alias("is_slot"),
        F.count_if(present).alias("present_n"),
        F.count(F.lit(1)).alias("rows_n"),
        F.count_if(absent).alias("absent_n"),
        F.sum("overtime_hrs").alias("ot_sum"),
    )
    staff = r.staff.select("staff_id", "hourly_rate", "contract_type", F.lit(True).alias("known_staff"))
    dept = r.department.select("dept_id", "dept_name", "required_staff_per_shift")
    joined = grains.join(staff, "staff_id", "left").join(dept, "dept_id")

    slot = F.col("is_slot")
    # A slot with nobody present is not observed: it adds no gap and no slot.
    observed = slot & (F.col("present_n") > 0)
    gap = F.when(observed, F.col("required_staff_per_shift") - F.col("present_n"))
    person = ~slot & F.col("known_staff").isNotNull()
    flexible = F.col("contract_type").isin("Contract", "Part-Time")
    rows_of_people = F.sum(F.when(person, F.col("rows_n")))
    gap_sum, gap_n = F.sum(gap), F.count(gap)
    avg_gap = round_ratio(gap_sum, gap_n, 1) if round_gap else F.try_divide(gap_sum.cast("double"), gap_n)
    by_name = joined.groupBy("dept_name").agg(
        F.count_if(observed).alias("observed"),
        F.count_if(person).alias("people"),
        avg_gap.alias("avg_staffing_gap"),
        gap_sum.alias("total_staffing_deficit"),
        pct(F.sum(F.when(slot, F.col("absent_n"))), F.sum(F.when(slot, F.col("rows_n"))), 1).alias(
            "absenteeism_rate_pct"
        ),
        F.round(F.sum(F.when(person, F.col("ot_sum") * F.col("hourly_rate"))), 0)
        .cast("long")
        .alias("total_overtime_cost"),
        pct(F.sum(F.when(person & flexible, F.col("rows_n")).otherwise(0)), rows_of_people, 1).alias("contract_pct"),
    )
    criticality = r.department.select("dept_name", "criticality").distinct()
    return (
        by_name.filter((F.col("observed") > 0) & (F.col("people") > 0))
        .join(criticality, "dept_name")
        .select("dept_name", *SUMMARY_METRICS, "criticality")
        .orderBy(F.desc_nulls_last("avg_staffing_gap"), F.asc_nulls_last("dept_name"))
    )


def _exact(c: str):
    """A rounded double metric back as an exact decimal (it was rounded to at most 2 places)."""
    return F.col(c).cast("decimal(38,2)")


def criticality_summary(summary: DataFrame) -> DataFrame:
    """Unweighted means (2 places) of the summary metrics per criticality level; gap descending."""
    return (
        summary.groupBy("criticality")
        .agg(
            F.count(F.lit(1)).alias("n_departments"),
            round_ratio(F.sum(_exact("avg_staffing_gap")), F.count("avg_staffing_gap"), 2).alias("avg_staffing_gap"),
            round_ratio(F.sum("total_staffing_deficit"), F.count("total_staffing_deficit"), 2).alias(
                "avg_total_deficit"
            ),
            round_ratio(F.sum(_exact("absenteeism_rate_pct")), F.count("absenteeism_rate_pct"), 2).alias(
                "avg_absenteeism_pct"
            ),
            round_ratio(F.sum("total_overtime_cost"), F.count("total_overtime_cost"), 2).alias("avg_overtime_cost"),
            round_ratio(F.sum(_exact("contract_pct")), F.count("contract_pct"), 2).alias("avg_contract_pct"),
        )
        .orderBy(F.desc_nulls_last("avg_staffing_gap"), F.asc_nulls_last("criticality"))
    )


def criticality_comparison(summary: DataFrame, levels: Sequence[str] = CRITICALITY_LEVELS) -> DataFrame:
    """Mean gap and deficit per listed criticality level, in list order; empty levels keep NULLs.

    The level list is a parameter, turned into a small frame of (level,
    position) and left-joined to the per-level aggregate.
    """
    spark = summary.sparkSession
    wanted = spark.createDataFrame(
        [(lvl, i) for i, lvl in enumerate(levels, start=1)], "criticality string, position int"
    )
    means = summary.groupBy("criticality").agg(
        F.avg(F.col("avg_staffing_gap").cast("double")).alias("mean_staffing_gap"),
        F.avg(F.col("total_staffing_deficit").cast("double")).alias("mean_total_deficit"),
    )
    return wanted.join(means, "criticality", "left").orderBy("position")


def gap_correlations(summary: DataFrame) -> DataFrame:
    """Pearson r across departments between the gap and absenteeism, overtime cost and contract share."""
    gap = "avg_staffing_gap"
    return summary.agg(
        safe_corr(gap, "absenteeism_rate_pct").alias("correlation_gap_vs_absenteeism"),
        safe_corr(gap, "total_overtime_cost").alias("correlation_gap_vs_overtime_cost"),
        safe_corr(gap, "contract_pct").alias("correlation_gap_vs_contract_pct"),
    )


def correlation_matrix(summary: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS) -> DataFrame:
    """Pearson matrix (2 places) of the summary metrics over pairwise complete rows."""
    metrics = list(metrics)
    one = summary.agg(
        *[
            F.round(safe_corr(a, b), 2).alias(f"r{i}_{j}")
            for i, a in enumerate(metrics)
            for j, b in enumerate(metrics)
        ]
    )
    rows = [
        F.struct(F.lit(a).alias("metric"), *[F.col(f"r{i}_{j}").alias(b) for j, b in enumerate(metrics)])
        for i, a in enumerate(metrics)
    ]
    return one.select(F.inline(F.array(*rows)))


def focus_dept_impact(r: Roster, departments: Sequence[str] | None = None) -> DataFrame:
    """For chosen departments: overtime cost, assignments, limit breaches and staffing deficit.

    ``departments`` defaults to every name with a High-criticality department.
    One pass over the fact: after deduplication, a grouping-sets aggregate
    yields department slots (for the deficit) and (person, department,
    patients) rows (for cost, assignments and breaches), so breaches are
    counted from per-person histograms rather than a row-level join.
    """
    dept = r.department.select("dept_id", "dept_name", "criticality", "required_staff_per_shift")
    if departments is None:
        names = dept.filter(F.col("criticality") == "High").select("dept_name").distinct()
        dept = dept.join(names, "dept_name", "left_semi")
    else:
        dept = dept.filter(F.col("dept_name").isin(list(departments)))
    base = r.distinct_shifts(
        "staff_id", "dept_id", "shift_date", "shift_type", "overtime_hrs", "patients_attended", "absent_flag"
    ).join(dept.select("dept_id"), "dept_id", "left_semi")
    present = F.coalesce(~F.col("absent_flag"), F.lit(False))
    grains = base.groupingSets(
        [["dept_id", "shift_date", "shift_type"], ["staff_id", "dept_id", "patients_attended"]],
        "dept_id",
        "shift_date",
        "shift_type",
        "staff_id",
        "patients_attended",
    ).agg(
        (F.grouping("staff_id") == 1).alias("is_slot"),
        F.count_if(present).alias("present_n"),
        F.count(F.lit(1)).alias("rows_n"),
        F.sum("overtime_hrs").alias("ot_sum"),
    )
    limits = r.staff.select("staff_id", "role", "hourly_rate").join(
        r.role_benchmark.select("role", "max_patients_per_shift"), "role", "left"
    )
    joined = (
        grains.join(limits, "staff_id", "left")
        .join(dept.select("dept_id", "dept_name", "required_staff_per_shift"), "dept_id")
    )
    slot = F.col("is_slot")
    observed = slot & (F.col("present_n") > 0)
    gap = F.when(observed, F.col("required_staff_per_shift") - F.col("present_n"))
    over = ~slot & (F.col("patients_attended") > F.col("max_patients_per_shift"))
    return (
        joined.groupBy("dept_name")
        .agg(
            F.round(F.sum(F.when(~slot, F.col("ot_sum") * F.col("hourly_rate"))), 0)
            .cast("long")
            .alias("total_overtime_cost"),
            F.coalesce(F.sum(F.when(~slot, F.col("rows_n"))), F.lit(0)).cast("long").alias("total_shifts_affected"),
            F.coalesce(F.sum(F.when(over, F.col("rows_n"))), F.lit(0)).cast("long").alias("benchmark_violations"),
            F.sum(gap).alias("total_staffing_deficit"),
            F.count_if(observed).alias("observed"),
        )
        .filter(F.col("observed") > 0)
        .select(
            "dept_name", "total_overtime_cost", "total_shifts_affected", "benchmark_violations", "total_staffing_deficit"
        )
        .orderBy(F.desc_nulls_last("total_staffing_deficit"), F.asc_nulls_last("dept_name"))
    )


def shift_gap_vs_overtime(r: Roster) -> DataFrame:
    """Per shift type: mean slot gap (1 place) beside mean overtime per assignment (2 places).

    One pass: slots carry both their present headcount and the overtime of
    all their rows, so overtime (absences included, no department needed) and
    the gap (present rows of known departments) come from the same aggregate.

    Assignments without a shift type form a group of their own: its row has a
    NULL ``shift_type`` and comes last. A type has a row only if someone of a
    known department was present in it.
    """
    present = F.coalesce(~F.col("absent_flag"), F.lit(False))
    slots = (
        r.distinct_shifts("dept_id", "shift_date", "shift_type", "overtime_hrs", "absent_flag")
        .groupBy("dept_id", "shift_date", "shift_type")
        .agg(
            F.count_if(present).alias("present_n"),
            F.sum("overtime_hrs").alias("ot_sum"),
            F.count("overtime_hrs").alias("ot_n"),
        )
        .join(r.department.select("dept_id", "required_staff_per_shift", F.lit(True).alias("known")), "dept_id", "left")
    )
    observed = F.col("known").isNotNull() & (F.col("present_n") > 0)
    gap = F.when(observed, F.col("required_staff_per_shift") - F.col("present_n"))
    return (
        slots.groupBy("shift_type")
        .agg(
            round_ratio(F.sum(gap), F.count(gap), 1).alias("avg_staffing_gap"),
            round_ratio(F.sum("ot_sum"), F.sum("ot_n"), 2).alias("avg_overtime_per_shift"),
            F.count_if(observed).alias("observed"),
        )
        .filter(F.col("observed") > 0)
        .select("shift_type", "avg_staffing_gap", "avg_overtime_per_shift")
        .orderBy(F.asc_nulls_last("shift_type"))
    )


def _summary_sql(round_gap: bool) -> str:
    gap = sql_round_ratio("s", "c", 1) if round_gap else "CASE WHEN c > 0 THEN s::DOUBLE / c END"
    return f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
g AS ({STAFFING_GAP_SQL}),
gd AS (SELECT dept_name, sum(staffing_gap) AS s, count(staffing_gap) AS c FROM g GROUP BY dept_name),
ab AS (SELECT d.dept_name, count(*) AS n, count(*) FILTER (WHERE s.absent_flag) AS a
       FROM s JOIN department d ON s.dept_id = d.dept_id GROUP BY d.dept_name),
co AS (SELECT dept_name, total_overtime_cost FROM ({DEPT_OVERTIME_COST_SQL})),
ct AS (SELECT d.dept_name, count(*) FILTER (WHERE st.contract_type IN ('Contract', 'Part-Time')) AS f, count(*) AS n
       FROM s JOIN staff st ON s.staff_id = st.staff_id JOIN department d ON s.dept_id = d.dept_id
       GROUP BY d.dept_name),
cr AS (SELECT DISTINCT dept_name, criticality FROM department)
SELECT gd.dept_name, {gap} AS avg_staffing_gap, gd.s::BIGINT AS total_staffing_deficit,
       {sql_round_ratio("100 * ab.a", "ab.n", 1)} AS absenteeism_rate_pct,
       co.total_overtime_cost, {sql_round_ratio("100 * ct.f", "ct.n", 1)} AS contract_pct, cr.criticality
FROM gd JOIN ab ON gd.dept_name = ab.dept_name JOIN co ON gd.dept_name = co.dept_name
JOIN ct ON gd.dept_name = ct.dept_name JOIN cr ON gd.dept_name = cr.dept_name
ORDER BY avg_staffing_gap DESC NULLS LAST, gd.dept_name
"""


DEPT_SUMMARY_SQL = _summary_sql(round_gap=True)

DEPT_SUMMARY_UNROUNDED_SQL = _summary_sql(round_gap=False)


def _avg2(c: str) -> str:
    return sql_round_ratio(f"sum(({c} * 100)::HUGEINT)", "100 * count(" + c + ")", 2)


CRITICALITY_SUMMARY_SQL = f"""
SELECT criticality, count(*)::BIGINT AS n_departments,
       {_avg2("avg_staffing_gap")} AS avg_staffing_gap,
       {_avg2("total_staffing_deficit")} AS avg_total_deficit,
       {_avg2("absenteeism_rate_pct")} AS avg_absenteeism_pct,
       {_avg2("total_overtime_cost")} AS avg_overtime_cost,
       {_avg2("contract_pct")} AS avg_contract_pct
FROM ({DEPT_SUMMARY_SQL}) GROUP BY criticality
ORDER BY avg_staffing_gap DESC NULLS LAST, criticality NULLS LAST
"""

CRITICALITY_COMPARISON_SQL = f"""
WITH l AS (SELECT * FROM (VALUES ('High', 1), ('Medium', 2), ('Low', 3)) t(criticality, position)),
m AS (SELECT criticality, avg(avg_staffing_gap) AS g, avg(total_staffing_deficit::DOUBLE) AS d
      FROM ({DEPT_SUMMARY_UNROUNDED_SQL}) GROUP BY criticality)
SELECT l.criticality, l.position::INTEGER AS position, m.g AS mean_staffing_gap, m.d AS mean_total_deficit
FROM l LEFT JOIN m ON l.criticality = m.criticality ORDER BY l.position
"""


def _corr_sql(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}::DOUBLE, {x}::DOUBLE) * regr_syy({y}::DOUBLE, {x}::DOUBLE) > 0 "
        f"THEN regr_sxy({y}::DOUBLE, {x}::DOUBLE) / sqrt(regr_sxx({y}::DOUBLE, {x}::DOUBLE) "
        f"* regr_syy({y}::DOUBLE, {x}::DOUBLE)) END"
    )


GAP_CORRELATIONS_SQL = f"""
SELECT {_corr_sql("avg_staffing_gap", "absenteeism_rate_pct")} AS correlation_gap_vs_absenteeism,
       {_corr_sql("avg_staffing_gap", "total_overtime_cost")} AS correlation_gap_vs_overtime_cost,
       {_corr_sql("avg_staffing_gap", "contract_pct")} AS correlation_gap_vs_contract_pct
FROM ({DEPT_SUMMARY_SQL})
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    "SELECT '" + a + "' AS metric, "
    + ", ".join(f"round({_corr_sql(a, b)}, 2) AS {b}" for b in SUMMARY_METRICS)
    + f" FROM ({DEPT_SUMMARY_UNROUNDED_SQL})"
    for a in SUMMARY_METRICS
)

FOCUS_DEPT_IMPACT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
names AS (SELECT DISTINCT dept_name FROM department WHERE criticality = 'High'),
j AS (SELECT d.dept_name, s.overtime_hrs * st.hourly_rate AS cost,
             s.patients_attended > b.max_patients_per_shift AS over
      FROM s LEFT JOIN staff st ON s.staff_id = st.staff_id
      LEFT JOIN department d ON s.dept_id = d.dept_id
      LEFT JOIN role_benchmark b ON st.role = b.role
      WHERE d.dept_name IN (SELECT dept_name FROM names)),
i AS (SELECT dept_name, round(sum(cost), 0)::BIGINT AS total_overtime_cost, count(*)::BIGINT AS total_shifts_affected,
             count(*) FILTER (WHERE over)::BIGINT AS benchmark_violations FROM j GROUP BY dept_name),
u AS (SELECT dept_name, sum(staffing_gap)::BIGINT AS total_staffing_deficit FROM ({STAFFING_GAP_SQL}) GROUP BY dept_name)
SELECT i.*, u.total_staffing_deficit FROM i JOIN u ON i.dept_name = u.dept_name
ORDER BY total_staffing_deficit DESC NULLS LAST, i.dept_name
"""

SHIFT_GAP_VS_OVERTIME_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
g AS (SELECT shift_type, sum(staffing_gap) AS gs, count(staffing_gap) AS gc FROM ({STAFFING_GAP_SQL}) GROUP BY shift_type),
o AS (SELECT shift_type, sum((overtime_hrs * 10)::BIGINT) AS t10, count(overtime_hrs) AS c FROM s GROUP BY shift_type)
SELECT g.shift_type, {sql_round_ratio("gs", "gc", 1)} AS avg_staffing_gap,
       {sql_round_ratio("t10", "10 * c", 2)} AS avg_overtime_per_shift
FROM g JOIN o ON g.shift_type IS NOT DISTINCT FROM o.shift_type
ORDER BY g.shift_type NULLS LAST
"""
