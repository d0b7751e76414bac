"""Patient workload: per person, per role and per shift type, and safe-limit breaches.

Absences stay in (they carry zero patients). Role statistics are built from
exact per-person moments (count, sum, sum of squares, min, max) that combine
associatively, so the fact is collapsed to one row per person before the
``staff`` join and the spread is computed without a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.measures import exact_std, pct, round_ratio, sql_round_ratio
from rosterlens.model import Roster

def _patients_by(r: Roster, *keys: str) -> DataFrame:
    p = F.col("patients_attended")
    return (
        r.distinct_shifts(*keys, "patients_attended")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(p).alias("p_sum"),
            F.count(p).alias("p_n"),
            F.sum(p.cast("long") * p.cast("long")).alias("p_sq"),
            F.min(p).alias("p_min"),
            F.max(p).alias("p_max"),
        )
    )


def staff_workload(r: Roster) -> DataFrame:
    """Per person: total patients, shifts worked and patients per shift (1 place)."""
    return (
        _patients_by(r, "staff_id")
        .join(r.staff.select("staff_id", "staff_name", "role"), "staff_id")
        .select(
            "staff_id",
            "staff_name",
            "role",
            F.col("p_sum").alias("total_patients"),
            F.col("n").alias("shifts_worked"),
            round_ratio("p_sum", "p_n", 1).alias("avg_patients_per_shift"),
        )
    )


def top_staff_by_workload(r: Roster, k: int = 10) -> DataFrame:
    """The k people with the most patients per shift (rounded); ties to the smaller staff_id."""
    return staff_workload(r).orderBy(F.desc_nulls_last("avg_patients_per_shift"), "staff_id").limit(k)


def highest_workload_staff(r: Roster) -> DataFrame:
    """The person with the highest unrounded mean patients per shift; ties to the smaller staff_id."""
    mean = F.try_divide(F.col("p_sum").cast("double"), F.col("p_n"))
    return (
        _patients_by(r, "staff_id")
        .join(r.staff.select("staff_id", "staff_name", "role"), "staff_id")
        .withColumn("avg_patients_per_shift", mean)
        .orderBy(F.desc_nulls_last("avg_patients_per_shift"), "staff_id")
        .limit(1)
        .select("staff_name", "role", "avg_patients_per_shift")
    )


def _role_moments(r: Roster) -> DataFrame:
    return (
        _patients_by(r, "staff_id")
        .join(r.staff.select("staff_id", "role"), "staff_id")
        .groupBy("role")
        .agg(
            F.sum("p_n").alias("p_n"),
            F.sum("p_sum").alias("p_sum"),
            F.sum("p_sq").alias("p_sq"),
            F.min("p_min").alias("min_patients"),
            F.max("p_max").alias("max_patients"),
        )
    )


def role_workload_spread(r: Roster) -> DataFrame:
    """Per role: mean, population and sample standard deviation (1 place), min and max patients."""
    return _role_moments(r).select(
        "role",
        round_ratio("p_sum", "p_n", 1).alias("mean_patients"),
        F.round(exact_std("p_n", "p_sum", "p_sq", sample=False), 1).alias("std_patients_pop"),
        F.round(exact_std("p_n", "p_sum", "p_sq", sample=True), 1).alias("std_patients_samp"),
        "min_patients",
        "max_patients",
    )


def role_workload_vs_benchmark(r: Roster) -> DataFrame:
    """Per role: mean and sample spread of patients (1 place) beside the role's safe limit."""
    limits = r.role_benchmark.select("role", "max_patients_per_shift")
    return (
        _role_moments(r)
        .join(limits, "role", "left")
        .select(
            "role",
            round_ratio("p_sum", "p_n", 1).alias("mean_patients"),
            F.round(exact_std("p_n", "p_sum", "p_sq", sample=True), 1).alias("std_patients"),
            "max_patients_per_shift",
        )
    )


def role_patient_share(r: Roster) -> DataFrame:
    """Per role: total patients and its share (1 place) of all patients attended.

    The share's denominator is a window sum over the per-role rows, whose
    number is the number of distinct roles, not of assignments.
    """
    per_role = (
        _patients_by(r, "staff_id")
        .join(r.staff.select("staff_id", "role"), "staff_id")
        .groupBy("role")
        .agg(F.sum("p_sum").alias("total_patients"))
    )
    overall = F.sum("total_patients").over(Window.partitionBy())
    return per_role.select(
        "role", "total_patients", pct(F.col("total_patients"), overall, 1).alias("patient_share_pct")
    )


def shift_workload(r: Roster) -> DataFrame:
    """Mean patients per assignment (1 place) per shift type as stored; no join."""
    return (
        _patients_by(r, "shift_type")
        .select("shift_type", round_ratio("p_sum", "p_n", 1).alias("avg_patients_per_shift"))
        .orderBy(F.desc_nulls_last("avg_patients_per_shift"), F.asc_nulls_last("shift_type"))
    )


def benchmark_violations(r: Roster) -> DataFrame:
    """Assignments where the person saw strictly more patients than their role's safe limit.

    No assignment at or below the smallest limit of any role can breach, so
    that bound (a scalar subquery over the limits table) filters the fact in
    the Parquet scan. The remaining rows are joined to the person's limit
    before deduplicating, so only breaching rows reach the deduplication
    shuffle.
    """
    limits = r.staff.select("staff_id", "staff_name", "role").join(
        r.role_benchmark.select("role", "max_patients_per_shift"), "role"
    )
    lowest_limit = r.role_benchmark.agg(F.min("max_patients_per_shift")).scalar()
    over = F.col("patients_attended") > F.col("max_patients_per_shift")
    rows = (
        r.shifts.select("shift_id", "staff_id", "patients_attended")
        .filter(F.col("patients_attended") > lowest_limit)
        .join(limits, "staff_id")
        .filter(over)
        .select("shift_id", "staff_name", "role", "patients_attended", "max_patients_per_shift")
    )
    return rows if r.shifts_distinct else rows.distinct()


def benchmark_violation_count(r: Roster) -> DataFrame:
    """One row: the number of assignments over their role's safe limit (0 when none)."""
    return benchmark_violations(r).agg(F.count(F.lit(1)).alias("total_violations"))


STAFF_WORKLOAD_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
p AS (SELECT st.staff_id, st.staff_name, st.role, sum(s.patients_attended) AS t, count(*) AS n,
             count(s.patients_attended) AS c
      FROM s JOIN staff st ON s.staff_id = st.staff_id GROUP BY st.staff_id, st.staff_name, st.role)
SELECT staff_id, staff_name, role, t::BIGINT AS total_patients, n::BIGINT AS shifts_worked,
       {sql_round_ratio("t", "c", 1)} AS avg_patients_per_shift
FROM p
"""

TOP_STAFF_BY_WORKLOAD_SQL = f"""
SELECT * FROM ({STAFF_WORKLOAD_SQL}) ORDER BY avg_patients_per_shift DESC NULLS LAST, staff_id LIMIT 10
"""

HIGHEST_WORKLOAD_STAFF_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT st.staff_name, st.role, avg(s.patients_attended::DOUBLE) AS avg_patients_per_shift
FROM s JOIN staff st ON s.staff_id = st.staff_id
GROUP BY st.staff_id, st.staff_name, st.role
ORDER BY avg_patients_per_shift DESC NULLS LAST, st.staff_id LIMIT 1
"""

_ROLE_MOMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts),
m AS (SELECT st.role, count(s.patients_attended)::HUGEINT AS n, sum(s.patients_attended)::HUGEINT AS s1,
             sum(s.patients_attended::HUGEINT * s.patients_attended) AS s2,
             min(s.patients_attended) AS lo, max(s.patients_attended) AS hi
      FROM s JOIN staff st ON s.staff_id = st.staff_id GROUP BY st.role)
"""

ROLE_WORKLOAD_SPREAD_SQL = f"""
{_ROLE_MOMENTS_SQL}
SELECT role, {sql_round_ratio("s1", "n", 1)} AS mean_patients,
       round(CASE WHEN n > 0 THEN sqrt(greatest((n * s2 - s1 * s1)::DOUBLE, 0) / (n * n)::DOUBLE) END, 1)
         AS std_patients_pop,
       round(CASE WHEN n > 1 THEN sqrt(greatest((n * s2 - s1 * s1)::DOUBLE, 0) / (n * (n - 1))::DOUBLE) END, 1)
         AS std_patients_samp,
       lo AS min_patients, hi AS max_patients
FROM m
"""

ROLE_WORKLOAD_VS_BENCHMARK_SQL = f"""
{_ROLE_MOMENTS_SQL}
SELECT m.role, {sql_round_ratio("s1", "n", 1)} AS mean_patients,
       round(CASE WHEN n > 1 THEN sqrt(greatest((n * s2 - s1 * s1)::DOUBLE, 0) / (n * (n - 1))::DOUBLE) END, 1)
         AS std_patients,
       b.max_patients_per_shift
FROM m LEFT JOIN role_benchmark b ON m.role = b.role
"""

ROLE_PATIENT_SHARE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
g AS (SELECT st.role, sum(s.patients_attended) AS t FROM s JOIN staff st ON s.staff_id = st.staff_id GROUP BY st.role)
SELECT role, t::BIGINT AS total_patients, {sql_round_ratio("100 * t", "(SELECT sum(t) FROM g)", 1)} AS patient_share_pct
FROM g
"""

SHIFT_WORKLOAD_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT shift_type, {sql_round_ratio("sum(patients_attended)", "count(patients_attended)", 1)} AS avg_patients_per_shift
FROM s GROUP BY shift_type ORDER BY avg_patients_per_shift DESC NULLS LAST, shift_type NULLS LAST
"""

BENCHMARK_VIOLATIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT s.shift_id, st.staff_name, st.role, s.patients_attended, b.max_patients_per_shift
FROM s JOIN staff st ON s.staff_id = st.staff_id JOIN role_benchmark b ON st.role = b.role
WHERE s.patients_attended > b.max_patients_per_shift
"""

BENCHMARK_VIOLATION_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS total_violations FROM ({BENCHMARK_VIOLATIONS_SQL})
"""
