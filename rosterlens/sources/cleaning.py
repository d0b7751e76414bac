"""Standard labels and missing dates of the raw roster, so that reports do not split one category into several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.labels import CONTRACT_TYPES, SHIFT_TYPES, bare, standard_label
from rosterlens.model import SHIFT_COLUMNS, STAFF_COLUMNS, Roster
from rosterlens.sources.storage import write_table


def clean_shifts(r: Roster, *columns: str) -> DataFrame:
    """Assignments with standard shift types; of date and date key, one fills the other where it is NULL.

    With ``columns``, only these are read and returned, beside ``shift_id``.
    """
    columns = ("shift_id", *columns) if columns else SHIFT_COLUMNS
    dates = ("date_id", "shift_date") if {"date_id", "shift_date"} & {*columns} else ()
    keyed = F.when(F.col("date_id").rlike(r"^DT[0-9]{8}\z"), F.try_to_date(F.substring("date_id", 3, 8), "yyyyMMdd"))
    key = F.concat(F.lit("DT"), F.date_format("shift_date", "yyyyMMdd"))
    cleaned = {
        "date_id": F.coalesce("date_id", key),
        "shift_date": F.coalesce("shift_date", keyed),
        "shift_type": standard_label("shift_type", SHIFT_TYPES),
    }
    rows = r.distinct_shifts(*dict.fromkeys((*columns, *dates)))
    return rows.select(*[cleaned[c].alias(c) if c in cleaned else c for c in columns])


def clean_staff(r: Roster) -> DataFrame:
    """Employee records with standard contract types, and with roles spelt as in ``role_benchmark``."""
    listed = r.role_benchmark.groupBy(bare("role").alias("bare_role")).agg(F.collect_set("role").alias("listed"))
    people = r.staff.distinct().withColumn("bare_role", bare("role")).join(listed, "bare_role", "left")
    as_stored = F.when(F.array_contains("listed", F.col("role")), F.col("role"))
    cleaned = {
        "role": F.coalesce(as_stored, F.array_min("listed"), F.trim("role")),
        "contract_type": standard_label("contract_type", CONTRACT_TYPES),
    }
    return people.select(*[cleaned.get(c, F.col(c)).alias(c) for c in STAFF_COLUMNS])


def store_clean_roster(r: Roster, target: str) -> DataFrame:
    """Write the cleaned ``shifts`` and ``staff`` under a new ``target``; returns the assignments with role and contract type.

    Cleaning the stored tables again changes nothing.
    """
    spark = r.shifts.sparkSession
    write_table(clean_shifts(r), f"{target}/shifts")
    write_table(clean_staff(r), f"{target}/staff")
    shifts = spark.read.schema(r.shifts.schema).parquet(f"{target}/shifts")
    staff = spark.read.schema(r.staff.schema).parquet(f"{target}/staff")
    joined = shifts.join(staff.select("staff_id", "role", "contract_type"), "staff_id", "left")
    return joined.select(*SHIFT_COLUMNS, "role", "contract_type")


def _standard_sql(column: str, labels: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN '{x.lower().replace('-', '')}' THEN '{x}'" for x in labels)
    return f"CASE lower(replace(replace({column}, ' ', ''), '-', '')) {cases} ELSE trim({column}, ' ') END"


# Equivalent SQL (DuckDB) over views named after the tables.
ROSTER_CLEAN_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shifts),
b AS (SELECT lower(replace(replace(role, ' ', ''), '-', '')) AS bare_role, min(role) AS role FROM role_benchmark GROUP BY 1)
SELECT s.shift_id, s.staff_id, s.dept_id, coalesce(s.date_id, 'DT' || strftime(s.shift_date, '%Y%m%d')) AS date_id,
       coalesce(s.shift_date, CASE WHEN regexp_full_match(s.date_id, 'DT[0-9]{{8}}') THEN try_strptime(substr(s.date_id, 3), '%Y%m%d')::DATE END) AS shift_date,
       {_standard_sql("s.shift_type", SHIFT_TYPES)} AS shift_type,
       s.hours_worked, s.overtime_hrs, s.patients_attended, s.absent_flag,
       coalesce(b.role, trim(p.role, ' ')) AS role, {_standard_sql("p.contract_type", CONTRACT_TYPES)} AS contract_type
FROM s LEFT JOIN (SELECT DISTINCT * FROM staff) p ON s.staff_id = p.staff_id
LEFT JOIN b ON lower(replace(replace(p.role, ' ', ''), '-', '')) = b.bare_role
"""
