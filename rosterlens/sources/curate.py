"""Curated load: validate raw roster tables against their declared keys and store them.

For each table, exact repeated rows (NULLs equal) are counted and kept once.
Of the distinct rows, a row is quarantined with the rule it broke when its
key is NULL or is shared by two or more differing rows (all of them go); a
calendar row whose day-first ``full_date`` does not parse; an assignment
whose staff, department or date reference is NULL or matches no loaded row.
Everything else is loaded. Dimensions are stored first and read back, so
the fact is checked against exactly what was loaded.

Output layout under the target folder: ``<table>/`` holds the curated rows
(``dates.full_date`` as a date), ``quarantine/<table>/`` the set-aside rows
with a ``rule`` column, and ``load_report/`` one row of counts per table;
``checked/`` holds all distinct rows with their rule and number of copies, and
``unknown_staff/``, ``unknown_department/`` and ``unknown_date/`` the values
that assignments refer to without a loaded row.
Every output is written once into a new target folder; a rerun after a stop
goes to a new target and produces the same tables, so rows are never doubled
and nothing already stored is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions.spread import spread
from rosterlens.model import PRIMARY_KEYS, ROSTER_TABLES, SCHEMAS, Roster
from rosterlens.operators.enrich import CALENDAR_FORMAT
from rosterlens.sources.storage import write_table

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, rows_duplicate bigint"

# Assignment references checked against the loaded dimensions: (column, table, rule).
FACT_REFERENCES = (
    ("staff_id", "staff", "unknown_staff"),
    ("dept_id", "department", "unknown_department"),
    ("date_id", "dates", "unknown_date"),
)


def _tag(df: DataFrame, key: str, extra: list[tuple[Column, str]]) -> DataFrame:
    """Distinct rows with their copy count and the first rule each breaks (NULL when none).

    Copies collapse, then a window per key counts the differing rows; a large
    table is shuffled once for both. Rows without a key are spread, as they
    need no count.
    """
    cols = df.columns
    rows = spread(df.withColumn("_lone", F.when(F.col(key).isNull(), F.xxhash64(*cols))), df.count(), key, "_lone")
    distinct = rows.groupBy(*cols, "_lone").agg(F.count(F.lit(1)).alias("_copies"))
    same_key = Window.partitionBy(key, "_lone")
    rule = F.when(F.col(key).isNull(), F.lit("null_key")).when(F.col("_versions") > 1, F.lit("repeated_key"))
    for cond, name in extra:
        rule = rule.when(cond, F.lit(name))
    return (
        distinct.withColumn("_versions", F.count(F.lit(1)).over(same_key))
        .withColumn("rule", rule)
        .select(*cols, "_copies", "rule")
    )


def _report(name: str, tagged: DataFrame) -> DataFrame:
    return tagged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.count_if(F.col("rule").isNull()).cast("long").alias("rows_loaded"),
        F.count_if(F.col("rule").isNotNull()).cast("long").alias("rows_quarantined"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("rows_duplicate"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined", "rows_duplicate")


def _store(name: str, tagged: DataFrame, target: str, loaded_cols: list[Column]) -> DataFrame:
    """Write one table's curated and quarantined rows; return its counts.

    The checked rows are stored first, so that the checks run once and a lost
    executor does not repeat them.
    """
    spark = tagged.sparkSession
    write_table(tagged, f"{target}/checked/{name}")
    tagged = spark.read.schema(tagged.schema).parquet(f"{target}/checked/{name}")
    write_table(tagged.filter(F.col("rule").isNull()).select(*loaded_cols), f"{target}/{name}")
    write_table(tagged.filter(F.col("rule").isNotNull()).drop("_copies"), f"{target}/quarantine/{name}")
    write_table(_report(name, tagged), f"{target}/load_report_parts/{name}")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{target}/load_report_parts/{name}")


def load_curated(raw: Roster, target: str) -> DataFrame:
    """Validate and store the five roster tables under ``target``; return the load report.

    The report has one row per table: rows read, loaded, quarantined and
    dropped as copies (read = loaded + quarantined + copies).
    """
    spark = raw.shifts.sparkSession
    tables = raw.tables()
    reports = []
    for name in ("staff", "department", "role_benchmark"):
        df = tables[name]
        reports.append(_store(name, _tag(df, PRIMARY_KEYS[name], []), target, [F.col(c) for c in df.columns]))

    dates = tables["dates"]
    parsed = F.try_to_date(F.col("full_date"), CALENDAR_FORMAT)
    dates_tagged = _tag(dates, "date_id", [(parsed.isNull(), "bad_full_date")])
    dates_cols = [parsed.alias("full_date") if c == "full_date" else F.col(c) for c in dates.columns]
    reports.append(_store("dates", dates_tagged, target, dates_cols))

    shifts = tables["shifts"]
    # Only the references that no loaded row has, usually few, meet the assignments.
    tagged = _tag(shifts, "shift_id", [])
    unknown = None
    for col, dim, rule in FACT_REFERENCES:
        keys = spark.read.parquet(f"{target}/{dim}").select(F.col(PRIMARY_KEYS[dim]).alias(col))
        absent = shifts.filter(F.col(col).isNotNull()).select(col).distinct().join(keys, col, "left_anti")
        write_table(absent, f"{target}/{rule}")
        absent = spark.read.schema(absent.schema).parquet(f"{target}/{rule}").withColumn(f"_no_{col}", F.lit(True))
        tagged = tagged.join(absent, col, "left")
        missing = F.col(col).isNull() | F.col(f"_no_{col}").isNotNull()
        unknown = F.when(missing, F.lit(rule)) if unknown is None else unknown.when(missing, F.lit(rule))
    shifts_tagged = tagged.select(*shifts.columns, "_copies", F.coalesce(F.col("rule"), unknown).alias("rule"))
    reports.append(_store("shifts", shifts_tagged, target, [F.col(c) for c in shifts.columns]))

    write_table(reduce(DataFrame.unionByName, reports), f"{target}/load_report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{target}/load_report")


def read_curated(spark: SparkSession, target: str) -> Roster:
    """The curated tables written by ``load_curated``; the fact is known to hold no copies."""
    schemas = dict(SCHEMAS)
    tables = []
    for name in ROSTER_TABLES:
        df = spark.read.parquet(f"{target}/{name}")
        if name != "dates":
            df = df.select(*schemas[name].names)
        tables.append(df)
    return Roster(*tables, shifts_distinct=True)


def _dimension_ok_sql(table: str, key: str, extra: str = "") -> str:
    return (
        f"{table}_d AS (SELECT DISTINCT * FROM {table}), "
        f"{table}_ok AS (SELECT * FROM {table}_d WHERE {key} IS NOT NULL AND {key} IN "
        f"(SELECT {key} FROM {table}_d GROUP BY {key} HAVING count(*) = 1){extra})"
    )


def _report_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT AS rows_read, "
        f"(SELECT count(*) FROM {table}_ok)::BIGINT AS rows_loaded, "
        f"((SELECT count(*) FROM {table}_d) - (SELECT count(*) FROM {table}_ok))::BIGINT AS rows_quarantined, "
        f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM {table}_d))::BIGINT AS rows_duplicate"
    )


ROSTER_LOAD_SQL = (
    "WITH "
    + ", ".join(
        [
            _dimension_ok_sql("staff", "staff_id"),
            _dimension_ok_sql("department", "dept_id"),
            _dimension_ok_sql("role_benchmark", "role"),
            _dimension_ok_sql("dates", "date_id", " AND try_strptime(full_date, '%d-%m-%Y') IS NOT NULL"),
            _dimension_ok_sql(
                "shifts",
                "shift_id",
                " AND staff_id IN (SELECT staff_id FROM staff_ok) AND dept_id IN (SELECT dept_id FROM department_ok)"
                " AND date_id IN (SELECT date_id FROM dates_ok)",
            ),
        ]
    )
    + " "
    + " UNION ALL ".join(_report_sql(t) for t in ROSTER_TABLES)
)
