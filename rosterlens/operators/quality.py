"""Profiling and data-quality audits of the roster tables.

The declared constraints (keys, references, widths) are not enforced by
Parquet tables, so they are checked here as aggregate queries. Audits count
stored rows, repeats included, unless they say otherwise. Each table is
scanned once per audit with one multi-column aggregate; per-column results
are turned into rows with ``inline`` over the single aggregated row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.spread import TASK_ROWS, is_large, spread
from rosterlens.model import COLUMN_WIDTHS, FOREIGN_KEYS, PRIMARY_KEYS, ROSTER_TABLES, Roster
from rosterlens.operators.enrich import MASTER_COLUMNS, MASTER_SQL
from rosterlens.operators.percentiles import exact_percentiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)

# Aggregates of a numeric column in its profile: short name, column of the profile.
MEASURES = (("n", "count"), ("m", "mean"), ("s", "std"), ("lo", "min"), ("hi", "max"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows_from_one(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode a one-row aggregate into one row per struct."""
    return df.select(F.inline(F.array(*structs)))


def table_row_counts(r: Roster) -> DataFrame:
    """One row, one column per roster table: its stored row count."""
    tagged = _union_all([df.select(F.lit(name).alias("t")) for name, df in r.tables().items()])
    return tagged.agg(*[F.count_if(F.col("t") == name).cast("long").alias(name) for name in ROSTER_TABLES])


def _master_rows(r: Roster) -> DataFrame:
    """The row count of ``master``, without joining its rows.

    Left joins keep every assignment, so only dimension keys with several rows
    add to the count. Those are few, if any, and meet the fact's keys alone.
    """
    per_role = r.role_benchmark.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    staff = r.staff.select("staff_id", "role").join(per_role, "role", "left")
    dimensions = {"staff_id": staff, "dept_id": r.department.withColumn("n", F.lit(1)), "date_id": r.dates.withColumn("n", F.lit(1))}
    rows, matches = r.shifts.select(*dimensions), F.lit(1).cast("long")
    for key, dimension in dimensions.items():
        repeated = dimension.groupBy(key).agg(F.sum(F.coalesce("n", F.lit(1))).alias(f"{key}_rows")).filter(F.col(f"{key}_rows") > 1)
        rows = rows.join(repeated, key, "left")
        matches = matches * F.coalesce(f"{key}_rows", F.lit(1))
    return rows.agg(F.coalesce(F.sum(matches), F.lit(0)).cast("long").alias("n_rows"))


def table_shapes(r: Roster) -> DataFrame:
    """Rows and columns of each roster table and of the joined view ``master``."""
    counts = {name: (df.agg(F.count(F.lit(1)).alias("n_rows")), len(df.columns)) for name, df in r.tables().items()}
    counts["master"] = (_master_rows(r), len(MASTER_COLUMNS))
    return _union_all(
        [rows.select(F.lit(name).alias("table_name"), "n_rows", F.lit(width).alias("n_columns")) for name, (rows, width) in counts.items()]
    )


def _null_counts_of(name: str, df: DataFrame) -> DataFrame:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    return _rows_from_one(
        agg,
        [
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for c in df.columns
        ],
    )


def _master_dimension_nulls(r: Roster) -> DataFrame:
    """NULL counts of the dimension columns of ``master`` without materialising the join.

    A dimension column of an assignment is NULL when its key finds no row or
    the matched row holds NULL, so the count is a sum, over the fact's key
    values, of rows per key. One grouping-sets aggregate counts the fact's
    rows per staff, department and date key in a single scan; each grain then
    meets only its own dimension.
    """
    per_key = r.shifts.groupingSets([["staff_id"], ["dept_id"], ["date_id"]], "staff_id", "dept_id", "date_id").agg(
        F.grouping_id("staff_id", "dept_id", "date_id").alias("gid"), F.count(F.lit(1)).alias("n")
    )
    staff_cols = [c for c in r.staff.columns if c != "staff_id"]
    bench_cols = [c for c in r.role_benchmark.columns if c != "role"]
    dept_cols = [c for c in r.department.columns if c != "dept_id"]
    date_cols = [c for c in r.dates.columns if c != "date_id"]
    joined = (
        per_key.join(r.staff, "staff_id", "left")
        .join(r.role_benchmark, "role", "left")
        .join(r.department, "dept_id", "left")
        .join(r.dates, "date_id", "left")
    )
    # grouping_id bits follow (staff_id, dept_id, date_id), set for keys aggregated away.
    grain_of = {"staff": 0b011, "dept": 0b101, "date": 0b110}
    cols = [(c, "staff") for c in staff_cols + bench_cols] + [(c, "dept") for c in dept_cols] + [
        (c, "date") for c in date_cols
    ]
    agg = joined.agg(
        *[
            F.coalesce(F.sum(F.when((F.col("gid") == grain_of[g]) & F.col(c).isNull(), F.col("n"))), F.lit(0))
            .cast("long")
            .alias(c)
            for c, g in cols
        ]
    )
    return _rows_from_one(
        agg,
        [
            F.struct(F.lit("master").alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for c, _ in cols
        ],
    )


def null_counts(r: Roster) -> DataFrame:
    """NULLs per column of each roster table and of the joined view ``master``."""
    per_table = {name: _null_counts_of(name, df) for name, df in r.tables().items()}
    fact_in_master = per_table["shifts"].withColumn("table_name", F.lit("master"))
    return _union_all(list(per_table.values()) + [fact_in_master, _master_dimension_nulls(r)])


def duplicate_row_count(r: Roster) -> DataFrame:
    """Whole-row copies beyond the first in each roster table; NULLs compare equal."""
    frames = []
    for name, df in r.tables().items():
        copies = spread(df, df.count(), *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")).select(
                F.lit(name).alias("table_name"), "duplicate_rows"
            )
        )
    return _union_all(frames)


def _orphan_count(src: DataFrame, col: str, dst: DataFrame, dst_col: str) -> DataFrame:
    """Referring rows whose value is NULL or matches no referenced key.

    The referring side is collapsed to rows per key value before the anti
    join, so only distinct key values meet the referenced table.
    """
    per_key = src.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    keys = dst.select(F.col(dst_col).alias(col)).distinct()
    return per_key.join(keys, col, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_count"))


def join_key_audit(r: Roster) -> DataFrame:
    """Per declared reference: key types on both sides and referring rows with no match."""
    tables = r.tables()
    frames = []
    for src, col, dst, dst_col in FOREIGN_KEYS:
        from_type = tables[src].schema[col].dataType.simpleString()
        to_type = tables[dst].schema[dst_col].dataType.simpleString()
        frames.append(
            _orphan_count(tables[src], col, tables[dst], dst_col).select(
                F.lit(f"{src}.{col}").alias("from_column"),
                F.lit(f"{dst}.{dst_col}").alias("to_column"),
                F.lit(from_type).alias("from_type"),
                F.lit(to_type).alias("to_type"),
                "orphan_count",
            )
        )
    return _union_all(frames)


def role_domains(r: Roster) -> DataFrame:
    """Distinct role values as stored in ``staff`` and in ``role_benchmark``."""
    return _union_all(
        [
            r.staff.select(F.lit("staff").alias("table_name"), "role").distinct(),
            r.role_benchmark.select(F.lit("role_benchmark").alias("table_name"), "role").distinct(),
        ]
    )


def _repeated_keys(name: str, df: DataFrame) -> DataFrame:
    """Non-NULL key values minus distinct ones; only the key is brought together."""
    key = PRIMARY_KEYS[name]
    values = spread(df.select(key).filter(F.col(key).isNotNull()), df.count(), key).groupBy(key).agg((F.count("*") - 1).alias("repeats"))
    return values.agg(F.coalesce(F.sum("repeats"), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), F.lit("repeated_key").alias("rule"), "violations"
    )


def constraint_violations(r: Roster) -> DataFrame:
    """Declared constraints as an audit: NULL and repeated keys, over-long text, repeated names."""
    frames = []
    for name, df in r.tables().items():
        checks: list[tuple[str, str, Column]] = []
        key = F.col(PRIMARY_KEYS[name])
        checks.append((PRIMARY_KEYS[name], "null_key", F.count_if(key.isNull())))
        for c in df.columns:
            if c in COLUMN_WIDTHS:
                checks.append((c, "too_long", F.count_if(F.length(c) > COLUMN_WIDTHS[c])))
        if name == "department":
            checks.append(("dept_name", "repeated_name", F.count("dept_name") - F.count_distinct("dept_name")))
        agg = df.agg(*[expr.cast("long").alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
        frames.append(
            _rows_from_one(
                agg,
                [
                    F.struct(
                        F.lit(name).alias("table_name"),
                        F.lit(col).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col(f"v{i}").alias("violations"),
                    )
                    for i, (col, rule, _) in enumerate(checks)
                ],
            )
        )
        frames.append(_repeated_keys(name, df))
    return _union_all(frames)


def orphan_shifts(r: Roster, keys: tuple[str, ...] = ("staff_id", "dept_id", "date_id")) -> DataFrame:
    """Assignments whose staff, department or date reference is NULL or matches no row.

    ``keys`` picks the references to check. The fact is read once: each
    reference is marked as known or not, and the failing ones become rows.
    """
    refs = [(c, dst, dst_col) for src, c, dst, dst_col in FOREIGN_KEYS if src == "shifts" and c in keys]
    tables = r.tables()
    marked, failing = r.distinct_shifts(*[c for c, _, _ in refs]), []
    for col, dst, dst_col in refs:
        known = tables[dst].select(F.col(dst_col).alias(col)).distinct().withColumn(f"{col}_known", F.lit(True))
        marked = marked.join(known, col, "left")
        reference = F.struct(F.lit(col).alias("key_column"), F.col(col).alias("key_value"))
        failing.append(F.when(F.col(f"{col}_known").isNull(), reference))
    rows = marked.select("shift_id", F.explode(F.array_compact(F.array(*failing))).alias("reference"))
    return rows.select("reference.key_column", "shift_id", "reference.key_value")


def dept_shift_counts(r: Roster) -> DataFrame:
    """Assignments per department name, absences included."""
    per_dept = r.distinct_shifts("dept_id").groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_dept.join(r.department.select("dept_id", "dept_name"), "dept_id")
        .groupBy("dept_name")
        .agg(F.sum("n").alias("shift_count"))
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """How often each column ``k`` holds each value ``v``, as text.

    Each reading task counts its values before they are shuffled. That would
    fill its memory with a large table's keys and names, so columns with very
    many values are brought together by value first.
    """
    rows, many = df.count(), set()
    if is_large(rows):
        kinds = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
        many = {c for c in columns if kinds[c] > TASK_ROWS}
    parts = []
    if few := [c for c in columns if c not in many]:
        cells = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in few])
        parts.append(df.select(F.inline(cells)).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")))
    for c in sorted(many):
        values = spread(df.select(F.col(c).cast("string").alias("v")), rows, "v").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parts.append(values.select(F.lit(c).alias("k"), "v", "n"))
    return _union_all(parts)


def describe_all(df: DataFrame) -> DataFrame:
    """Profile every column of a table, one row per column.

    Integer and decimal columns: non-NULL count, mean, sample standard
    deviation, min, max and quartiles interpolated linearly at p x (count-1).
    Other columns: count, number of distinct values, the most frequent value
    as text (smallest on a tie) and its frequency.

    Quartiles are exact however many distinct values a column has (see
    ``percentiles``). An empty table still gives one row per column.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    other = [f.name for f in df.schema.fields if f.name not in numeric]
    frames = []
    null_d = F.lit(None).cast("double")
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            x = F.col(c).cast("double")
            aggs += [
                F.count(c).alias(f"n{i}"),
                F.try_divide(F.sum(F.col(c)), F.count(c)).cast("double").alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
        measures = [
            F.struct(F.lit(c).alias("column_name"), *(F.col(f"{m}{i}").alias(name) for m, name in MEASURES)) for i, c in enumerate(numeric)
        ]
        spread = _rows_from_one(df.agg(*aggs), measures)
        quartiles = exact_percentiles(df, numeric, (0.25, 0.5, 0.75))
        frames.append(
            spread.join(quartiles, "column_name", "left").select(
                "column_name",
                "count",
                "mean",
                "std",
                "min",
                *(F.col("percentiles")[k].alias(q) for k, q in enumerate(("q25", "q50", "q75"))),
                "max",
                F.lit(None).cast("long").alias("unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("freq"),
            )
        )
    if other:
        counts = _value_counts(df, other)
        known = F.col("v").isNotNull()
        per_col = counts.groupBy("k").agg(
            F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("long").alias("count"),
            F.count_if(known).cast("long").alias("unique"),
            F.min_by(F.col("v"), F.when(known, F.struct((-F.col("n")).alias("neg"), F.col("v")))).alias("top"),
            F.max(F.when(known, F.col("n"))).cast("long").alias("freq"),
        )
        names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, other))).alias("k"))
        per_col = names.join(per_col, "k", "left").fillna(0, ["count", "unique"])
        frames.append(
            per_col.select(
                F.col("k").alias("column_name"),
                "count",
                null_d.alias("mean"),
                null_d.alias("std"),
                null_d.alias("min"),
                null_d.alias("q25"),
                null_d.alias("q50"),
                null_d.alias("q75"),
                null_d.alias("max"),
                F.when(F.col("count") > 0, F.col("unique")).alias("unique"),
                "top",
                "freq",
            )
        )
    return _union_all(frames)


TABLE_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM shifts)::BIGINT AS shifts, (SELECT count(*) FROM staff)::BIGINT AS staff,
       (SELECT count(*) FROM department)::BIGINT AS department, (SELECT count(*) FROM dates)::BIGINT AS dates,
       (SELECT count(*) FROM role_benchmark)::BIGINT AS role_benchmark
"""

ORPHAN_SHIFTS_SQL = """
WITH s AS (SELECT DISTINCT shift_id, staff_id, dept_id, date_id FROM shifts)
SELECT 'staff_id' AS key_column, shift_id, staff_id AS key_value FROM s
  WHERE staff_id IS NULL OR staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL
SELECT 'dept_id', shift_id, dept_id FROM s
  WHERE dept_id IS NULL OR dept_id NOT IN (SELECT dept_id FROM department WHERE dept_id IS NOT NULL)
UNION ALL
SELECT 'date_id', shift_id, date_id FROM s
  WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dates WHERE date_id IS NOT NULL)
"""

DEPT_SHIFT_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM shifts)
SELECT d.dept_name, count(*)::BIGINT AS shift_count
FROM s JOIN department d ON s.dept_id = d.dept_id GROUP BY d.dept_name
"""

ROLE_DOMAINS_SQL = """
SELECT DISTINCT 'staff' AS table_name, role FROM staff
UNION ALL
SELECT DISTINCT 'role_benchmark', role FROM role_benchmark
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT 'shifts' AS table_name, ((SELECT count(*) FROM shifts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shifts)))::BIGINT AS duplicate_rows
UNION ALL SELECT 'staff', ((SELECT count(*) FROM staff) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)))::BIGINT
UNION ALL SELECT 'department', ((SELECT count(*) FROM department) - (SELECT count(*) FROM (SELECT DISTINCT * FROM department)))::BIGINT
UNION ALL SELECT 'dates', ((SELECT count(*) FROM dates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dates)))::BIGINT
UNION ALL SELECT 'role_benchmark', ((SELECT count(*) FROM role_benchmark) - (SELECT count(*) FROM (SELECT DISTINCT * FROM role_benchmark)))::BIGINT
"""

JOIN_KEY_AUDIT_SQL = """
SELECT 'shifts.staff_id' AS from_column, 'staff.staff_id' AS to_column, 'string' AS from_type, 'string' AS to_type,
       (SELECT count(*) FROM shifts WHERE staff_id IS NULL OR staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL))::BIGINT AS orphan_count
UNION ALL
SELECT 'shifts.dept_id', 'department.dept_id', 'string', 'string',
       (SELECT count(*) FROM shifts WHERE dept_id IS NULL OR dept_id NOT IN (SELECT dept_id FROM department WHERE dept_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'shifts.date_id', 'dates.date_id', 'string', 'string',
       (SELECT count(*) FROM shifts WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dates WHERE date_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'staff.role', 'role_benchmark.role', 'string', 'string',
       (SELECT count(*) FROM staff WHERE role IS NULL OR role NOT IN (SELECT role FROM role_benchmark WHERE role IS NOT NULL))::BIGINT
"""


def _null_counts_sql() -> str:
    from rosterlens.model import SCHEMAS

    parts = []
    for name in ROSTER_TABLES:
        for c in SCHEMAS[name].names:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {name}")
    master_sql = MASTER_SQL_FOR_AUDIT
    for c in MASTER_COLUMNS:
        parts.append(f"SELECT 'master', '{c}', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM ({master_sql})")
    return "\nUNION ALL\n".join(parts)


def _constraint_sql() -> str:
    from rosterlens.model import SCHEMAS

    parts = []
    for name in ROSTER_TABLES:
        k = PRIMARY_KEYS[name]
        parts.append(f"SELECT '{name}' AS table_name, '{k}' AS column_name, 'null_key' AS rule, count(*) FILTER (WHERE {k} IS NULL)::BIGINT AS violations FROM {name}")
        parts.append(f"SELECT '{name}', '{k}', 'repeated_key', (count({k}) - count(DISTINCT {k}))::BIGINT FROM {name}")
        for c in SCHEMAS[name].names:
            if c in COLUMN_WIDTHS:
                parts.append(f"SELECT '{name}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > {COLUMN_WIDTHS[c]})::BIGINT FROM {name}")
    parts.append("SELECT 'department', 'dept_name', 'repeated_name', (count(dept_name) - count(DISTINCT dept_name))::BIGINT FROM department")
    return "\nUNION ALL\n".join(parts)


def _describe_sql(table: str) -> str:
    from rosterlens.model import SCHEMAS

    parts = []
    for f in SCHEMAS[table].fields:
        c = f.name
        if isinstance(f.dataType, NUMERIC):
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
                f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
                f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
                f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max, "
                f"NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM {table}"
            )
        else:
            v = f"lower({c}::VARCHAR)" if isinstance(f.dataType, T.BooleanType) else f"{c}::VARCHAR"
            parts.append(
                f"SELECT '{c}', count({c})::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
                f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
                f"CASE WHEN count({c}) > 0 THEN count(DISTINCT {c}) END::BIGINT, "
                f"(SELECT v FROM (SELECT {v} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1) "
                f"ORDER BY n DESC, v LIMIT 1), "
                f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c}))::BIGINT "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


MASTER_SQL_FOR_AUDIT = MASTER_SQL

NULL_COUNTS_SQL = _null_counts_sql()

CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

DESCRIBE_SHIFTS_SQL = _describe_sql("shifts")

TABLE_SHAPES_SQL = f"""
SELECT 'shifts' AS table_name, count(*)::BIGINT AS n_rows, 10 AS n_columns FROM shifts
UNION ALL SELECT 'staff', count(*)::BIGINT, 6 FROM staff
UNION ALL SELECT 'department', count(*)::BIGINT, 4 FROM department
UNION ALL SELECT 'dates', count(*)::BIGINT, 7 FROM dates
UNION ALL SELECT 'role_benchmark', count(*)::BIGINT, 4 FROM role_benchmark
UNION ALL SELECT 'master', count(*)::BIGINT, 27 FROM ({MASTER_SQL})
"""
