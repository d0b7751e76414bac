"""Roster data model: declared schemas, keys and the table bundle every report takes.

The roster is a star schema. ``shifts`` is the fact (one row per rostered
assignment, attended or not); ``staff``, ``department`` and ``dates`` are its
dimensions, and ``role_benchmark`` is a lookup reached through ``staff.role``.
Two change feeds sit beside it: ``staff_updates`` (payroll record changes) and
``shift_corrections`` (upserts and deletes against ``shifts``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterlens.functions.spread import spread

SHIFT_COLUMNS = (
    "shift_id",
    "staff_id",
    "dept_id",
    "date_id",
    "shift_date",
    "shift_type",
    "hours_worked",
    "overtime_hrs",
    "patients_attended",
    "absent_flag",
)

SHIFTS_SCHEMA = T.StructType(
    [
        T.StructField("shift_id", T.StringType()),
        T.StructField("staff_id", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("shift_date", T.DateType()),
        T.StructField("shift_type", T.StringType()),
        T.StructField("hours_worked", T.DecimalType(4, 1)),
        T.StructField("overtime_hrs", T.DecimalType(4, 1)),
        T.StructField("patients_attended", T.IntegerType()),
        T.StructField("absent_flag", T.BooleanType()),
    ]
)

STAFF_COLUMNS = ("staff_id", "staff_name", "role", "experience_yrs", "contract_type", "hourly_rate")

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("staff_id", T.StringType()),
        T.StructField("staff_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("experience_yrs", T.IntegerType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("hourly_rate", T.DecimalType(10, 2)),
    ]
)

DEPARTMENT_SCHEMA = T.StructType(
    [
        T.StructField("dept_id", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("required_staff_per_shift", T.IntegerType()),
        T.StructField("criticality", T.StringType()),
    ]
)

# full_date arrives as day-first text (dd-MM-yyyy); see enrich.parse_calendar_dates.
DATES_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.StringType()),
        T.StructField("full_date", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

ROLE_BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("max_patients_per_shift", T.IntegerType()),
        T.StructField("standard_shift_hrs", T.IntegerType()),
        T.StructField("overtime_threshold_hrs", T.IntegerType()),
    ]
)

STAFF_UPDATES_SCHEMA = T.StructType(
    list(STAFF_SCHEMA.fields)
    + [
        T.StructField("effective_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SHIFT_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("shift_id", T.StringType()),
        T.StructField("op", T.StringType()),
    ]
    + [f for f in SHIFTS_SCHEMA.fields if f.name != "shift_id"]
    + [T.StructField("recorded_at", T.TimestampType())]
)

ROSTER_TABLES = ("shifts", "staff", "department", "dates", "role_benchmark")

SCHEMAS = {
    "shifts": SHIFTS_SCHEMA,
    "staff": STAFF_SCHEMA,
    "department": DEPARTMENT_SCHEMA,
    "dates": DATES_SCHEMA,
    "role_benchmark": ROLE_BENCHMARK_SCHEMA,
    "staff_updates": STAFF_UPDATES_SCHEMA,
    "shift_corrections": SHIFT_CORRECTIONS_SCHEMA,
}

# Declared primary key of each roster table.
PRIMARY_KEYS = {
    "shifts": "shift_id",
    "staff": "staff_id",
    "department": "dept_id",
    "dates": "date_id",
    "role_benchmark": "role",
}

# Declared references: (from table, from column, to table, to column).
FOREIGN_KEYS = (
    ("shifts", "staff_id", "staff", "staff_id"),
    ("shifts", "dept_id", "department", "dept_id"),
    ("shifts", "date_id", "dates", "date_id"),
    ("staff", "role", "role_benchmark", "role"),
)

# Declared text widths in characters.
COLUMN_WIDTHS = {
    "shift_id": 10,
    "staff_id": 10,
    "dept_id": 10,
    "date_id": 15,
    "staff_name": 100,
    "role": 20,
    "contract_type": 20,
    "dept_name": 50,
    "criticality": 10,
    "shift_type": 10,
}


def table_path(root: str, name: str) -> str:
    """Location of one stored table under a roster folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under its declared column types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Roster:
    """The five roster tables as lazy DataFrames.

    ``shifts_distinct`` says the fact is already free of re-sent copies (for
    example a curated table written by ``sources.curate.load_curated``).
    Reports then skip their deduplication shuffle, the most expensive step
    over a raw fact table.
    """

    shifts: DataFrame
    staff: DataFrame
    department: DataFrame
    dates: DataFrame
    role_benchmark: DataFrame
    shifts_distinct: bool = False

    @classmethod
    def load(cls, spark: SparkSession, root: str, shifts_distinct: bool = False) -> Roster:
        """Read the stored roster tables found under ``root``."""
        return cls(
            *(read_table(spark, root, name) for name in ROSTER_TABLES),
            shifts_distinct=shifts_distinct,
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ROSTER_TABLES}

    def with_shifts(self, shifts: DataFrame, shifts_distinct: bool = False) -> Roster:
        return replace(self, shifts=shifts, shifts_distinct=shifts_distinct)

    @cached_property
    def shift_rows(self) -> int:
        """Stored rows of the fact, copies included; for Parquet tables Spark takes it from the files' footers."""
        return self.shifts.count()

    def distinct_shifts(self, *columns: str, where=None, by: tuple[str, ...] = ("shift_id",)) -> DataFrame:
        """The fact with re-sent copies counted once, projected to ``columns``.

        Rows that share a shift_id are exact copies, so deduplicating the
        projection ``(shift_id, *columns)`` keeps exactly one copy of every
        assignment while shuffling only the columns a report reads. ``where``
        is applied before the shuffle (copies agree on every column, so a row
        filter commutes with deduplication) and reaches the Parquet scan.
        In a large fact, rows with equal ``by`` columns share a partition of
        bounded size.
        """
        cols = ["shift_id"] + [c for c in columns if c != "shift_id"]
        df = self.shifts if where is None else self.shifts.filter(where)
        df = df.select(*cols)
        return df if self.shifts_distinct else spread(df, self.shift_rows, *by).distinct()
