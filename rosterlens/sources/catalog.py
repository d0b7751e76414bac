"""Named storage: roster tables in a catalog database and as views for ad hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.model import Roster
from rosterlens.operators.staffing import staffing_actual
from rosterlens.plans.summary import dept_summary
from rosterlens.sources.storage import new_name


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def catalog_tables(r: Roster, database: str, folder: str) -> DataFrame:
    """Store the five tables under their names in ``database`` and read them back by name.

    The database is created if missing, with its default location under
    ``folder``. Each table's files are written to a subfolder of ``folder``
    with a name no earlier run has used, and registered there as an
    external table, so replacing an older table of the same name swaps only
    the catalog entry and leaves the older table's files in place. An older
    managed table, whose files a replacement would delete, first gets a new
    name that starts with its own. Returns (table_name, row_count) of what
    reads back.
    """
    spark = r.shifts.sparkSession
    db = _quoted(database)
    root = folder.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{database}.db'")
    counts = []
    for name, df in r.tables().items():
        table = f"{db}.{_quoted(name)}"
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {table} RENAME TO {db}.{_quoted(f'{name}_{new_name()}')}")
        df.write.mode("overwrite").format("parquet").option("path", f"{root}/tables/{name}-{new_name()}").saveAsTable(table)
        back = spark.table(table)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


VIEW_NAMES = ("shifts", "staff", "department", "dates", "role_benchmark", "staffing_actual", "dept_summary")


def sql_views(r: Roster) -> DataFrame:
    """Register the tables, slot counts and department summary as temporary views.

    Returns one row per view with its row count, queried through SQL.
    """
    spark = r.shifts.sparkSession
    for name, df in r.tables().items():
        df.createOrReplaceTempView(name)
    staffing_actual(r).createOrReplaceTempView("staffing_actual")
    dept_summary(r).createOrReplaceTempView("dept_summary")
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS n_rows FROM {v}" for v in VIEW_NAMES)
    )
