"""Sorting a report for display: ranked department reports and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import sql_round_ratio
from rosterlens.operators.staffing import STAFFING_GAP_SQL


def dept_ranking(report: DataFrame, metric: str, highlight: Sequence[str] | DataFrame = ()) -> DataFrame:
    """A one-row-per-department report sorted on ``metric`` descending, with a highlight flag.

    ``highlighted`` is true where dept_name exactly equals a listed name;
    ``highlight`` is a list of names or a DataFrame with a dept_name column
    (for example the departments of one criticality). NULL metrics sort last;
    ties go to the smaller dept_name.
    """
    if isinstance(highlight, DataFrame):
        names = highlight.select("dept_name").distinct().withColumn("_hl", F.lit(True))
        flagged = report.join(names, "dept_name", "left").withColumn(
            "highlighted", F.coalesce(F.col("_hl"), F.lit(False))
        ).select(*report.columns, "highlighted")
    else:
        flag = F.col("dept_name").isin(list(highlight)) if highlight else F.lit(False)
        flagged = report.withColumn("highlighted", F.coalesce(flag, F.lit(False)))
    return flagged.orderBy(F.desc_nulls_last(metric), F.asc_nulls_last("dept_name"))


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows under a caller-named order (Spark tables have no row order)."""
    return df.orderBy(*order_by).limit(n)


PREVIEW_SHIFTS_SQL = "SELECT * FROM shifts ORDER BY shift_id LIMIT 5"

DEPT_RANKING_SQL = """
WITH u AS (SELECT dept_name, sum(staffing_gap) AS s, count(staffing_gap) AS c FROM ({gap}) GROUP BY dept_name)
SELECT dept_name, {avg} AS avg_staffing_gap,
       dept_name IN (SELECT dept_name FROM department WHERE criticality = 'High') AS highlighted
FROM u ORDER BY avg_staffing_gap DESC NULLS LAST, dept_name
""".format(gap=STAFFING_GAP_SQL, avg=sql_round_ratio("s", "c", 1))
