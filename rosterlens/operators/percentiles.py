"""Exact percentiles of columns with any number of distinct values.

Spark's own ``percentile`` keeps a column's distinct values in the memory of
one task. Here each value is counted, the counts are sorted in ranges over
many tasks, and the running total finds the values at the wanted places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.sources.storage import run_dir, write_table


def exact_percentiles(df: DataFrame, columns: Sequence[str], points: Sequence[float]) -> DataFrame:
    """One row per column with ``column_name`` and ``percentiles``, an array in the order of ``points``.

    Each is interpolated linearly between the sorted non-NULL values at place
    point x (count - 1). A column without values has no row. Copies of a value
    collapse to one count before anything is shuffled; the sorted counts are
    written once to the shared work folder. Only the few ranges that hold a
    wanted place are then looked through value by value.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns))
    counts = df.select(F.inline(cells)).filter("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    ordered = counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id())
    path = run_dir(df.sparkSession, "value_counts")
    write_table(ordered, path)
    counts = df.sparkSession.read.schema(ordered.schema).parquet(path)

    column = Window.partitionBy("column_name")
    ranges = counts.groupBy("column_name", "range").agg(F.sum("n").alias("held"))
    ranges = ranges.select(
        "column_name",
        "range",
        "held",
        (F.sum("held").over(column.orderBy("range")) - F.col("held")).alias("before"),
        (F.sum("held").over(column) - 1).alias("last"),
    )
    places = [F.col("last") * float(p) for p in points]
    wanted = F.array(*(edge(place).cast("long") for place in places for edge in (F.floor, F.ceil)))
    ranges = ranges.withColumn("wanted", F.filter(wanted, lambda at: (at >= F.col("before")) & (at < F.col("before") + F.col("held"))))
    near = counts.join(ranges.filter(F.size("wanted") > 0), ["column_name", "range"])
    end = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "range").orderBy("value"))
    near = near.withColumn("end", end).withColumn("start", F.col("end") - F.col("n"))

    def value_at(place):
        return F.max(F.when((place >= F.col("start")) & (place < F.col("end")), F.col("value")))

    found = near.groupBy("column_name", "last").agg(
        *(edge_value.alias(f"{side}{k}") for k, p in enumerate(places) for side, edge_value in (("low", value_at(F.floor(p))), ("high", value_at(F.ceil(p)))))
    )
    between = [F.col(f"low{k}") + (F.col(f"high{k}") - F.col(f"low{k}")) * (p - F.floor(p)) for k, p in enumerate(places)]
    return found.select("column_name", F.array(*between).alias("percentiles"))
