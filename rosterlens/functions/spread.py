"""Enough tasks for large tables, however few shuffle partitions a session has."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task brings together in memory.
TASK_ROWS = 500_000


def is_large(rows: int) -> bool:
    """Whether ``rows`` are too many for one task to hold comfortably."""
    return rows > 5 * TASK_ROWS


def spread(df: DataFrame, rows: int, *keys: str, direct: bool = True) -> DataFrame:
    """``df``, which has about ``rows`` rows, with rows of equal ``keys`` in one partition of bounded size.

    Groupings, windows and joins by these keys then need no further shuffle.
    Without this, each task's share of a shuffle grows with the table, and so
    do the rows that a reading task collects before it. Small tables stay as
    they are.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a reading
    task passes its rows straight on to files; beyond, it collects them in
    memory first. More partitions are made only when those would be too large,
    or without ``direct``, for steps that hold their rows several times.
    """
    if not is_large(rows):
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = -(-rows // TASK_ROWS)
    most = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if direct and most > 0 and not is_large(-(-rows // most)):
        tasks = min(tasks, most)
    return df.repartition(max(least, tasks), *keys)
