"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.sources.storage import run_dir, write_table


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers 8 MB of a table at a time: by number of rows, long texts would fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    Later steps then start from files, so a lost executor costs its running
    tasks only, and Spark knows the table's true size when it plans joins.
    """
    bound_batches(df.sparkSession)
    path = run_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_anew(df: DataFrame) -> DataFrame:
    """Spread the rows of an aggregate evenly before a join on its key.

    The join then shuffles both of its sides itself, which lets adaptive
    execution split the other side's hot keys over several tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
