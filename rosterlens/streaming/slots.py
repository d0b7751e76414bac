"""Present headcount per department slot, maintained while assignments arrive as a stream.

Re-sent copies are dropped by a streaming deduplication on ``shift_id``
(its state holds the ids seen so far, in the RocksDB state store, which
keeps them on disk). Present rows are joined to the fixed department
table and counted per slot in a streaming aggregate whose state is one row
per slot. In update mode each micro-batch emits only the slots it changed,
with their new headcount; these go into the maintained slot table, which keeps
each slot's headcount of the latest batch and which readers find whole and up
to date at one place after every batch. The checkpoint makes a restart resume
without losing or double counting rows, and a replayed batch only repeats
headcounts it already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlens.model import SHIFTS_SCHEMA
from rosterlens.sources.keyed_table import KeyedTable

SLOT_COLUMNS = ("dept_id", "dept_name", "shift_date", "shift_type", "required_staff_per_shift")


def slot_counts(assignments: DataFrame, department: DataFrame) -> DataFrame:
    """Streaming slot headcounts: distinct present assignments per department slot."""
    present = (
        assignments.filter(~F.col("absent_flag"))
        .select("shift_id", "dept_id", "shift_date", "shift_type")
        .dropDuplicates(["shift_id"])
    )
    dept = department.select("dept_id", "dept_name", "required_staff_per_shift")
    return present.join(dept, "dept_id").groupBy(*SLOT_COLUMNS).agg(F.count(F.lit(1)).alias("actual_staff"))


def slots_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """The maintained slot table: per slot, the headcount written by the latest batch."""
    return KeyedTable(spark, f"{state_dir}/slots", SLOT_COLUMNS, ("batch_id",))


def start_slot_stream(
    assignments: DataFrame,
    department: DataFrame,
    state_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the slot table under ``state_dir`` from a streaming DataFrame of assignments."""
    spark = assignments.sparkSession
    table = slots_table(spark, state_dir)
    if not table.exists():  # readers find an empty table before the first batch lands
        counts = slot_counts(assignments, department).schema
        table.merge(spark.createDataFrame([], counts).withColumn("batch_id", F.lit(-1).cast("long")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    writer = (
        slot_counts(assignments, department)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:  # a query keeps the settings it was started with
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def read_slots(spark: SparkSession, state_dir: str) -> DataFrame:
    """The slot table as of the last finished batch."""
    return slots_table(spark, state_dir).current().select(*SLOT_COLUMNS, "actual_staff")


def read_assignment_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Assignments arriving as Parquet files at ``path``, a folder or a pattern, read as a stream."""
    reader = spark.readStream.schema(SHIFTS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
