"""Keep the assignment table current from a stream of correction messages.

Every micro-batch adds its messages to the maintained assignment table, which
readers find whole and up to date at one place after each batch. The stream's
checkpoint records which input has been consumed, so a restart loses no
message. The table keeps the winning message per shift (latest
``recorded_at``, then larger ``correction_id``), so a batch replayed after a
failure changes nothing, and a message recorded before the current winner but
delivered later never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlens.model import SHIFT_CORRECTIONS_SCHEMA
from rosterlens.plans.corrections import VALUE_COLUMNS, as_messages, shifts_table


def start_corrections_stream(
    messages: DataFrame, shifts: DataFrame, folder: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start applying a streaming DataFrame of messages to the maintained table in ``folder``.

    A new table starts from ``shifts``; an existing one is resumed, with the
    stream's checkpoint beside it. With ``available_now`` the query processes
    what has arrived and stops; otherwise it runs on a ``processing_time``
    trigger. Read the table with ``plans.corrections.current_shifts``.
    """
    table = shifts_table(messages.sparkSession, f"{folder}/shifts")
    if not table.exists():
        table.start(as_messages(shifts))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.select("shift_id", "recorded_at", "correction_id", "op", *VALUE_COLUMNS))

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_corrections_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Correction messages arriving as Parquet files at ``path``, a folder or a pattern, read as a stream."""
    reader = spark.readStream.schema(SHIFT_CORRECTIONS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
