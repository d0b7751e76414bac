"""Stored tables that stay current by key while changes keep arriving.

A table is a folder. ``parts/`` holds the rows: one part with the whole table
and one for each later set of changes. ``log/`` lists the parts in epochs; the
newest epoch is the current table. Every change adds its part first and its
log entry after that, so a reader always finds a whole table at the same
place, and a writer that stops part way leaves nothing that counts. When an
epoch has many parts, they are merged into one that opens the next epoch.

For each key the row that is last in the table's order wins. A change that is
applied twice, or after a later one, therefore alters nothing. Nothing stored
is replaced or removed; parts of past epochs can go once nobody reads them. A
table has one writer at a time.

Epoch 0 opens with the rows that a table starts from as they are, copies
included; every later epoch opens with one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.spread import spread
from rosterlens.sources.storage import new_name, write_table

#: Parts of an epoch before they are merged into one.
MERGE_AFTER = 16


@dataclass(frozen=True)
class KeyedTable:
    """The table in ``folder`` with one row per ``key``: the last by ``order``, NULL first."""

    spark: SparkSession
    folder: str
    key: tuple[str, ...]
    order: tuple[str, ...]

    def _epoch(self) -> tuple[int, list[str]]:
        """The newest epoch and the names of its parts; -1 and none before the first write."""
        try:
            log = self.spark.read.schema("epoch long, part string").parquet(f"{self.folder}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, []
        newest = log.groupBy("epoch").agg(F.collect_set("part").alias("parts")).orderBy(F.desc("epoch")).first()
        return newest["epoch"], newest["parts"]

    def _last(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.key]
        ranked = F.max(F.struct(*self.order, *(c for c in others if c not in self.order))).alias("last")
        return rows.groupBy(*self.key).agg(ranked).select(*self.key, *(F.col("last")[c].alias(c) for c in others))

    def _write(self, rows: DataFrame, epoch: int) -> None:
        part = new_name()
        write_table(rows, f"{self.folder}/parts/{part}")
        entry = self.spark.createDataFrame([(epoch, part)], "epoch long, part string").coalesce(1)
        entry.write.mode("append").parquet(f"{self.folder}/log")

    def _rows(self, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/parts/{part}" for part in parts))

    def exists(self) -> bool:
        return self._epoch()[0] >= 0

    def current(self) -> DataFrame:
        """The table as of the last completed change."""
        epoch, parts = self._epoch()
        rows = self._rows(parts)
        return rows if epoch > 0 and len(parts) == 1 else self._last(spread(rows, rows.count(), *self.key))

    def start(self, rows: DataFrame) -> None:
        """Begin a new table with ``rows``, stored as they are; readers bring keys together."""
        self._write(rows, 0)

    def append(self, changes: DataFrame) -> None:
        """Apply changes by storing only them; readers meet them on top of the table."""
        epoch, parts = self._epoch()
        if len(parts) < MERGE_AFTER:
            self._write(self._last(changes), max(epoch, 0))
        else:
            self.merge(changes)

    def merge(self, changes: DataFrame) -> None:
        """Apply changes and store the whole table anew."""
        epoch, parts = self._epoch()
        stored = self._rows(parts) if parts else changes
        rows = stored.unionByName(changes) if parts else changes
        self._write(self._last(spread(rows, stored.count(), *self.key)), max(epoch, 0) + 1)
