"""Where jobs write: a shared folder every executor can reach, taken from the session.

Jobs that store tables (curated loads, merged corrections, record history,
streaming state) write under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage. Each run takes a fresh subfolder,
and nothing already stored is replaced or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_name() -> str:
    """A name no earlier run has used."""
    return uuid.uuid4().hex


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared work folder."""
    return f"{shared_dir(spark)}/rosterlens/{name}-{new_name()}"


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as Parquet at a new ``path``; an existing path is an error, never replaced.

    Spark's output commit makes each write all-or-nothing for readers of a
    finished table. A run that stops part way is rerun into a new folder, so
    the rerun yields the same table and the abandoned folder is never read.
    """
    df.write.mode("errorifexists").parquet(path)


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches only itself.

    A file stream lists what a plain path contains, so it cannot read a table
    that is a single file; a matched pattern may be a file or a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
