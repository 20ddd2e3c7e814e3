"""Shared storage for intermediate tables that every executor can read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagwright.config import checkpoint_root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path for one run below the folder in spark.checkpoint.dir."""
    return f"{checkpoint_root(spark)}/tagwright-llm/{purpose}-{uuid.uuid4().hex}"


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, path: str, arrow_rows: int | None = None) -> DataFrame:
    """Write `frame` as Parquet to `path` and read it back.

    The shuffle files of the write are dropped as soon as it ends, since later stages read
    the table. Otherwise they would stay on the executors' disks until the driver collects
    garbage. `arrow_rows` limits the rows that Python workers get at once while this table
    is computed, for rows that are large.
    """
    spark = frame.sparkSession
    schema = frame.schema
    before = {key: spark.conf.get(key) for key in (ARROW_ROWS, SHUFFLE_CLEANUP)}
    try:
        spark.conf.set(ARROW_ROWS, str(arrow_rows or before[ARROW_ROWS]))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        frame.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(schema).parquet(path)


def stored(frame: DataFrame, purpose: str, arrow_rows: int | None = None) -> DataFrame:
    """Write `frame` to a fresh folder on shared storage and read it back.

    This cuts the lineage: when an executor is lost, later stages read the files
    again instead of repeating the work, and a table that is used several times
    is computed once.
    """
    return written(frame, shared_folder(frame.sparkSession, purpose), arrow_rows)
