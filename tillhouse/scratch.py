"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import hadoop_path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column pruning.
    """
    return Staging(rows.sparkSession).put(rows, "rows")


class Staging:
    """Named staging tables for recurring jobs. Each batch overwrites the previous copy."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = create_scratch_folder(spark, "staging")

    def put(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder
