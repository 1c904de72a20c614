"""Base classes and file sources for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import TableSpec
from tillhouse.scratch import Staging
from tillhouse.session import changed_settings
from tillhouse.sources.delimited import with_source_metadata
from tillhouse.sources.tables import Tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    The tables record batch IDs that are only valid for the query's checkpoint, so the tables and
    checkpoint share one ``root`` and must be retained or deleted together.
    """

    inputs: ClassVar[tuple[TableSpec, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = Staging(spark)

    @abstractmethod
    def transform(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent if the latest batch is retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, streams: Tables, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, with trigger interval ``every`` or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class StatefulJob(StreamJob):
    """A job that uses Spark's state store. ``state_partitions`` cannot change after the first run."""

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        super().__init__(spark, root)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def start(self, streams: Tables, every: str | None = None) -> StreamingQuery:
        # These cannot be set as writer options; the query copies them from the session on startup.
        settings = {
            **self.settings,
            "spark.sql.shuffle.partitions": str(self.state_partitions),
        }
        with changed_settings(self.spark, settings):
            return super().start(streams, every)


def read_inbox(spark: SparkSession, folder: str, **options: str) -> Tables:
    """Stream existing and new files from ``<folder>/<table>.parquet`` for each table."""

    def read_stream(spec: TableSpec) -> DataFrame:
        reader = spark.readStream.schema(spec.schema).options(
            recursiveFileLookup="true", **options
        )
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.parquet(spec.named(f"{{{spec.name}}}").path_in(folder))

    return Tables(read_stream)


def read_text_inbox(spark: SparkSession, folder: str, **options: str) -> Tables:
    """Stream delimited files from ``folder`` as raw text for the job to parse."""
    return Tables(
        lambda _: with_source_metadata(spark.readStream.options(**options).text(folder))
    )
