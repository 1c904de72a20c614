"""Parquet tables with atomic writes.

Data is stored in numbered ``slot-*`` directories, or segments. A write goes to an unused directory
and becomes visible only once a marker file commits it, so an interrupted write leaves the table
unchanged. Later writes overwrite obsolete segments, which keeps the number of directories small.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.schemas import TableSpec
from tillhouse.session import hadoop_path, glob_paths
from tillhouse.sources.tables import conform_to_schema, empty_dataframe


class Segment(NamedTuple):
    """A committed directory holding the rows of the writes numbered ``first`` to ``last``."""

    first: int
    last: int
    name: str


class SegmentedTable:
    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = spec.path_in(root)

    def sealed_slots(self) -> list[Segment]:
        """Return all committed segments, including obsolete ones, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/slot-*/_sealed-*")
        parsed_markers = (
            (marker.getName().split("-"), marker.getParent().getName())
            for marker in markers
        )
        return sorted(
            Segment(int(first), int(last), name)
            for (_, first, last), name in parsed_markers
        )

    def _fill(
        self, writer: DataFrameWriter, first: int, last: int, used: Collection[Segment]
    ) -> None:
        candidate_names = {f"slot-{index}" for index in range(len(used) + 1)}
        segment_path = (
            f"{self.path}/{min(candidate_names - {segment.name for segment in used})}"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            segment_path
        )
        self._seal(f"{segment_path}/_sealed-{first}-{last}")

    def _seal(self, marker_path: str) -> None:
        file_system, path = hadoop_path(self.spark, marker_path)
        file_system.create(path).close()

    def _read_folders(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.spec)
        return self.spark.read.schema(self.spec.schema).parquet(*paths)


class VersionedTable(SegmentedTable):
    """A table written as full snapshots. A version stays readable through the next two writes."""

    def read(self) -> DataFrame:
        if not (segments := self.sealed_slots()):
            raise FileNotFoundError(f"{self.path} has no complete edition")
        return self._read_folders(f"{self.path}/{segments[-1].name}")

    def read_before(self, version: int) -> DataFrame:
        """Read the latest snapshot before ``version``, or an empty DataFrame if there is none."""
        earlier_segments = [
            segment for segment in self.sealed_slots() if segment.last < version
        ]
        return self._read_folders(
            *[f"{self.path}/{segment.name}" for segment in earlier_segments[-1:]]
        )

    def replace_all(self, df: DataFrame) -> None:
        self.write(
            df, max((segment.last for segment in self.sealed_slots()), default=0) + 1
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless that version or a later one is already committed."""
        segments = self.sealed_slots()
        if not segments or segments[-1].last < version:
            self._fill(
                conform_to_schema(df, self.spec).write,
                version,
                version,
                used=segments[-2:],
            )
