"""Parquet tables that are updated by overwriting partitions.

Every replacement is a dynamic partition overwrite. Spark writes the new files to a hidden staging
directory and commits them only after all tasks succeed, so a failed write leaves the old data
readable, and a table can be overwritten by a query that reads from it. Plain Parquet has no
locking, so each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc
from pyspark.sql.types import StructField, StructType

from tillhouse.functions import null_safe_isin
from tillhouse.functions.clock import day_of
from tillhouse.functions.dates import DayLike, first_of_month, in_date_range
from tillhouse.schemas import DATE, STRING, TableSpec
from tillhouse.session import hadoop_path, glob_paths
from tillhouse.sources.tables import MONTH, conform_to_schema, empty_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A single-partition table that is overwritten in full."""

    partition = StructField("part", STRING)

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = spec.path_in(root)

    def partition_of_row(self) -> Column:
        return lit("all")

    def create(self) -> Self:
        """Create the table if it does not exist, and recover any interrupted commit."""
        empty_df = self._with_partition(empty_dataframe(self.spark, self.spec))
        empty_df.write.mode("ignore").partitionBy(self.partition.name).parquet(
            self.path
        )
        self._finish_interrupted_move()
        return self

    def has_partitions(self) -> bool:
        return bool(self._partition_folders())

    def read(self) -> DataFrame:
        return self._scan().drop(self.partition.name)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        return (
            self._scan()
            .filter(null_safe_isin(self.partition.name, partitions))
            .drop(self.partition.name)
        )

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values for the rows in ``df``."""
        return distinct_values(df, self.partition_of_row())

    def append(self, df: DataFrame) -> None:
        writer = self._with_partition(conform_to_schema(df, self.spec)).write.mode(
            "append"
        )
        writer.partitionBy(self.partition.name).parquet(self.path)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._replace(df, self._partition_folders())

    def replace_partitions(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        values = [NULL_PARTITION if value is None else value for value in partitions]
        self._replace(df, [f"{self.partition.name}={value}" for value in values])

    def _replace(self, df: DataFrame, folders: Collection[str]) -> None:
        """Overwrite partitions without a shuffle, sorting by day to enable data skipping.

        A dynamic overwrite leaves partitions with no incoming rows untouched. Those in ``folders``
        are detected by checking whether an old file still exists, and are then truncated.
        """
        file_system, _ = hadoop_path(self.spark, self.path)
        old_files = {folder: self._any_file(folder) for folder in folders}
        sort_columns = filter(None, [self.partition.name, self.spec.day_column])
        (
            self._with_partition(conform_to_schema(df, self.spec))
            .sortWithinPartitions(*sort_columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition.name)
            .parquet(self.path)
        )
        for folder, old_file in old_files.items():
            if old_file is not None and file_system.exists(old_file):
                empty_df = empty_dataframe(self.spark, self.spec)
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _finish_interrupted_move(self) -> None:
        """Recover partitions left in staging by an interrupted commit.

        Spark deletes an old partition just before moving the new one in. If the application was
        killed between those steps, the complete new partition is still in the staging directory.
        """
        for marker in self._matching(".spark-staging-*/_SUCCESS"):
            for staged_path in self._matching(
                f"{marker.getParent().getName()}/{self.partition.name}=*"
            ):
                file_system, target_path = hadoop_path(
                    self.spark, f"{self.path}/{staged_path.getName()}"
                )
                if not file_system.exists(target_path):
                    file_system.rename(staged_path, target_path)

    def _partition_folders(self) -> list[str]:
        return [
            folder.getName() for folder in self._matching(f"{self.partition.name}=*")
        ]

    def _any_file(self, folder: str) -> JavaObject | None:
        return next(self._matching(f"{folder}/[^_.]*"), None)

    def _matching(self, pattern: str) -> Iterator[JavaObject]:
        return glob_paths(self.spark, f"{self.path}/{pattern}")

    def _scan(self) -> DataFrame:
        schema = StructType([*self.spec.schema, self.partition])
        return self.spark.read.schema(schema).parquet(self.path)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition.name, self.partition_of_row())


class MonthlyTable(StoredTable):
    """A table partitioned by the month of its day column. Null dates have their own partition."""

    partition = StructField(MONTH, DATE)

    def partition_of_row(self) -> Column:
        return trunc(day_of(self.spec.day_column), "month")

    def partition_of_day(self, day: DayLike) -> date:
        return first_of_month(day)

    def read_between(
        self, start_date: DayLike | None = None, end_date: DayLike | None = None
    ) -> DataFrame:
        """Read the rows in a date range, with partition pruning. Both bounds are optional."""
        bounds = [
            None if day is None else self.partition_of_day(day)
            for day in (start_date, end_date)
        ]
        pruned_df = self._scan().filter(in_date_range(self.partition.name, *bounds))
        return pruned_df.filter(
            in_date_range(self.spec.day_column, start_date, end_date)
        ).drop(self.partition.name)

    def read_days(self, days: Collection[date]) -> DataFrame:
        df = self.read_partitions({self.partition_of_day(day) for day in days})
        return df.filter(null_safe_isin(self.spec.day_column, days))

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite ``days`` with the matching rows of ``df``, preserving all other days."""
        if not days:
            return
        partitions = {self.partition_of_day(day) for day in days}
        is_target_day = null_safe_isin(self.spec.day_column, days)
        retained_df = self.read_partitions(partitions).filter(
            ~is_target_day.eqNullSafe(True)
        )
        self.replace_partitions(
            self.compacted(retained_df.unionByName(df.filter(is_target_day))),
            partitions,
        )

    def compacted(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid small files. A large partition is still split across tasks."""
        partition_column = self.partition.name
        return (
            self._with_partition(df)
            .hint("rebalance", partition_column)
            .drop(partition_column)
        )


def distinct_values(df: DataFrame, column: Column) -> set:
    """Collect the distinct values of a low-cardinality column, such as a day or month."""
    return {row[0] for row in df.select(column).distinct().collect()}
