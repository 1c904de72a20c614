"""JDBC reader for relational sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillhouse.functions.dates import (
    DayLike,
    first_of_month,
    first_of_next_month,
    in_month_of,
)
from tillhouse.schemas import TableSpec
from tillhouse.sources.tables import conform_to_schema


@dataclass(frozen=True)
class Database:
    """A JDBC source with a URL, extra reader options (e.g. credentials) and a connection count."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
        """Read a full source table and conform it to the schema of ``spec``."""
        return self._read_in_ranges(spark, table, spec, where="")

    def read_month(
        self, spark: SparkSession, table: str, spec: TableSpec, day_in_month: DayLike
    ) -> DataFrame:
        """Read one month of a fact table, pushing the date filter down to the database."""
        day_column = f'"{spec.day_column}"'
        start = first_of_month(day_in_month)
        end = first_of_next_month(day_in_month)
        where = (
            f"WHERE {day_column} >= {{d '{start}'}} AND {day_column} < {{d '{end}'}}"
        )
        df = self._read_in_ranges(spark, table, spec, where)
        return df.filter(in_month_of(spec.day_column, day_in_month))

    def extract(
        self, spark: SparkSession, spec: TableSpec, run_date: DayLike
    ) -> DataFrame:
        """Extract table ``spec.name``: the month of ``run_date`` for facts, otherwise all rows."""
        if spec.day_column:
            return self.read_month(spark, spec.name, spec, run_date)
        return self.read(spark, spec.name, spec)

    def _read_in_ranges(
        self, spark: SparkSession, table: str, spec: TableSpec, where: str
    ) -> DataFrame:
        """Read a table, range-partitioning facts across connections by ID, or by date if keyless.

        The outer partitions are unbounded and the first includes nulls, so the bounds only affect
        load balancing: no rows are lost if the table changes after the bounds query. Days with the
        most extreme IDs are trimmed from the bounds so an outlier cannot cause partition skew.
        """
        reader = self._reader(spark).option("dbtable", table)
        if spec.day_column:
            column = spec.key[0] if spec.key else spec.day_column
            bounds_query = f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table} {where}'
            bounds_reader = self._reader(spark).option(
                "query", f'{bounds_query} GROUP BY "{spec.day_column}"'
            )
            if daily_bounds := bounds_reader.load().dropna().collect():
                lower_bounds, upper_bounds = map(sorted, zip(*daily_bounds))
                trim_count = (len(daily_bounds) + 12) // 16
                reader = reader.options(
                    partitionColumn=column,
                    lowerBound=str(lower_bounds[trim_count]),
                    upperBound=str(upper_bounds[-1 - trim_count]),
                    numPartitions=self.connections,
                )
        return conform_to_schema(reader.load(), spec)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options, "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").option("url", self.url).options(**options)
