"""Access to the tables stored under a warehouse root folder."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_format, lit

from tillhouse.functions.arithmetic import sum_money
from tillhouse.functions.dates import DayLike
from tillhouse.operators.joins import union_all
from tillhouse.schemas import (
    DATE,
    DIMENSIONS,
    FACTS,
    LINES,
    MART,
    QUARANTINE,
    TRAFFIC,
    TableSpec,
)
from tillhouse.scratch import create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.stored import MonthlyTable, StoredTable
from tillhouse.sources.tables import Tables

ALL_TABLES = FACTS + DIMENSIONS
CONTROL_TOTAL_COLUMNS = {LINES.name: "amount", TRAFFIC.name: "visitors"}


class Warehouse(Tables):
    """Writable tables, with monthly partition pruning when facts are filtered by date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(lambda spec: self.table(spec).read())
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``, partitioned by month if it has a date column."""
        return (
            self.monthly(spec)
            if spec.day_column
            else StoredTable(self.spark, self.root, spec)
        )

    def monthly(self, spec: TableSpec) -> MonthlyTable:
        return MonthlyTable(self.spark, self.root, spec)

    @property
    def mart(self) -> MonthlyTable:
        return self.monthly(MART)

    @property
    def quarantine(self) -> StoredTable:
        """The table of coupon file lines rejected by the latest load."""
        return self.table(QUARANTINE)

    def create(self) -> Warehouse:
        """Create the four fact and three dimension tables if missing, preserving existing rows."""
        run_concurrently(
            self.spark, {spec.name: self.table(spec).create for spec in ALL_TABLES}
        )
        return self

    def between(self, start_date: DayLike | None, end_date: DayLike | None) -> Tables:
        return self.with_facts(
            lambda fact: self.monthly(fact).read_between(start_date, end_date)
        )

    def on_days(self, days: Collection[date]) -> Tables:
        return self.with_facts(lambda fact: self.monthly(fact).read_days(days))

    def summary(self, specs: Sequence[TableSpec] = ALL_TABLES) -> DataFrame:
        """Return the row count, day count and control total for each table and load period."""
        daily_df = union_all(*[self._daily_counts(spec) for spec in specs])
        period = coalesce(date_format("day", "yyyy-MM"), "period_without_day")
        return daily_df.groupBy("table_name", period.alias("load_period")).agg(
            F.sum("row_count").alias("row_count"),
            count("day").alias("day_count"),
            sum_money("control_total").alias("control_total"),
        )

    def _daily_counts(self, spec: TableSpec) -> DataFrame:
        day = col(spec.day_column) if spec.day_column else lit(None).cast(DATE)
        grouped = self.read(spec).groupBy(
            lit(spec.name).alias("table_name"),
            lit("undated" if spec.day_column else "all").alias("period_without_day"),
            day.alias("day"),
        )
        return grouped.agg(
            count("*").alias("row_count"),
            sum_money(CONTROL_TOTAL_COLUMNS.get(spec.name, lit(0))).alias(
                "control_total"
            ),
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
