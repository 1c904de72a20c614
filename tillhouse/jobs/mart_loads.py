"""Jobs that rebuild, backfill and publish the daily mart."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from tillhouse.functions.dates import DayLike, days_between, first_of_month, to_day
from tillhouse.plans.mart import build_mart
from tillhouse.schemas import DATE, INT, MART, TableSpec, columns
from tillhouse.sources.slots import VersionedTable
from tillhouse.sources.stored import MonthlyTable, StoredTable, distinct_values
from tillhouse.sources.tables import Tables

BACKFILL_PROGRESS = TableSpec(
    "backfill_progress", columns(calday=DATE, finished_in_run=INT), key=("calday",)
)


def rebuild_all(mart: MonthlyTable, tables: Tables) -> None:
    mart.create().replace_all(build_mart(tables))


def rebuild_days(mart: MonthlyTable, tables: Tables, days: Collection[date]) -> None:
    """Rebuild all the given mart days with a single query plan and a single write."""
    if days:
        mart.create().replace_days(build_mart(tables.on_days(days)), days)


def rebuild_day(mart: MonthlyTable, tables: Tables, day: DayLike) -> None:
    rebuild_days(mart, tables, [to_day(day)])


def backfill(mart: MonthlyTable, tables: Tables, first: DayLike, last: DayLike) -> None:
    """Rebuild every day from ``first`` to ``last`` inclusive. A reversed range is a no-op."""
    rebuild_days(mart, tables, days_between(first, last))


class BackfillProgress:
    """Persistent record of a backfill's completed days and the run that completed each one."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, BACKFILL_PROGRESS).create()

    def finished_days(self) -> set[date]:
        return distinct_values(self.table.read(), col("calday"))

    def next_run(self) -> int:
        return (
            self.table.read().agg(zeroifnull(F.max("finished_in_run")) + 1).first()[0]
        )

    def record(self, days: list[date], run_number: int) -> None:
        finished_df = self.table.spark.range(1).select(
            explode(lit(days)).alias("calday"), lit(run_number).alias("finished_in_run")
        )
        self.table.append(finished_df)


def resume_backfill(
    mart: MonthlyTable,
    tables: Tables,
    progress: BackfillProgress,
    first: DayLike,
    last: DayLike,
    batch_key: Callable[[date], Hashable] = first_of_month,
) -> None:
    """Backfill the days in the range that are not yet recorded in ``progress``.

    Consecutive days with the same ``batch_key`` are written and then recorded as one batch. The
    default is one batch per month, matching the mart's partitioning. A batch that was written but
    not recorded is overwritten by the next run.
    """
    finished_days = progress.finished_days()
    run_number = progress.next_run()
    pending_days = [
        day for day in days_between(first, last) if day not in finished_days
    ]
    for _, batch in groupby(pending_days, batch_key):
        days = list(batch)
        rebuild_days(mart, tables, days)
        progress.record(days, run_number)


def get_backfill_status(mart: MonthlyTable, progress: BackfillProgress) -> DataFrame:
    """Return each completed day with its run number and mart totals."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("turnover", "coupon_discount", "traffic")
    ]
    daily_totals = (
        mart.read().groupBy("calday").agg(count("*").alias("store_rows"), *sum_exprs)
    )
    return progress.table.read().join(daily_totals, "calday", "left").fillna(0)


def get_serving_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the serving table for dashboards. Readers always see one complete version."""
    return VersionedTable(spark, root, MART)


def publish(mart: MonthlyTable, serving: VersionedTable) -> None:
    """Overwrite the serving table with the full stored mart."""
    serving.replace_all(mart.read())
