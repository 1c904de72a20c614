"""Orchestrate the nightly pipeline, from source extraction to reporting."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import (
    DayLike,
    days_between,
    first_of_month,
    first_of_next_month,
    in_month_of,
    in_date_range,
    in_date_ranges,
)
from tillhouse.jobs.loads import (
    Sources,
    reload_facts,
    reload_tables,
    set_bad_lines_aside,
)
from tillhouse.jobs.mart_loads import publish, rebuild_day, rebuild_days
from tillhouse.jobs.warehouse import Warehouse
from tillhouse.operators.diff import symmetric_difference
from tillhouse.operators.joins import union_all
from tillhouse.plans.report import report_by_store
from tillhouse.schemas import DATE, FACTS, HEADS, QUARANTINE, TableSpec, columns
from tillhouse.scratch import spool
from tillhouse.session import run_concurrently
from tillhouse.sources.slots import VersionedTable
from tillhouse.sources.stored import StoredTable, distinct_values
from tillhouse.sources.tables import Tables, empty_dataframe

log = logging.getLogger(__name__)

STALE_DAYS = TableSpec("mart_stale_days", columns(calday=DATE))
FEW_VOIDED_ROWS = 10


class DaysNotHeld(ValueError):
    """Raised when a reload would delete stored days that the sources no longer retain."""


def run_nightly_pipeline(
    warehouse: Warehouse, sources: Sources, serving: VersionedTable, run_date: DayLike
) -> DataFrame:
    """Load the tables, build and publish the day's mart, and return the month-to-date report."""
    log.info("%s", reload_tables(warehouse, sources, run_date))
    rebuild_day(warehouse.mart, warehouse, run_date)
    publish(warehouse.mart, serving)
    return report_by_store(serving.read(), first_of_month(run_date), run_date)


def refresh_changed_days(
    warehouse: Warehouse, sources: Sources, run_date: DayLike
) -> set[date]:
    """Reload the month's facts, rebuild the mart days whose facts changed, and return those days.

    Changes cannot be detected after the reload, so the stale days are persisted beforehand and
    cleared only once the mart is rebuilt. After an interruption, the next run picks them up.
    """
    incoming = _stage_month(warehouse, sources, run_date)
    stale_days_table = warehouse.table(STALE_DAYS)
    stale_days_table.append(
        _find_changed_days(warehouse, incoming, first_of_month(run_date))
    )
    reload_facts(warehouse, incoming, run_date, read_back=False)
    days = distinct_values(stale_days_table.read(), col("calday"))
    rebuild_days(warehouse.mart, warehouse, days)
    stale_days_table.replace_all(empty_dataframe(warehouse.spark, STALE_DAYS))
    return days


def catch_up(
    warehouse: Warehouse,
    sources: Sources,
    first: DayLike,
    last: DayLike,
    force: bool = False,
) -> int:
    """Load late-arriving rows and corrections for days in a closed month and rebuild their mart.

    Sources have limited retention, so a day emptied here could not be recovered. Unless ``force``
    is set, raises ``DaysNotHeld`` before any write if a day would lose most of its rows.
    Returns the number of quarantined coupon lines.
    """
    if not (days := days_between(first, last)):
        return 0

    def extract(fact: TableSpec) -> DataFrame:
        warehouse.monthly(fact).create()
        return spool(
            sources.expose(fact).filter(in_date_range(fact.day_column, first, last))
        )

    def reload(fact: TableSpec) -> None:
        warehouse.monthly(fact).replace_days(incoming[fact.name], days)

    incoming = run_concurrently(
        warehouse.spark, {fact.name: partial(extract, fact) for fact in FACTS}
    )
    expired_days = _find_expired_days(
        warehouse.between(first, last), Tables(lambda fact: incoming[fact.name])
    )
    if expired_days and not force:
        raise DaysNotHeld(
            f"the sources no longer hold {', '.join(map(str, expired_days))}"
        )
    rejected_count = set_bad_lines_aside(warehouse, sources)
    run_concurrently(
        warehouse.spark, {fact.name: partial(reload, fact) for fact in FACTS}
    )
    rebuild_days(warehouse.mart, warehouse, days)
    return rejected_count


def _find_expired_days(stored: Tables, incoming: Tables) -> list[date]:
    """Return the days that would lose over half their rows, in total or in any one fact table.

    A single table's loss counts only if it also exceeds ``FEW_VOIDED_ROWS``. A source's earliest
    date is not a reliable retention boundary, since one backdated row can fall long before it.
    """

    def tag_rows(tables: Tables, fact: TableSpec, side: str) -> DataFrame:
        day_col = col(fact.day_column).alias("day")
        fact_col = lit(fact.name).alias("fact")
        return tables.read(fact).select(day_col, fact_col, lit(1).alias(side))

    sides = {"stored": stored, "held": incoming}
    tagged_df = union_all(
        *[
            tag_rows(tables, fact, side)
            for side, tables in sides.items()
            for fact in FACTS
        ]
    )
    counts = tagged_df.rollup("day", "fact").agg(
        *[sum_or_zero(side).alias(side) for side in sides]
    )
    exceeds_tolerance = isnull("fact") | (col("stored") - col("held") > FEW_VOIDED_ROWS)
    expired_df = counts.filter(
        all_not_null("day") & (col("stored") > 2 * col("held")) & exceeds_tolerance
    )
    return sorted(distinct_values(expired_df, col("day")))


def _stage_month(warehouse: Warehouse, sources: Sources, run_date: DayLike) -> Tables:
    """Stage each source once so that change detection and the load see the same rows."""

    def get_staging_table(fact: TableSpec) -> StoredTable:
        return StoredTable(
            warehouse.spark, warehouse.root, fact.named(f"{fact.name}_staged")
        )

    def extract(fact: TableSpec) -> None:
        get_staging_table(fact).replace_all(
            sources.expose(fact).filter(in_month_of(fact.day_column, run_date))
        )

    tasks = {fact.name: partial(extract, fact) for fact in FACTS}
    tasks[QUARANTINE.name] = partial(set_bad_lines_aside, warehouse, sources)
    run_concurrently(warehouse.spark, tasks)
    return Tables(lambda fact: get_staging_table(fact).read())


def _find_changed_days(
    warehouse: Warehouse, incoming: Tables, month: date
) -> DataFrame:
    """Return the days in ``month`` on which any fact's distinct stored and incoming rows differ.

    One differing row marks a day as changed. New, late and voided receipts all show up in the
    headers, so those are compared first, and the other facts only on the remaining days.
    """

    def find_diff_days(fact: TableSpec, candidate_days: set[date]) -> DataFrame:
        stored_df = warehouse.monthly(fact).create().read_partitions([month])
        day_filter = in_date_ranges(fact.day_column, candidate_days)
        diff_df = symmetric_difference(
            stored_df.filter(day_filter), incoming.read(fact).filter(day_filter)
        )
        return diff_df.select(col(fact.day_column).alias("calday"))

    month_days = set(days_between(month, first_of_next_month(month))[:-1])
    changed_header_days = distinct_values(
        find_diff_days(HEADS, month_days), col("calday")
    )
    header_changes = warehouse.spark.range(1, numPartitions=1).select(
        explode(lit(sorted(changed_header_days)).cast("array<date>")).alias("calday")
    )
    other_changes = [
        find_diff_days(fact, month_days - changed_header_days)
        for fact in FACTS
        if fact != HEADS
    ]
    return union_all(header_changes, *other_changes).distinct()
