"""Incremental mart updates from the four fact streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.operators.joins import semi_join, union_all
from tillhouse.plans.mart import (
    STORE_DAY_KEY,
    discount_entries,
    sale_entries,
    with_store_names,
)
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.schemas import (
    COUPONS,
    FACTS,
    HEADS,
    LINES,
    LONG,
    MART,
    STRING,
    TRAFFIC,
    TableSpec,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Tables
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.sinks import BatchLog, DayRanges, RunningTotalsTable

LOGGED_COLUMNS = {
    field.name: field.dataType
    for fact in (HEADS, LINES, COUPONS)
    for field in fact.schema
    if field.name not in ("sold_at", "received_at")
}
RECEIPT_FACTS = TableSpec(
    "receipt_facts",
    columns(fact=STRING, **LOGGED_COLUMNS),
    day_column="calday",
    arrival_column="bill_id",
)

RECEIPT_MEASURES = [
    "turnover",
    "items_sold",
    "receipts",
    "coupon_discount",
    "promo_items",
]
BOOKINGS = TableSpec(
    "receipt_bookings",
    columns(
        bill_id=LONG,
        **{n: MART.schema[n].dataType for n in STORE_DAY_KEY + RECEIPT_MEASURES},
    ),
    day_column="calday",
    arrival_column="bill_id",
)


class LiveMart(StreamJob):
    """Recomputes the receipts affected by each batch and applies the deltas to the mart.

    Aggregating only the batch's rows is not enough: a late header can match much older lines, and
    a late line can reprice a coupon. The job therefore logs both the facts and the deltas applied
    for each receipt (its bookings). It reuses the nightly job's transformations to keep the two
    marts consistent. All four streams feed one query, so the mart has a single writer.
    """

    inputs = FACTS

    def __init__(self, spark: SparkSession, root: str, dimensions: Tables):
        super().__init__(spark, root)
        self.dimensions = dimensions
        self.facts = BatchLog(spark, root, RECEIPT_FACTS)
        self.bookings = BatchLog(spark, root, BOOKINGS, _net_deltas)
        self.readings = BatchLog(spark, root, TRAFFIC.named("readings"))
        self.mart = RunningTotalsTable(
            spark, root, MART.with_columns(readings=LONG), self._mart_rows
        )

    def transform(self, streams: Tables) -> DataFrame:
        def read_tagged_stream(fact: TableSpec) -> DataFrame:
            dated_df = streams.read(fact).filter(all_not_null(fact.day_column))
            return dated_df.withColumn("fact", lit(fact.name))

        return union_all(*map(read_tagged_stream, FACTS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        receipts_df = batch_df.filter(all_not_null("bill_id"))
        readings_df = batch_df.filter(col("fact") == TRAFFIC.name)
        # The first batch has no history to look up.
        receipt_ranges, reading_ranges = (
            _look_back_ranges(batch_df) if batch_id else ([], [])
        )
        write_tasks = {
            "receipts": partial(
                self._book_receipts, receipts_df, batch_id, receipt_ranges
            ),
            "readings": partial(
                self.readings.write_unseen, readings_df, batch_id, reading_ranges
            ),
        }
        run_concurrently(self.spark, write_tasks)
        visits_df = self.readings.read_latest_batch().selectExpr(
            "visit_date AS calday", "store_code", "visitors AS traffic", "1 AS readings"
        )
        self.mart.add(union_all(self.bookings.read_latest_batch(), visits_df), batch_id)

    def result(self) -> DataFrame:
        return self.mart.read().select(MART.columns)

    def _book_receipts(
        self, incoming_df: DataFrame, batch_id: int, ranges: DayRanges
    ) -> None:
        self.facts.write(incoming_df, batch_id)
        new_facts_df = self.facts.read_latest_batch()
        reopened_df = self._reopened_receipts(new_facts_df, batch_id, ranges)
        reopened_ranges = self.facts.ranges_of(reopened_df) if ranges else []
        prior_facts_df, prior_bookings_df = (
            semi_join(
                log.read_near(reopened_ranges, before_batch=batch_id),
                reopened_df,
                RECEIPT_KEY,
            )
            for log in (self.facts, self.bookings)
        )
        facts_df = union_all(new_facts_df, self.staging.put(prior_facts_df, "earlier"))
        tables = self.dimensions.with_facts(partial(_filter_by_fact, facts_df))
        reversals_df = prior_bookings_df.withColumns(
            {name: -col(name) for name in RECEIPT_MEASURES}
        )
        entries_df = union_all(
            sale_entries(tables), discount_entries(tables), reversals_df
        )
        self.bookings.write(_net_deltas(entries_df), batch_id)

    def _reopened_receipts(
        self, new_df: DataFrame, batch_id: int, ranges: DayRanges
    ) -> DataFrame:
        """Return the few receipt keys in this batch that also appear in earlier batches."""
        prior_df = self.facts.read_near(ranges, before_batch=batch_id)
        prior_keys_df, new_keys_df = (
            df.select(RECEIPT_KEY).distinct() for df in (prior_df, new_df)
        )
        return self.staging.put(
            new_keys_df.join(prior_keys_df, RECEIPT_KEY), "reopened"
        )

    def _mart_rows(self, totals_df: DataFrame) -> DataFrame:
        active_days_df = totals_df.filter(
            "receipts > 0 OR promo_items > 0 OR readings > 0"
        )
        return with_store_names(active_days_df, self.dimensions.stores)


def _look_back_ranges(batch_df: DataFrame) -> tuple[DayRanges, DayRanges]:
    """Return per-day ranges of ``bill_id`` for receipts and of ``received_at`` for readings.

    Both are computed in one scan because Spark does not push filters down into a micro-batch.
    """
    bounds = [
        agg_fn(name) for name in ("bill_id", "received_at") for agg_fn in (F.min, F.max)
    ]
    daily_bounds = batch_df.groupBy("calday", "visit_date").agg(*bounds).collect()
    receipt_ranges, reading_ranges = [], []
    for (
        calday,
        visit_date,
        min_bill_id,
        max_bill_id,
        min_received_at,
        max_received_at,
    ) in daily_bounds:
        if visit_date is not None:
            reading_ranges.append((visit_date, min_received_at, max_received_at))
        elif min_bill_id is not None:
            receipt_ranges.append((calday, min_bill_id, max_bill_id))
    return receipt_ranges, reading_ranges


def _filter_by_fact(logged: DataFrame, fact: TableSpec) -> DataFrame:
    fact_cols = [name for name in fact.columns if name in LOGGED_COLUMNS]
    return logged.filter(col("fact") == fact.name).select(fact_cols)


def _net_deltas(entries: DataFrame) -> DataFrame:
    sum_exprs = [sum_or_zero(name).alias(name) for name in RECEIPT_MEASURES]
    has_changes = " OR ".join(f"{name} <> 0" for name in RECEIPT_MEASURES)
    return (
        entries.groupBy("bill_id", *STORE_DAY_KEY).agg(*sum_exprs).filter(has_changes)
    )
