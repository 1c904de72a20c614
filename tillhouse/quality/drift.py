"""Checks for source-to-warehouse drift and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, last_day, lit, when

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.clock import (
    hours,
    start_of_day,
    minute_interval,
    seconds_between,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.quantiles import percentile_of, cumulative_counts
from tillhouse.plans.mart import STORE_DAY_KEY, sales_and_traffic
from tillhouse.schemas import MART
from tillhouse.sources.tables import Tables

COMPARED_MEASURES = ("turnover", "receipts", "traffic")


def store_day_drift(stored: Tables, source: Tables) -> DataFrame:
    """Return store-days whose turnover, receipts or traffic differ between warehouse and source."""
    sides = {"stored": sales_and_traffic(stored), "source": sales_and_traffic(source)}
    combined = union_all(
        *[df.withColumn("side", lit(side)) for side, df in sides.items()]
    )
    comparison = combined.groupBy(STORE_DAY_KEY).agg(
        *[
            sum_or_zero(when(col("side") == side, col(measure)))
            .cast(MART.schema[measure].dataType)
            .alias(f"{side}_{measure}")
            for measure in COMPARED_MEASURES
            for side in sides
        ]
    )
    return comparison.filter(
        " OR ".join(f"stored_{m} <> source_{m}" for m in COMPARED_MEASURES)
    )


def receipt_delays(headers: DataFrame) -> DataFrame:
    """Return arrival delays in seconds and counts of receipts that missed their load, by store."""
    valid_headers = headers.filter(all_not_null("store_code", "calday", "sold_at"))
    delay_distribution = cumulative_counts(
        valid_headers.withColumn("delay", seconds_between("sold_at", "received_at")),
        ["store_code"],
        "delay",
        count_if(_missed_nightly_load(col("calday"))).alias("missed_night"),
        count_if(_missed_nightly_load(last_day("calday"))).alias("missed_month"),
    )
    return delay_distribution.groupBy("store_code").agg(
        F.sum("occurrences").alias("receipts"),
        F.sum("missed_night").alias("missed_night"),
        F.sum("missed_month").alias("missed_month"),
        percentile_of("delay", 50).alias("median_delay"),
        percentile_of("delay", 99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def _missed_nightly_load(day: Column) -> Column:
    """Check whether a row arrived at or after 23:50 on ``day``, when the nightly load starts."""
    return col("received_at") >= start_of_day(day) + hours(23) + minute_interval(50)
