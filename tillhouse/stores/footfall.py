"""Hourly footfall metrics and door counter outage detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lit,
    min_by,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import rounded_percent, sum_or_zero
from tillhouse.functions.clock import day_of, hour_start
from tillhouse.operators.joins import union_all
from tillhouse.operators.series import consecutive_days_id
from tillhouse.scratch import checkpoint

FIT_ITERATIONS = 20
CHECKPOINT_EVERY = 4


def union_visits_and_sales(headers_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Union receipts and already deduplicated readings as ``store_code, time, receipts, visitors``."""
    return union_all(
        headers_df.select(
            "store_code", col("sold_at").alias("time"), lit(1).alias("receipts")
        ),
        readings_df.select("store_code", col("read_at").alias("time"), "visitors"),
    ).filter(all_not_null("store_code", "time"))


def conversion(grouped: GroupedData) -> DataFrame:
    totals_df = grouped.agg(
        sum_or_zero("receipts").alias("receipts"),
        sum_or_zero("visitors").alias("visitors"),
    )
    return with_conversion(totals_df)


def with_conversion(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "conversion_pct", rounded_percent("receipts", "visitors", 2)
    )


def conversion_by_hour_of_week(
    headers_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    return conversion(
        union_visits_and_sales(headers_df, traffic_df.distinct()).groupBy(
            "store_code",
            (weekday(day_of("time")) + 1).alias("weekday_no"),
            hour("time").alias("hour_of_day"),
        )
    )


def find_peak_traffic_hours(traffic_df: DataFrame) -> DataFrame:
    """Find the reading that ends the busiest 60-minute sliding window for each store and day.

    Visitors enter the window at their reading's timestamp and expire an hour later. Those expiring
    during a clock hour are exactly the ones in the window at its start, so each hour is summed
    independently in linear time. Partitioning by store and hour also limits skew from busy stores.
    """
    readings_df = (
        traffic_df.distinct()
        .filter(all_not_null("store_code", "read_at"))
        .filter("visitors >= 0")
    )
    events_df = readings_df.selectExpr(
        "store_code",
        "stack(2, read_at, visitors, 0L, read_at + INTERVAL 1 HOUR, NULL, visitors)"
        " AS (time, entering, leaving)",
    )
    deltas_df = events_df.groupBy("store_code", "time").agg(
        F.sum("entering").alias("entering"), F.sum("leaving").alias("leaving")
    )
    running_window = Window.partitionBy("store_code", "hour").orderBy("time")
    hour_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_change = zeroifnull("entering") - col("leaving")
    rolling_counts_df = deltas_df.withColumn("hour", hour_start("time")).withColumn(
        "load",
        F.sum("leaving").over(hour_window) + F.sum(net_change).over(running_window),
    )
    return (
        rolling_counts_df.filter(all_not_null("entering"))
        .groupBy("store_code", day_of("time").alias("read_day"))
        .agg(
            min_by("time", struct(-col("load"), "time")).alias("peak_end"),
            F.max("load").alias("peak_visitors"),
            F.sum("entering").alias("day_visitors"),
        )
    )


def find_counter_outages(mart_df: DataFrame) -> DataFrame:
    """Find periods of consecutive days on which a store had sales but no recorded visitors."""
    outage_days_df = mart_df.filter(
        "store_code IS NOT NULL AND receipts > 0 AND traffic <= 0"
    )
    return (
        outage_days_df.withColumn("run", consecutive_days_id("store_code"))
        .groupBy("store_code", "run")
        .agg(
            F.min("calday").alias("first_day"),
            F.max("calday").alias("last_day"),
            count("*").alias("day_count"),
            F.sum("receipts").alias("receipts"),
            F.sum("turnover").alias("turnover"),
        )
        .drop("run")
    )


def estimate_missing_traffic(
    mart_df: DataFrame, iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Impute traffic for days with sales but no visitor count, as store factor times day factor.

    The factors are fitted to the observed days by iterative proportional fitting. They are stored
    as columns on the store-day rows, so each iteration needs two windows and no join.
    """
    is_observed = col("traffic") > 0

    def fit_factor(fixed_factor: str, partition_column: str) -> Column:
        window = Window.partitionBy(partition_column)
        visitors = when(is_observed, col("traffic"))
        factors = when(is_observed, col(fixed_factor))
        return F.sum(visitors).over(window) / F.sum(factors).over(window)

    daily_df = mart_df.filter(
        all_not_null("store_code") & (is_observed | (col("receipts") > 0))
    ).select(
        "store_code", "calday", "receipts", "traffic", lit(1.0).alias("day_factor")
    )
    store_factor = fit_factor("day_factor", "store_code")
    day_factor = fit_factor("store_factor", "calday")
    for iteration in range(iterations):
        if iteration % CHECKPOINT_EVERY == 0:
            daily_df = checkpoint(daily_df)
        daily_df = daily_df.withColumn("store_factor", store_factor).withColumn(
            "day_factor", day_factor
        )
    estimate = (col("store_factor") * col("day_factor")).alias("estimated_traffic")
    return daily_df.filter(~is_observed).select(
        "store_code", "calday", "receipts", estimate
    )
