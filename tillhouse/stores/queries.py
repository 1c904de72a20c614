"""Store analyses over a folder of Parquet tables, using the materialized mart when available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.mart import (
    read_or_build_mart,
    sale_entries,
    sales_and_traffic,
    store_days,
    sum_by_store_day,
)
from tillhouse.sources.tables import read_folder
from tillhouse.stores import footfall, trends


def report_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's net turnover, coupon discounts and traffic week over week."""
    return trends.weekly_change(read_or_build_mart(spark, folder, build=store_days))


def report_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's gap-filled daily series with month-to-date totals and 7-day conversion."""
    return trends.running_totals(read_or_build_mart(spark, folder, build=store_days))


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores monthly by net turnover and by conversion, with the change in turnover rank."""
    return trends.monthly_ranking(read_or_build_mart(spark, folder, build=store_days))


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each store's like-for-like growth into traffic, conversion and average receipt."""
    return trends.like_for_like(
        read_or_build_mart(spark, folder, build=sales_and_traffic)
    )


def store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a store's turnover is an outlier for that weekday."""
    daily_df = read_or_build_mart(
        spark, folder, build=lambda tables: sum_by_store_day(sale_entries(tables))
    )
    return trends.turnover_anomalies(daily_df.filter("receipts > 0"))


def hourly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return visitors, receipts and conversion by store, weekday and hour, for staff planning."""
    tables = read_folder(spark, folder)
    return footfall.conversion_by_hour_of_week(tables.heads, tables.traffic)


def peak_traffic_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find the busiest 60-minute window for each store and day."""
    return footfall.find_peak_traffic_hours(read_folder(spark, folder).traffic)


def counter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive days with sales but no visitors, which distort a store's conversion rate."""
    return footfall.find_counter_outages(
        read_or_build_mart(spark, folder, build=sales_and_traffic)
    )


def traffic_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute visitor counts for the days on which a store's counters failed."""
    return footfall.estimate_missing_traffic(
        read_or_build_mart(spark, folder, build=sales_and_traffic)
    )
