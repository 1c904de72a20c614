"""Queries that run each streaming job over all available data in a folder of Parquet tables.

Each query writes the job's tables to a scratch folder and returns its main output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.tables import Tables, read_folder
from tillhouse.streaming.coupons import CodeReuseAlerts, CouponFileIngest, PromoSpend
from tillhouse.streaming.footfall import HourlyTraffic, SlidingConversion
from tillhouse.streaming.job import StreamJob, read_inbox
from tillhouse.streaming.mart import LiveMart
from tillhouse.streaming.receipts import LateReceipts, ReceiptTotals, TradingSessions
from tillhouse.streaming.replay import replay

BYTES_PER_BATCH = str(256 * 2**30)


def stream_coupon_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated rows from the coupon files."""
    return _run_until_caught_up(spark, folder, CouponFileIngest)


def stream_promo_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return priced and unpriced coupon counts and their cost per promotion and day."""
    return _run_until_caught_up(spark, folder, PromoSpend, read_folder(spark, folder))


def stream_code_reuse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each repeat redemption of a single-use code."""
    return _run_until_caught_up(spark, folder, CodeReuseAlerts)


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly visitor counts per store, handling late and duplicate readings."""
    return _run_until_caught_up(spark, folder, HourlyTraffic)


def stream_sliding_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion rate per store in three-hour windows sliding hourly."""
    return _run_until_caught_up(spark, folder, SlidingConversion)


def stream_receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipt totals from the separate header and line streams."""
    return _run_until_caught_up(spark, folder, ReceiptTotals)


def stream_trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions of continuous sales per store, which show opening hours and downtime."""
    return _run_until_caught_up(spark, folder, TradingSessions)


def stream_late_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts that exceeded the lateness threshold relative to their store's latest sale."""
    return _run_with_replay(spark, folder, LateReceipts)


def stream_mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store-by-day mart built from the four fact streams."""
    return _run_with_replay(spark, folder, LiveMart, read_folder(spark, folder))


def _run_until_caught_up(
    spark: SparkSession, folder: str, job_type: type[StreamJob], *static_tables: Tables
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"), *static_tables)
    job.start(
        read_inbox(spark, folder, maxBytesPerTrigger=BYTES_PER_BATCH)
    ).awaitTermination()
    return job.result()


def _run_with_replay(
    spark: SparkSession, folder: str, job_type: type[StreamJob], *static_tables: Tables
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"), *static_tables)
    replay(job, read_folder(spark, folder), inbox=f"{job.root}/inbox")
    return job.result()
