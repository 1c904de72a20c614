"""Standalone queries for each intermediate step between the fact tables and the report.

Used for single-measure charts and for tracing a reported value back to its source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tillhouse.defaults import FIRST_REPORTED_DAY, LAST_REPORTED_DAY, RUN_DATE
from tillhouse.functions.arithmetic import sum_money, amount_per_unit, safe_divide
from tillhouse.functions.clock import day_of
from tillhouse.functions.dates import DayLike, day_series, in_month_of, month_start
from tillhouse.plans import mart, report, sales
from tillhouse.plans.pricing import priced_coupons
from tillhouse.plans.queries import store_report
from tillhouse.sources.tables import read_folder


def source_lines_of_month(
    spark: SparkSession, folder: str, day: DayLike = RUN_DATE
) -> DataFrame:
    """Return the source receipt lines that the monthly load for ``day`` would ingest."""
    return (
        read_folder(spark, folder).external().lines.filter(in_month_of("calday", day))
    )


def lines_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return sale lines with the store and sale timestamp from their receipt header."""
    return sales.sale_lines(read_folder(spark, folder))


def line_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's unit price, using the same rounding as coupon pricing."""
    unit_price = amount_per_unit("amount", "qty").alias("unit_price")
    return read_folder(spark, folder).lines.select("bill_id", "line_no", unit_price)


def coupons_with_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced coupon with its promotion terms and the line used to price it."""
    coupons = priced_coupons(read_folder(spark, folder))
    return coupons.select(
        "coupon_id", "kind", "discount_value", "qty", "amount", "discount"
    )


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate turnover, items and receipts by store and day."""
    return mart.sum_by_store_day(mart.sale_entries(read_folder(spark, folder)))


def daily_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate coupon discounts and discounted items by store and day."""
    return mart.sum_by_store_day(mart.discount_entries(read_folder(spark, folder)))


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate visitor counts by store and day."""
    return mart.sum_by_store_day(mart.traffic_entries(read_folder(spark, folder)))


def daily_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, discounts and visitors per store and day, filling missing measures with 0."""
    return mart.store_days(read_folder(spark, folder))


def daily_sales_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with the store name, null for stores missing from the stores table."""
    return mart.with_store_names(
        daily_sales(spark, folder), read_folder(spark, folder).stores
    )


def daily_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily net turnover and unrounded ratios, which do not average to the report ratios."""
    return daily_measures(spark, folder).select(
        *mart.STORE_DAY_KEY,
        (col("turnover") - col("coupon_discount")).alias("net_turnover"),
        safe_divide("items_sold", "receipts").alias("items_per_receipt"),
        safe_divide(col("receipts") * 100, "traffic").alias("conversion_pct"),
    )


def monthly_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count and total amount per month, the granularity of storage and reloads."""
    by_month = read_folder(spark, folder).lines.groupBy(month_start())
    return by_month.agg(
        count("*").alias("line_count"), sum_money("amount").alias("amount")
    )


def receipts_by_till_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipts by business date and sale timestamp date, which can differ."""
    by_day = read_folder(spark, folder).heads.groupBy(
        "calday", day_of("sold_at").alias("till_day")
    )
    return by_day.agg(count("*").alias("receipts"))


def store_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date spine the mart should cover, from each store's first receipt to its last."""
    days = day_series(F.min("calday"), F.max("calday")).alias("days")
    stores = read_folder(spark, folder).heads.groupBy("store_code").agg(days)
    return stores.select("store_code", explode("days").alias("calday"))


def mart_between(
    spark: SparkSession,
    folder: str,
    start_date: DayLike | None = FIRST_REPORTED_DAY,
    end_date: DayLike | None = LAST_REPORTED_DAY,
) -> DataFrame:
    """Return the mart rows for a date range. Fact rows outside the range are never read."""
    return mart.build_mart(read_folder(spark, folder).between(start_date, end_date))


def mart_from(
    spark: SparkSession, folder: str, start_date: DayLike = FIRST_REPORTED_DAY
) -> DataFrame:
    """Return the mart rows from ``start_date`` onward, with no upper bound."""
    return mart_between(spark, folder, start_date, None)


def mart_until(
    spark: SparkSession, folder: str, end_date: DayLike = LAST_REPORTED_DAY
) -> DataFrame:
    """Return the mart rows up to ``end_date``, with no lower bound."""
    return mart_between(spark, folder, None, end_date)


def reported_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Count mart days by store code and name, the report's grouping key."""
    by_store = mart.read_or_build_mart(spark, folder).groupBy(report.STORE_COLUMNS)
    return by_store.agg(count("*").alias("day_count"))


def reported_stores_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported stores in report order: by code, then by name, nulls last."""
    return reported_stores(spark, folder).orderBy(report.store_order())


def labelled_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store report with display labels as column names."""
    return report.with_labels(store_report(spark, folder))


def turnover_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's turnover before coupon discounts."""
    return _measure_by_store(spark, folder, "turnover")


def coupon_discount_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's total coupon discount."""
    return _measure_by_store(spark, folder, "coupon_discount")


def net_turnover_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's turnover after coupon discounts."""
    return _measure_by_store(spark, folder, "net_turnover")


def items_sold_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's units sold, net of returns."""
    return _measure_by_store(spark, folder, "items_sold")


def receipts_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's count of receipts with at least one line."""
    return _measure_by_store(spark, folder, "receipts")


def traffic_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's visitor count."""
    return _measure_by_store(spark, folder, "traffic")


def promo_items_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's units sold with a coupon."""
    return _measure_by_store(spark, folder, "promo_items")


def promo_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's percentage of units sold with a coupon."""
    return _measure_by_store(spark, folder, "promo_share_pct")


def items_per_receipt_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's average basket size in units."""
    return _measure_by_store(spark, folder, "items_per_receipt")


def conversion_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's conversion rate, in receipts per 100 visitors."""
    return _measure_by_store(spark, folder, "conversion_pct")


def avg_receipt_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's average receipt value before discounts."""
    return _measure_by_store(spark, folder, "avg_receipt")


def revenue_per_visitor_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's turnover per visitor before discounts."""
    return _measure_by_store(spark, folder, "revenue_per_visitor")


def _measure_by_store(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    """Return a single report measure per store. The optimizer prunes unused aggregates."""
    by_store = mart.read_or_build_mart(spark, folder).groupBy(report.STORE_COLUMNS)
    return report.aggregate_measures(by_store).select(*report.STORE_COLUMNS, measure)
