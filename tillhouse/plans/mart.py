"""Data mart of sales, coupon discounts and traffic at store-day grain.

Store codes are matched exactly and null codes form their own group, so no revenue is dropped
because of invalid codes. Each day depends only on its own facts and can be rebuilt independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import DayLike, in_date_range
from tillhouse.operators.joins import union_all
from tillhouse.plans.pricing import priced_coupons
from tillhouse.plans.sales import receipt_totals
from tillhouse.schemas import MART
from tillhouse.sources.slots import VersionedTable
from tillhouse.sources.stored import MonthlyTable
from tillhouse.sources.tables import Tables, read_folder

STORE_DAY_KEY = list(MART.key)


def sale_entries(tables: Tables) -> DataFrame:
    """Return each receipt's sales measures, keyed by store and day."""
    return receipt_totals(tables).select(
        *STORE_DAY_KEY,
        "bill_id",
        col("amount").alias("turnover"),
        col("items").alias("items_sold"),
        lit(1).alias("receipts"),
    )


def discount_entries(tables: Tables) -> DataFrame:
    """Return each priced coupon's discount measures, keyed by the coupon's own store and day."""
    return priced_coupons(tables).select(
        *STORE_DAY_KEY,
        "bill_id",
        col("discount").alias("coupon_discount"),
        lit(1).alias("promo_items"),
    )


def traffic_entries(tables: Tables) -> DataFrame:
    """Return deduplicated door-counter readings, keyed by store and day."""
    return tables.traffic.distinct().select(
        col("visit_date").alias("calday"),
        "store_code",
        col("visitors").alias("traffic"),
    )


def sum_by_store_day(*entries: DataFrame) -> DataFrame:
    """Union the entries and sum them by store and day. Measures with no values default to 0."""
    dated_entries = union_all(*entries).filter(all_not_null("calday"))
    measure_fields = [
        f
        for f in MART.schema
        if f.name in dated_entries.columns and f.name not in STORE_DAY_KEY
    ]
    return dated_entries.groupBy(STORE_DAY_KEY).agg(
        *[
            sum_or_zero(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        ]
    )


def store_days(tables: Tables) -> DataFrame:
    """Build the mart without store names."""
    return sum_by_store_day(
        sale_entries(tables), discount_entries(tables), traffic_entries(tables)
    )


def sales_and_traffic(tables: Tables) -> DataFrame:
    """Aggregate sales and traffic by store and day, skipping coupon pricing."""
    return sum_by_store_day(sale_entries(tables), traffic_entries(tables))


def with_store_names(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``store_name`` from the store dimension, null for unmatched store codes."""
    return df.join(stores, "store_code", "left")


def build_mart(tables: Tables) -> DataFrame:
    return with_store_names(store_days(tables), tables.stores).select(MART.columns)


def read_stored_mart(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> DataFrame | None:
    """Read the mart from the serving copy or warehouse in ``folder``; return None if absent."""
    if (versioned_table := VersionedTable(spark, folder, MART)).sealed_slots():
        return versioned_table.read().filter(in_date_range("calday", first, last))
    monthly_table = MonthlyTable(spark, folder, MART)
    return (
        monthly_table.read_between(first, last)
        if monthly_table.has_partitions()
        else None
    )


def read_or_build_mart(
    spark: SparkSession,
    folder: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
    build: Callable[[Tables], DataFrame] = build_mart,
) -> DataFrame:
    """Read the stored mart for a date range, falling back to ``build`` on the fact tables."""
    stored_mart = read_stored_mart(spark, folder, first, last)
    return (
        build(read_folder(spark, folder).between(first, last))
        if stored_mart is None
        else stored_mart
    )
