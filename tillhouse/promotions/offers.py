"""Offers: purchases of a product during an active promotion, with or without a coupon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import safe_divide
from tillhouse.operators.joins import union_all
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.sources.tables import Tables

OFFER_KEY = ["promo_id", "bill_id", "product_id", "calday"]


def is_promotion_active(day_col: str = "calday") -> Column:
    """Check whether a day is within the promotion's date range. Null bounds are open-ended."""
    return col(day_col).between(
        coalesce("starts_on", day_col), coalesce("ends_on", day_col)
    )


def with_promotion_count(product_days: DataFrame, promos: DataFrame) -> DataFrame:
    """Add the count of active ``promotions`` to each distinct product and day."""
    periods = promos.select(
        col("product_id").alias("promoted_id"), "starts_on", "ends_on"
    )
    join_condition = (col("product_id") == col("promoted_id")) & is_promotion_active()
    joined = product_days.join(periods, join_condition, "left")
    return joined.groupBy(product_days.columns).agg(
        count("promoted_id").alias("promotions")
    )


def offers(tables: Tables) -> DataFrame:
    """Return one row per promotion, receipt and product, with the receipt's store.

    ``taken`` flags coupon use. ``line_count`` counts the receipt's sale lines for the product.
    """
    periods = tables.promos.select("promo_id", "product_id", "starts_on", "ends_on")
    lines = (
        tables.lines.filter("qty > 0")
        .join(periods, "product_id")
        .filter(is_promotion_active())
    )
    purchases = (
        union_all(
            lines.select(*OFFER_KEY, "qty"),
            tables.coupons.select(*OFFER_KEY, "coupon_id"),
        )
        .groupBy(OFFER_KEY)
        .agg(count("qty").alias("line_count"), (count("coupon_id") > 0).alias("taken"))
        .filter("line_count > 0")
    )
    headers = tables.heads.select(*RECEIPT_KEY, "store_code").filter(
        all_not_null("store_code")
    )
    return purchases.join(headers, RECEIPT_KEY)


def take_up(tables: Tables) -> DataFrame:
    """Return the share of offers redeemed with a coupon, per promotion and store."""
    return (
        offers(tables)
        .groupBy("promo_id", "store_code")
        .agg(count("*").alias("offers"), count_if("taken").alias("taken"))
        .withColumn("take_up", safe_divide("taken", "offers"))
    )
