"""Discount calculation for redeemed coupons.

A coupon discounts one unit on the lowest-numbered line of its receipt that sells its product.
Identical coupon rows are duplicate deliveries of one redemption and are deduplicated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, min_by, when

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import amount_per_unit
from tillhouse.operators.joins import lookup_non_null
from tillhouse.sources.tables import Tables

RECEIPT_PRODUCT_KEY = ["bill_id", "calday", "product_id"]
PROMO_PRODUCT_KEY = ["promo_id", "product_id"]
PRICED_KINDS = ("fixed", "percent")


def coupon_discount() -> Column:
    """Return the discount: a rouble amount capped at unit price, or a percentage of unit price."""
    discount_value = col("discount_value")
    kind = col("kind")
    fixed_discount = least(discount_value, amount_per_unit("amount", "qty"))
    percent_discount = amount_per_unit(
        col("amount") * discount_value * lit(Decimal("0.01")), "qty"
    )
    return when(kind == "fixed", fixed_discount).when(
        kind == "percent", percent_discount
    )


def with_promo_terms(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the discount value, dates and kind for each promotion and product, null if unmatched.

    The dimensions are joined separately because Spark has size estimates for each but not for
    their join, and would otherwise fall back to shuffling ``df`` by promotion.
    """
    promos = tables.promos.drop("promo_name").withColumn("has_promotion", lit(True))
    with_promos = df.join(promos, PROMO_PRODUCT_KEY, "left")
    return with_promos.join(tables.promo_types, "promo_type_id", "left")


def promoted_lines(tables: Tables) -> DataFrame:
    """Return lines whose product has a promotion, as only these can be discounted."""
    return tables.lines.join(tables.promos, "product_id", "left_semi")


def coupon_lines(lines: DataFrame) -> DataFrame:
    """Return the line a coupon would discount for each receipt and product.

    Reducing to one line before joining coupons avoids fan-out when a product repeats on a receipt.
    """
    eligible_lines = lines.filter(all_not_null(*RECEIPT_PRODUCT_KEY) & (col("qty") > 0))
    return eligible_lines.groupBy(RECEIPT_PRODUCT_KEY).agg(
        F.min("line_no").alias("line_no"),
        min_by("qty", "line_no").alias("qty"),
        min_by("amount", "line_no").alias("amount"),
    )


def priced_coupons(tables: Tables) -> DataFrame:
    """Return coupons with their matched line, promotion terms and calculated ``discount``.

    Coupons that cannot be priced are silently dropped, so that one bad record cannot fail the
    nightly mart build.
    """
    coupons = tables.coupons.filter(all_not_null(*RECEIPT_PRODUCT_KEY, "promo_id"))
    valid_coupons = with_promo_terms(coupons.distinct(), tables).filter(
        col("kind").isin(*PRICED_KINDS) & all_not_null("discount_value")
    )
    lines = coupon_lines(promoted_lines(tables)).filter(all_not_null("amount"))
    matched = lookup_non_null(valid_coupons, lines, RECEIPT_PRODUCT_KEY)
    return matched.withColumn("discount", coupon_discount())
