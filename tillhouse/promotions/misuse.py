"""Coupon misuse detection: invalid redemptions, stacking, code reuse and sharing rings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_money, sum_or_zero
from tillhouse.functions.codes import has_code, normalize_code
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    selective_semi_join,
    lookup,
    lookup_non_null,
    union_all,
)
from tillhouse.plans.pricing import (
    PRICED_KINDS,
    RECEIPT_PRODUCT_KEY,
    coupon_lines,
    priced_coupons,
    promoted_lines,
    with_promo_terms,
)
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.promotions.offers import is_promotion_active
from tillhouse.schemas import LINES
from tillhouse.scratch import spool
from tillhouse.sources.tables import Tables

PRICED_DESPITE = ("outside_period", "no_receipt", "other_store")


def validate_coupons(tables: Tables) -> DataFrame:
    """Deduplicate coupons and set ``reason`` to the first failed check, or null if all pass."""
    headers = tables.heads.select(
        *RECEIPT_KEY, col("store_code").alias("head_store"), lit(True).alias("has_head")
    )
    coupons = with_promo_terms(tables.coupons.distinct(), tables)
    lines = coupon_lines(tables.lines)
    joined = lookup_non_null(coupons, lines, RECEIPT_PRODUCT_KEY, "left").join(
        headers, RECEIPT_KEY, "left"
    )
    reason = (
        when(~all_not_null(*RECEIPT_PRODUCT_KEY, "promo_id"), "incomplete")
        .when(isnull("line_no"), "no_line")
        .when(isnull("has_promotion"), "no_promotion")
        .when(isnull("kind") | ~col("kind").isin(*PRICED_KINDS), "unknown_kind")
        .when(isnull("amount") | isnull("discount_value"), "no_value")
        .when(~is_promotion_active(), "outside_period")
        .when(isnull("has_head"), "no_receipt")
        .when(~col("store_code").eqNullSafe(col("head_store")), "other_store")
    )
    return joined.withColumn("reason", reason)


def find_irregular_coupons(tables: Tables) -> DataFrame:
    """Return coupons that fail validation, flagging those that the mart still prices."""
    is_priced = col("reason").isin(*PRICED_DESPITE).alias("priced")
    invalid = validate_coupons(tables).filter(all_not_null("reason"))
    return invalid.select(
        "coupon_id", "calday", "store_code", "promo_id", "reason", is_priced
    )


def find_stacked_coupons(tables: Tables) -> DataFrame:
    """Find receipt products with more priced coupons than units, net of that receipt's returns."""
    lines = spool(
        selective_semi_join(promoted_lines(tables), tables.coupons, RECEIPT_PRODUCT_KEY)
    )
    promo_totals = (
        priced_coupons(tables.replacing(LINES, lines))
        .groupBy(*RECEIPT_PRODUCT_KEY, "promo_id")
        .agg(count("*").alias("coupons"), F.sum("discount").alias("discount"))
    )
    return (
        union_all(promo_totals, lines)
        .groupBy("calday", "bill_id", "product_id")
        .agg(
            F.sum("coupons").alias("coupon_count"),
            count("promo_id").alias("promo_count"),
            sum_money("discount").alias("discount"),
            sum_or_zero("qty").alias("units"),
            sum_money("amount").alias("amount"),
        )
        .filter("coupon_count > units")
    )


def coupons_with_codes(coupons: DataFrame) -> DataFrame:
    """Filter to coupons with a code, replacing ``coupon_code`` with the normalized ``code``."""
    return coupons.filter(has_code()).select("*", normalize_code()).drop("coupon_code")


def reused_codes(coupons: DataFrame) -> DataFrame:
    """Return use, receipt and store counts and the date range for codes redeemed more than once."""
    redemptions = coupons_with_codes(coupons)
    reused = (
        redemptions.groupBy("code")
        .agg((F.min("coupon_id") < F.max("coupon_id")).alias("reused"))
        .filter("reused")
    )
    return (
        lookup(redemptions, spool(reused), ["code"], "left_semi")
        .groupBy("code")
        .agg(
            count_distinct("coupon_id").alias("uses"),
            count_distinct("bill_id").alias("receipts"),
            count_distinct("store_code").alias("store_count"),
            F.min("calday").alias("first_day"),
            F.max("calday").alias("last_day"),
        )
    )


def sharing_rings(coupons: DataFrame) -> DataFrame:
    """Group receipts into connected components linked by shared coupon codes.

    Each code's receipts are linked to a hub, the one with the lowest ``bill_id``. This gives the
    same components as linking every pair, with one edge per redemption even for widely leaked codes.
    """
    redemptions = coupons_with_codes(coupons).filter(all_not_null("bill_id"))
    hubs = spool(
        redemptions.groupBy("code")
        .agg(F.min("bill_id").alias("hub"), F.max("bill_id").alias("highest"))
        .filter("hub < highest")
    )
    edges = lookup(redemptions, hubs, ["code"]).select("bill_id", "hub")
    ring_members = connected_components(edges).toDF("bill_id", "ring_id")
    code_counts = hubs.groupBy(col("hub").alias("bill_id")).agg(
        count("*").alias("codes")
    )
    ring_stats = (
        ring_members.join(code_counts, "bill_id", "left")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_receipts"), F.sum("codes").alias("ring_codes"))
    )
    return lookup(ring_members, ring_stats, ["ring_id"])
