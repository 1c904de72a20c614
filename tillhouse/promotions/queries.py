"""Promotion and coupon queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.pricing import priced_coupons
from tillhouse.promotions import abuse, misuse, offers, results
from tillhouse.sources.tables import read_folder


def promo_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return coupon usage, discount cost and associated sales for each promotion."""
    return results.summarise_promotions(read_folder(spark, folder))


def promo_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fixed and percent coupons by store and month."""
    return results.kind_mix(priced_coupons(read_folder(spark, folder)))


def promo_redemption_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and cumulative redemptions and discount cost for each promotion."""
    return results.redemption_curve(priced_coupons(read_folder(spark, folder)))


def promo_before_during(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's sales during its promotion with the prior period of equal length."""
    tables = read_folder(spark, folder)
    return results.before_and_during(tables.promos, tables.lines)


def promo_take_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return coupon take-up among buyers of promoted products, by promotion and store."""
    return offers.take_up(read_folder(spark, folder))


def coupon_basket_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare basket size and value for receipts with and without coupons, by store."""
    return results.basket_comparison(read_folder(spark, folder))


def coupon_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return coupons that cannot be priced or were accepted irregularly, with the reason."""
    return misuse.find_irregular_coupons(read_folder(spark, folder))


def coupon_stacking(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts with more coupons redeemed for a product than units purchased."""
    return misuse.find_stacked_coupons(read_folder(spark, folder))


def coupon_code_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-use codes redeemed more than once, with the extent of their reuse."""
    return misuse.reused_codes(read_folder(spark, folder).coupons)


def coupon_sharing_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of receipts connected by shared single-use codes."""
    return misuse.sharing_rings(read_folder(spark, folder).coupons)


def coupon_abuse_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each receipt with coupons on reuse, stacking, returns and timing."""
    return abuse.abuse_scores(read_folder(spark, folder))
