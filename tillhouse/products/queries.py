"""Entry points for running the product analyses on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.products import baskets, prices, ranges
from tillhouse.sources.tables import read_folder


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by turnover for each store and month."""
    return ranges.top_products(read_folder(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative share of store turnover."""
    return ranges.abc_classes(read_folder(spark, folder))


def price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's shelf price history, the baseline for measuring discounts."""
    return prices.shelf_price_periods(read_folder(spark, folder).lines)


def return_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each refund price with the store's latest prior sale price for that product."""
    return prices.match_refunds_to_sales(read_folder(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's price elasticity of demand to identify worthwhile discounts."""
    return prices.fit_elasticities(read_folder(spark, folder).lines)


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for planning coupon bundles."""
    return baskets.product_pairs(read_folder(spark, folder).lines)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sets of two or more products frequently bought on the same receipt."""
    return baskets.product_itemsets(read_folder(spark, folder).lines)


def anchor_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score products by co-purchase graph centrality to find anchor products for promotions."""
    return baskets.anchor_products(read_folder(spark, folder).lines)
