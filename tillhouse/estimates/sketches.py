"""Distinct counts, quantiles and heavy hitters from Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
)
from pyspark.sql.types import BinaryType

from tillhouse.functions import all_not_null
from tillhouse.functions.dates import month_start, week_start
from tillhouse.plans.report import grouping_level
from tillhouse.plans.sales import store_product_lines, store_receipts
from tillhouse.schemas import DATE, LONG, STRING, TableSpec, columns
from tillhouse.sources.tables import Tables

ASSORTMENT_SKETCHES = TableSpec(
    "assortment_sketches",
    columns(calday=DATE, store_code=STRING, line_count=LONG, products=BinaryType()),
    key=("calday", "store_code"),
    day_column="calday",
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# A quantile's rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 90, 99)
# With 6,000 counters, the count error is at most 0.05% of the week's lines.
TRACKED_PRODUCTS = 6000
BEST_SELLER_SHARE_DENOMINATOR = 200
MERGE_BRANCHES = 64


def assortment_sketches(tables: Tables) -> DataFrame:
    """Build one HyperLogLog sketch of the products sold per store and day."""
    return (
        store_product_lines(tables)
        .filter("qty > 0")
        .groupBy("calday", "store_code")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("product_id", HLL_BITS).alias("products"),
        )
    )


def estimate_distinct_products(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct products over a store-by-month cube."""
    line_count = F.sum("line_count").alias("line_count")
    merged_sketch = hll_union_agg("products")
    monthly_df = sketches_df.groupBy("store_code", month_start()).agg(
        line_count, merged_sketch.alias("products")
    )
    return (
        monthly_df.cube("store_code", "month_start")
        .agg(
            grouping_level(),
            line_count,
            hll_sketch_estimate(merged_sketch).alias("product_count"),
        )
        .select(
            "grouping_level", "store_code", "month_start", "line_count", "product_count"
        )
    )


def estimate_receipt_percentiles(tables: Tables) -> DataFrame:
    """Estimate receipt amount percentiles per store and month."""
    quantiles = percentile_approx(
        "amount", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        store_receipts(tables)
        .groupBy("store_code", month_start())
        .agg(
            count("*").alias("receipts"),
            *[quantiles[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
        )
    )


def estimate_best_sellers(lines_df: DataFrame) -> DataFrame:
    """Estimate which products appear on at least 0.5% of a week's sales lines.

    The frequent-items sketch never undercounts, so no best seller is missed. Partial sketches are
    merged in a two-level tree aggregation, so no single task merges all of a week's sketches.
    """
    sales_df = lines_df.filter(all_not_null("product_id", "calday")).filter("qty > 0")
    partial_sketches_df = (
        sales_df.withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy(week_start(), "branch")
        .agg(
            count("*").alias("week_lines"),
            expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
        )
    )
    weekly_df = partial_sketches_df.groupBy("week_start").agg(
        F.sum("week_lines").alias("week_lines"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})").alias("sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {TRACKED_PRODUCTS})"))
    return (
        weekly_df.select(
            "week_start", "week_lines", top_items.alias("product_id", "line_count")
        )
        .filter(col("line_count") * BEST_SELLER_SHARE_DENOMINATOR >= col("week_lines"))
        .select("week_start", "product_id", "week_lines", "line_count")
    )
