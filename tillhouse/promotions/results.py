"""Coupon usage, discount cost and sales metrics per promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import (
    sum_line_amounts,
    sum_money,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import union_all
from tillhouse.operators.quantiles import percentile_of, cumulative_counts
from tillhouse.operators.series import fill_missing_days
from tillhouse.plans.pricing import PRICED_KINDS, PROMO_PRODUCT_KEY, priced_coupons
from tillhouse.plans.sales import store_receipts
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.scratch import spool
from tillhouse.sources.tables import Tables


def summarise_promotions(tables: Tables) -> DataFrame:
    """Aggregate coupon usage, cost and associated sales per promotion, including unused ones."""
    required_columns = [
        "promo_id",
        "bill_id",
        "line_no",
        "store_code",
        "calday",
        "amount",
        "discount",
    ]
    priced = spool(priced_coupons(tables).select(required_columns))
    by_store = priced.groupBy("promo_id", "store_code").agg(
        count("*").alias("coupons"),
        F.sum("discount").alias("discount"),
        F.min("calday").alias("first_day"),
        F.max("calday").alias("last_day"),
    )
    receipt_totals = tables.lines.groupBy("bill_id").agg(
        sum_line_amounts().alias("receipt_amount")
    )
    by_receipt = (
        priced.select("promo_id", "bill_id", "line_no", "amount")
        .distinct()
        .groupBy("promo_id", "bill_id")
        .agg(F.sum("amount").alias("line_amount"))
        .join(receipt_totals, "bill_id")
    )
    products = tables.promos.select(*PROMO_PRODUCT_KEY, "promo_name")
    promo_metrics = (
        union_all(by_store, by_receipt, products.drop("promo_name"))
        .groupBy("promo_id")
        .agg(
            count("product_id").alias("product_count"),
            sum_or_zero("coupons").alias("coupon_count"),
            count("bill_id").alias("receipts"),
            count("store_code").alias("store_count"),
            sum_money("discount").alias("discount"),
            sum_money("line_amount").alias("line_turnover"),
            sum_money("receipt_amount").alias("receipt_turnover"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    promo_names = products.groupBy("promo_id").agg(
        F.min("promo_name").alias("promo_name")
    )
    return promo_names.join(promo_metrics, "promo_id")


def kind_mix(priced: DataFrame) -> DataFrame:
    """Aggregate counts and discounts for fixed and percent coupons by store and month."""
    kind_conditions = {kind: col("kind") == kind for kind in PRICED_KINDS}
    discount = col("discount")
    return priced.groupBy("store_code", month_start()).agg(
        *[
            count_if(condition).alias(f"{kind}_coupons")
            for kind, condition in kind_conditions.items()
        ],
        *[
            sum_money(when(condition, discount)).alias(f"{kind}_discount")
            for kind, condition in kind_conditions.items()
        ],
        count_if(kind_conditions["fixed"] & (discount < col("discount_value"))).alias(
            "capped_coupons"
        ),
    )


def redemption_curve(priced: DataFrame) -> DataFrame:
    """Return each promotion's daily and cumulative usage and cost, from first to last redemption."""
    daily_totals = priced.groupBy("promo_id", "calday").agg(
        count("*").alias("coupon_count"), F.sum("discount").alias("discount")
    )
    promo_window = Window.partitionBy("promo_id")
    running_window = promo_window.orderBy("calday")
    running_coupons = F.sum("coupon_count").over(running_window)
    return fill_missing_days(
        daily_totals, "promo_id", ["coupon_count", "discount"]
    ).withColumns(
        {
            "running_coupons": running_coupons,
            "running_discount": F.sum("discount")
            .over(running_window)
            .cast(MONEY_TOTAL),
            "running_share": safe_divide(
                running_coupons, F.sum("coupon_count").over(promo_window)
            ),
        }
    )


def basket_comparison(tables: Tables) -> DataFrame:
    """Compare the count, size and value of receipts with and without priced coupons, by store."""
    discounts = (
        priced_coupons(tables)
        .groupBy("bill_id")
        .agg(F.sum("discount").alias("discount"))
    )
    receipts = store_receipts(tables).join(discounts, "bill_id", "left")
    group_keys = ["store_code", "with_coupon"]
    amount_distribution = cumulative_counts(
        receipts.withColumn("with_coupon", all_not_null("discount")),
        group_keys,
        "amount",
        F.sum("amount").alias("turnover"),
        F.sum("items").alias("items"),
        F.sum("discount").alias("discount"),
    )
    return amount_distribution.groupBy(group_keys).agg(
        F.sum("occurrences").alias("receipts"),
        sum_money("turnover").alias("turnover"),
        F.sum("items").alias("items_sold"),
        sum_money("discount").alias("discount"),
        rounded_ratio(F.sum("turnover"), F.sum("occurrences"), 1).alias("avg_receipt"),
        percentile_of("amount", 50).alias("median_receipt"),
    )


def before_and_during(promos: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each product's sales during its promotion with the prior period of equal length."""
    starts_on = col("starts_on")
    ends_on = col("ends_on")
    day = col("calday")
    day_count = datediff(ends_on, starts_on) + 1
    baseline_start = starts_on - day_count
    periods = promos.filter(starts_on <= ends_on).select(
        *PROMO_PRODUCT_KEY, starts_on, ends_on
    )
    sales = (
        lines.join(periods, "product_id", "left_semi")
        .groupBy("product_id", "calday")
        .agg(F.sum("qty").alias("qty"), sum_line_amounts().alias("amount"))
        .join(periods, "product_id")
        .filter(day.between(baseline_start, ends_on))
    )
    phases = {"before": day < starts_on, "during": day >= starts_on}
    date_bounds = lines.select(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    fully_observed = (baseline_start >= col("history.first")) & (
        ends_on <= col("history.last")
    )
    unit_ratio = when(
        col("units_before") > 0, safe_divide("units_during", "units_before")
    )
    return (
        union_all(periods, sales)
        .groupBy(periods.columns)
        .agg(
            day_count.cast("long").alias("day_count"),
            *[
                sum_or_zero(when(c, col("qty"))).alias(f"units_{p}")
                for p, c in phases.items()
            ],
            *[
                sum_money(when(c, col("amount"))).alias(f"turnover_{p}")
                for p, c in phases.items()
            ],
        )
        .withColumn("history", date_bounds)
        .withColumns(
            {
                "unit_ratio": unit_ratio,
                "fully_observed": fully_observed.eqNullSafe(True),
            }
        )
        .drop("starts_on", "ends_on", "history")
    )
