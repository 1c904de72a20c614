"""Prices derived from receipt lines, since the source data has no price list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    log,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_line_amounts, amount_per_unit
from tillhouse.operators.asof import asof_join
from tillhouse.plans.sales import store_product_lines
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.sources.tables import Tables

MIN_DAYS_TO_FIT = 20
MIN_PRICE_SPREAD_PERCENT = 105
ZERO_TOLERANCE = 1e-9


def shelf_price_periods(lines: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days into periods with the same modal price."""
    daily_prices = (
        _paid_lines(lines)
        .groupBy(
            "product_id", "calday", amount_per_unit("amount", "qty").alias("price")
        )
        .count()
        .groupBy("product_id", "calday")
        .agg(F.max(struct("count", "price"))["price"].alias("price"))
    )
    window = Window.partitionBy("product_id").orderBy("calday")
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    return (
        daily_prices.withColumn("price_before", lag("price").over(window))
        .withColumn("first_day", F.max(when(price_changed, col("calday"))).over(window))
        .groupBy("product_id", "first_day")
        .agg(
            F.max("calday").alias("last_day"),
            count("*").alias("selling_days"),
            F.max("price").alias("price"),
            min_by("price_before", "calday").alias("previous_price"),
        )
    )


def match_refunds_to_sales(tables: Tables) -> DataFrame:
    """As-of join each return line to the latest prior sale for the same store and product."""
    lines = (
        store_product_lines(tables)
        .filter(all_not_null("amount", "sold_at"))
        .select(
            "store_code", "product_id", "sold_at", "bill_id", "line_no", "qty", "amount"
        )
    )
    returns = lines.filter("qty < 0")
    sales = lines.filter("qty > 0")
    matched = asof_join(returns, sales, ["store_code", "product_id"], "sold_at", "sale")
    refund_price = amount_per_unit("amount", "qty")
    sale_price = amount_per_unit("sale.amount", "sale.qty")
    return matched.select(
        "bill_id",
        "line_no",
        "store_code",
        "product_id",
        refund_price.alias("refund_price"),
        col("sale.bill_id").alias("sale_bill_id"),
        col("sale.line_no").alias("sale_line_no"),
        sale_price.alias("sale_price"),
        ((sale_price - refund_price) * col("qty")).cast(MONEY_TOTAL).alias("excess"),
    )


def fit_elasticities(lines: DataFrame) -> DataFrame:
    """Fit a log-log least-squares regression of daily units on daily price for each product."""
    daily_sales = (
        _paid_lines(lines)
        .groupBy("product_id", "calday")
        .agg(
            F.sum("qty").alias("units"),
            amount_per_unit(sum_line_amounts(), F.sum("qty")).alias("price"),
        )
        .filter("price > 0")
    )
    y, x = log("units"), log("price")
    units_vary = F.min("units") < F.max("units")
    return (
        daily_sales.groupBy("product_id")
        .agg(
            count("*").alias("day_count"),
            _snap_to_zero(regr_slope(y, x)).alias("elasticity"),
            _snap_to_zero(regr_intercept(y, x)).alias("intercept"),
            _snap_to_zero(when(units_vary, regr_r2(y, x))).alias("r_squared"),
            (F.max("price") * 100 >= F.min("price") * MIN_PRICE_SPREAD_PERCENT).alias(
                "spread"
            ),
        )
        .filter(col("spread") & (col("day_count") >= MIN_DAYS_TO_FIT))
        .drop("spread")
    )


def _paid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(all_not_null("product_id", "calday")).filter(
        "qty > 0 AND amount > 0"
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
