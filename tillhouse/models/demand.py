"""Forecast next week's units per product from a smoothed daily rate and a promotion lift.

High-volume products have less noisy daily sales, so they use a shorter smoothing half-life. The
lift is pooled across products as the Mantel-Haenszel rate ratio of promoted to non-promoted days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import DayLike, day_literal
from tillhouse.operators.series import fill_missing_days
from tillhouse.promotions.offers import with_promotion_count
from tillhouse.scratch import checkpoint

DAYS_PER_WEEK = 7
MIN_SELLING_DAYS = 10
BASE_HALF_LIFE_DAYS = 25
MIN_HALF_LIFE_DAYS = 2
# The median minimises absolute error, and for small counts it is about this far below the mean.
MEAN_TO_MEDIAN = 0.5


def forecast_demand(lines: DataFrame, promos: DataFrame, cutoff: DayLike) -> DataFrame:
    """Forecast the week starting at ``cutoff`` for products with enough prior selling days.

    ``baseline`` is the number of units sold in the previous week.
    """
    start = day_literal(cutoff)
    day = col("calday")
    units = col("units")
    last_day = start + (DAYS_PER_WEEK - 1)
    is_train = day < start
    product_window = Window.partitionBy("product_id")
    selling_days = (
        lines.filter(all_not_null("product_id") & (col("qty") > 0) & (day <= last_day))
        .groupBy("product_id", "calday")
        .agg(F.sum("qty").alias("units"))
        .withColumn("past_days", count_if(is_train).over(product_window))
        .filter(col("past_days") >= MIN_SELLING_DAYS)
    )
    daily_rate = avg(when(is_train, units)).over(product_window)
    half_life = MIN_HALF_LIFE_DAYS + BASE_HALF_LIFE_DAYS / sqrt(daily_rate)
    daily_sales = fill_missing_days(
        selling_days, "product_id", ["units"], until=last_day
    ).withColumn("weight", F.pow(0.5, datediff(start, day) / half_life))

    is_promoted = col("promotions") > 0
    weight = col("weight")
    aggs = [
        _sum_if(~is_train, units).alias("actual"),
        _sum_if(is_train & (day >= start - DAYS_PER_WEEK), units).alias("baseline"),
        _sum_if(is_train, weight * units).alias("weighted_units"),
    ]
    for name, condition in {"promoted": is_promoted, "plain": ~is_promoted}.items():
        aggs += [
            _sum_if(is_train & condition, units).alias(f"{name}_units"),
            _sum_if(is_train & condition, weight).alias(f"{name}_weight"),
            count_if(is_train & condition).alias(f"{name}_days"),
            count_if(~is_train & condition).alias(f"{name}_ahead"),
        ]
    product_stats = checkpoint(
        with_promotion_count(daily_sales, promos).groupBy("product_id").agg(*aggs)
    )

    lift = _promotion_lift(product_stats)
    rate = try_divide(
        "weighted_units", col("plain_weight") + lift * col("promoted_weight")
    )
    mean = rate * (col("plain_ahead") + lift * col("promoted_ahead"))
    forecast = F.round(greatest(mean - MEAN_TO_MEDIAN, lit(0.0)), 3)
    return product_stats.select(
        "product_id", "actual", "baseline", forecast.alias("forecast")
    )


def _promotion_lift(product_stats: DataFrame) -> float:
    """Return the pooled lift, or 1 if there are no promoted and non-promoted sales to compare."""
    promo_units, non_promo_units = product_stats.selectExpr(
        "sum(promoted_units * (plain_days / (plain_days + promoted_days)))",
        "sum(plain_units * (promoted_days / (plain_days + promoted_days)))",
    ).first()
    return (
        round(promo_units / non_promo_units, 6)
        if promo_units and non_promo_units
        else 1.0
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return sum_or_zero(when(condition, value))
