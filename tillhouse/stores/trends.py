"""Time series and rankings over mart rows with a non-null store code.

The mart has one row per store and day, so window partition sizes are bounded by the number of days
or stores, regardless of receipt volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    median,
    rank,
    weekday,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import safe_divide, rounded_percent
from tillhouse.functions.dates import month_start, week_start
from tillhouse.operators.series import trailing_days_window, lag_days, fill_missing_days
from tillhouse.plans.report import aggregate_measures

COMPARISON_LAG_DAYS = 28
MIN_BASELINE_DAYS = 8
ANOMALY_MAD_THRESHOLD = 5


def weekly_change(mart_df: DataFrame) -> DataFrame:
    """Return each store's weekly totals and their ratios to the previous calendar week."""
    ratio_aliases = {
        "net_turnover": "net_turnover_ratio",
        "coupon_discount": "discount_ratio",
        "traffic": "traffic_ratio",
    }
    return aggregate_measures(
        _filter_known_stores(mart_df).groupBy("store_code", week_start())
    ).select(
        "store_code",
        "week_start",
        *ratio_aliases,
        *[
            safe_divide(name, lag_days(name, "store_code", 7, day="week_start")).alias(
                alias
            )
            for name, alias in ratio_aliases.items()
        ],
    )


def running_totals(mart_df: DataFrame) -> DataFrame:
    """Return each store's gap-filled daily series with month-to-date totals and 7-day conversion."""
    measures = ["turnover", "coupon_discount", "receipts", "traffic"]
    daily_df = fill_missing_days(_filter_known_stores(mart_df), "store_code", measures)
    month_to_date_window = Window.partitionBy("store_code", month_start()).orderBy(
        "calday"
    )
    trailing_week_window = trailing_days_window("store_code", 6, 0)
    return daily_df.select(
        "store_code",
        "calday",
        "turnover",
        F.sum("turnover").over(month_to_date_window).alias("month_turnover"),
        F.sum("coupon_discount").over(month_to_date_window).alias("month_discount"),
        F.sum("receipts").over(trailing_week_window).alias("week_receipts"),
        F.sum("traffic").over(trailing_week_window).alias("week_traffic"),
    ).withColumn(
        "week_conversion_pct", rounded_percent("week_receipts", "week_traffic", 2)
    )


def monthly_ranking(mart_df: DataFrame) -> DataFrame:
    """Rank stores with sales each month by net turnover and conversion, with turnover rank change."""
    monthly_df = aggregate_measures(
        _filter_known_stores(mart_df).groupBy(month_start(), "store_code")
    ).filter("receipts > 0")
    month_window = Window.partitionBy("month_start")
    conversion_rank = rank().over(
        month_window.orderBy(desc_nulls_last("conversion_pct"))
    )
    ranked_df = monthly_df.select(
        "month_start",
        "store_code",
        "net_turnover",
        "conversion_pct",
        rank()
        .over(month_window.orderBy(desc("net_turnover")))
        .cast("long")
        .alias("turnover_rank"),
        when(all_not_null("conversion_pct"), conversion_rank)
        .cast("long")
        .alias("conversion_rank"),
    )
    store_window = Window.partitionBy("store_code").orderBy("month_start")
    has_previous_month = lag("month_start").over(store_window) == add_months(
        "month_start", -1
    )
    rank_gain = lag("turnover_rank").over(store_window) - col("turnover_rank")
    return ranked_df.withColumn("places_gained", when(has_previous_month, rank_gain))


def like_for_like(mart_df: DataFrame) -> DataFrame:
    """Compute monthly growth against the same weekdays four weeks earlier.

    Growth is decomposed into traffic, conversion and average receipt factors. A pair of days is
    compared only if the store had sales and recorded visitors on both.
    """
    measures = ("turnover", "receipts", "traffic")
    day_pairs_df = (
        _filter_known_stores(mart_df)
        .filter("turnover > 0 AND receipts > 0 AND traffic > 0")
        .withColumns(
            {
                f"base_{m}": lag_days(m, "store_code", COMPARISON_LAG_DAYS)
                for m in measures
            }
        )
        .filter(all_not_null("base_turnover"))
    )
    totals_df = day_pairs_df.groupBy("store_code", month_start()).agg(
        count("*").alias("day_pairs"),
        *[F.sum(name).alias(name) for m in measures for name in (m, f"base_{m}")],
    )
    growth = {name: safe_divide(name, f"base_{name}") for name in measures}
    return totals_df.select(
        "store_code",
        "month_start",
        "day_pairs",
        "turnover",
        "base_turnover",
        growth["turnover"].alias("turnover_factor"),
        growth["traffic"].alias("traffic_factor"),
        (growth["receipts"] / growth["traffic"]).alias("conversion_factor"),
        (growth["turnover"] / growth["receipts"]).alias("receipt_factor"),
    )


def turnover_anomalies(daily_sales_df: DataFrame) -> DataFrame:
    """Find daily turnover outliers per store and weekday using median absolute deviation (MAD)."""
    weekday_window = Window.partitionBy("store_code", weekday("calday"))
    # A double represents whole and half kopecks exactly, so the threshold comparison is exact.
    turnover_kopecks = (col("turnover") * 100).cast("double")
    residual = turnover_kopecks - col("usual")
    mad = col("deviation")
    return (
        _filter_known_stores(daily_sales_df)
        .withColumns(
            {
                "usual": median(turnover_kopecks).over(weekday_window),
                "days": count("*").over(weekday_window),
            }
        )
        .withColumn("deviation", median(F.abs(residual)).over(weekday_window))
        .filter((col("days") >= MIN_BASELINE_DAYS) & (mad > 0))
        .filter(F.abs(residual) > ANOMALY_MAD_THRESHOLD * mad)
        .select(
            "store_code",
            "calday",
            "turnover",
            (col("usual") / 100).alias("usual_turnover"),
            (mad / 100).alias("usual_deviation"),
            safe_divide(residual, mad).alias("score"),
        )
    )


def _filter_known_stores(mart_df: DataFrame) -> DataFrame:
    return mart_df.filter(all_not_null("store_code"))
