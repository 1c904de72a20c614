"""Dashboard chart datasets, computed from a single aggregation of the mart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, weekday, when

from tillhouse.functions.dates import month_start, week_start
from tillhouse.plans.report import LABELS, MEASURES, aggregate_measures
from tillhouse.schemas import MONEY_TOTAL


class Chart(NamedTuple):
    name: str
    axis: str
    series: tuple[str, ...]


CHARTS = (
    Chart("headline", "chain", tuple(MEASURES)),
    Chart("sales_by_store", "store", ("turnover", "net_turnover")),
    Chart("coupons_by_store", "store", ("coupon_discount", "promo_share_pct")),
    Chart("conversion_by_store", "store", ("traffic", "receipts", "conversion_pct")),
    Chart(
        "spend_by_store",
        "store",
        ("items_per_receipt", "avg_receipt", "revenue_per_visitor"),
    ),
    Chart("daily_sales", "day", ("turnover", "net_turnover")),
    Chart(
        "daily_coupons", "day", ("promo_items", "coupon_discount", "promo_share_pct")
    ),
    Chart("weekly_conversion", "week", ("traffic", "receipts", "conversion_pct")),
    Chart("monthly_sales", "month", ("net_turnover", "coupon_discount", "avg_receipt")),
    Chart("weekday_pattern", "weekday", ("traffic", "conversion_pct", "avg_receipt")),
)


def chart_points(mart: DataFrame, charts: tuple[Chart, ...] = CHARTS) -> DataFrame:
    """Return one row per chart, axis position and series.

    ``position`` is a string that sorts in axis order. ``caption`` is the store name on the store
    axis and null otherwise.
    """
    axis_cols = _axis_columns()
    axis_structs = [
        struct(
            lit(axis).alias("axis"),
            axis_cols[axis].cast("string").alias("position"),
            when(lit(axis == "store"), col("store_name")).alias("caption"),
        )
        for axis in sorted({chart.axis for chart in charts})
    ]
    exploded = mart.select("*", inline(array(*axis_structs)))
    totals = aggregate_measures(exploded.groupBy("axis", "position", "caption"))
    point_structs = [
        struct(
            lit(chart.name).alias("chart"),
            lit(chart.axis).alias("chart_axis"),
            lit(series).alias("series"),
            lit(LABELS[series]).alias("label"),
            col(series).cast(MONEY_TOTAL).alias("value"),
        )
        for chart in charts
        for series in chart.series
    ]
    return (
        totals.select("axis", "position", "caption", inline(array(*point_structs)))
        .filter(col("axis") == col("chart_axis"))
        .select("chart", "axis", "position", "caption", "series", "label", "value")
    )


def _axis_columns() -> dict[str, Column]:
    return {
        "chain": lit("all"),
        "store": col("store_code"),
        "day": col("calday"),
        "week": week_start(),
        "month": month_start(),
        "weekday": weekday("calday") + 1,
    }
