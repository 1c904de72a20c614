"""Entry points that fit and evaluate the models on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import FORECAST_WEEK, OPEN_MONTH
from tillhouse.functions.dates import DayLike
from tillhouse.models.coupon_use import predict_coupon_use
from tillhouse.models.demand import forecast_demand
from tillhouse.models.promo_effect import promotion_effects
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_stores
from tillhouse.models.traffic import forecast_traffic
from tillhouse.sources.tables import read_folder


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores by hourly sales profile for peer comparison."""
    return segment_stores(read_folder(spark, folder).heads)


def traffic_forecast(
    spark: SparkSession, folder: str, cutoff: DayLike = OPEN_MONTH
) -> DataFrame:
    """Forecast daily visitors per store for the two weeks starting at ``cutoff``."""
    return forecast_traffic(read_folder(spark, folder), cutoff)


def product_demand_forecast(
    spark: SparkSession, folder: str, cutoff: DayLike = FORECAST_WEEK
) -> DataFrame:
    """Forecast chain-wide units per product for the week starting at ``cutoff``."""
    tables = read_folder(spark, folder)
    return forecast_demand(tables.lines, tables.promos, cutoff)


def coupon_use_model(
    spark: SparkSession, folder: str, cutoff: DayLike = OPEN_MONTH
) -> DataFrame:
    """Predict each offer's coupon redemption probability, for promotion budgeting."""
    return predict_coupon_use(read_folder(spark, folder), cutoff)


def basket_recommendations(
    spark: SparkSession, folder: str, cutoff: DayLike = OPEN_MONTH
) -> DataFrame:
    """Recommend five cross-sell products per product, for coupon targeting."""
    return recommend(read_folder(spark, folder).lines, cutoff)


def promo_causal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate net turnover uplift per promotion, adjusted for season, price and cannibalisation."""
    return promotion_effects(read_folder(spark, folder))
