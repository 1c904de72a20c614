"""Forecast daily visitors per store as a recent level times a weekday seasonal factor.

A square-root transform dampens spikes in the counter data. Each store's weekday factors are shrunk
towards the chain's, after removing chain-wide daily effects such as holidays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    explode,
    median,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.dates import DayLike, day_literal, day_series
from tillhouse.plans.mart import STORE_DAY_KEY, sum_by_store_day, traffic_entries
from tillhouse.scratch import checkpoint
from tillhouse.sources.tables import Tables

HORIZON_DAYS = 14
MIN_RECENT_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 21
CHAIN_PRIOR_WEEKS = 1.5


def forecast_traffic(
    tables: Tables, cutoff: DayLike, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast traffic from ``cutoff`` for stores with enough observations in the previous month.

    ``baseline`` is that month's unweighted mean, and ``actual`` is null on days without a count.
    """
    start, day = day_literal(cutoff), col("calday")
    daily_traffic = sum_by_store_day(traffic_entries(tables))
    observed = checkpoint(
        daily_traffic.filter("store_code IS NOT NULL AND traffic > 0")
    )
    history = checkpoint(_with_day_index(observed.filter(day < start)))

    chain_factors = (
        history.groupBy("calday", "weekday")
        .agg(F.max("day_index").alias("day_index"))
        .groupBy("weekday")
        .agg(median("day_index").alias("chain_factor"))
    )
    store_factors = history.groupBy("store_code", "weekday").agg(
        F.max("own").alias("own_factor")
    )
    recent_traffic = when(day >= add_months(start, -1), col("traffic"))
    weight = F.pow(0.5, datediff(start, day) / LEVEL_HALF_LIFE_DAYS)
    seasonality = col("day_index") * col("own")
    store_stats = history.groupBy("store_code").agg(
        count(recent_traffic).alias("recent_days"),
        avg(recent_traffic).alias("baseline"),
        try_divide(F.sum(weight * col("root")), F.sum(weight * seasonality)).alias(
            "level"
        ),
    )
    sqrt_forecast = col("level") * col("chain_factor") * col("own_factor")
    forecast = F.round(sqrt_forecast * sqrt_forecast, 3).alias("forecast")
    return (
        store_stats.filter(col("recent_days") >= MIN_RECENT_DAYS)
        .withColumn("calday", explode(day_series(start, start + (horizon - 1))))
        .withColumn("weekday", weekday(day))
        .join(chain_factors, "weekday", "left")
        .join(store_factors, ["store_code", "weekday"], "left")
        .join(observed.withColumnRenamed("traffic", "actual"), STORE_DAY_KEY, "left")
        .fillna(1.0, ["chain_factor", "own_factor"])
        .select("store_code", "calday", "actual", "baseline", forecast)
    )


def _with_day_index(history: DataFrame) -> DataFrame:
    """Add the chain-wide ``day_index`` and the store's residual weekday factor, ``own``."""
    store_window = Window.partitionBy("store_code")
    day_window = Window.partitionBy("calday")
    store_weekday_window = Window.partitionBy("store_code", "weekday")
    residual_ratio = col("root") / (col("usual") * col("day_index"))
    store_factor = (
        F.sum(residual_ratio).over(store_weekday_window) + CHAIN_PRIOR_WEEKS
    ) / (count("*").over(store_weekday_window) + CHAIN_PRIOR_WEEKS)
    return (
        history.withColumns({"root": sqrt("traffic"), "weekday": weekday("calday")})
        .withColumn("usual", avg("root").over(store_window))
        .withColumn(
            "day_index",
            F.sum("root").over(day_window) / F.sum("usual").over(day_window),
        )
        .withColumn("own", store_factor)
    )
