"""The store report: seven additive measures from the mart and five ratios derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    explode,
    grouping_id,
    lit,
    row_number,
    when,
)

from tillhouse.functions.arithmetic import rounded_percent, rounded_ratio
from tillhouse.functions.dates import DayLike, in_date_range
from tillhouse.schemas import MONEY_TOTAL

DateBounds = tuple[DayLike | None, DayLike | None]

STORE_COLUMNS = ["store_code", "store_name"]

# Report columns in output order, mapped to the display labels that dashboards reference.
LABELS = {
    "store_code": "Код завода",
    "store_name": "Завод",
    "turnover": "Оборот",
    "coupon_discount": "Скидки по купонам",
    "net_turnover": "Оборот с учетом скидки",
    "items_sold": "Кол-во проданных товаров",
    "receipts": "Количество чеков",
    "traffic": "Трафик",
    "promo_items": "Кол-во товаров по акции",
    "promo_share_pct": "Доля товаров со скидкой,%",
    "items_per_receipt": "Среднее количество товаров в чеке",
    "conversion_pct": "Коэффициент конверсии магазина, %",
    "avg_receipt": "Средний чек, руб.",
    "revenue_per_visitor": "Средняя выручка на одного посетителя, руб",
}
DAY_LABEL = "дата"
MEASURES = [name for name in LABELS if name not in STORE_COLUMNS]


def aggregate_measures(grouped: GroupedData, *other_aggregates: Column) -> DataFrame:
    """Compute the twelve report measures for any grouping of mart rows.

    Ratios are derived from group sums rather than daily ratios, and are null for a zero divisor.
    """
    sums = grouped.agg(
        *other_aggregates,
        F.sum("turnover").alias("turnover"),
        F.sum("coupon_discount").alias("coupon_discount"),
        F.sum(col("turnover") - col("coupon_discount"))
        .cast(MONEY_TOTAL)
        .alias("net_turnover"),
        *[
            F.sum(name).alias(name)
            for name in ("items_sold", "receipts", "traffic", "promo_items")
        ],
    )
    return sums.withColumns(
        {
            "promo_share_pct": rounded_percent("promo_items", "items_sold", 1),
            "items_per_receipt": rounded_ratio("items_sold", "receipts", 2),
            "conversion_pct": rounded_percent("receipts", "traffic", 2),
            "avg_receipt": rounded_ratio("turnover", "receipts", 1),
            "revenue_per_visitor": rounded_ratio("turnover", "traffic", 1),
        }
    )


def store_order() -> list[Column]:
    return [asc_nulls_last(name) for name in STORE_COLUMNS]


def report_by_store(
    mart: DataFrame, first: DayLike | None = None, last: DayLike | None = None
) -> DataFrame:
    """Build the report for optional inclusive date bounds. Renamed stores get one row per name."""
    filtered = mart.filter(in_date_range("calday", first, last))
    return aggregate_measures(filtered.groupBy(STORE_COLUMNS)).orderBy(store_order())


def report_by_request(
    mart: DataFrame, date_filters: Mapping[str, DateBounds]
) -> DataFrame:
    """Build a report with row numbers for each named date range in one pass over the mart."""
    match_exprs = [
        when(in_date_range("calday", *bounds), name)
        for name, bounds in date_filters.items()
    ]
    exploded = mart.withColumn("request", explode(array_compact(array(*match_exprs))))
    row_no = row_number().over(Window.partitionBy("request").orderBy(store_order()))
    return aggregate_measures(exploded.groupBy("request", *STORE_COLUMNS)).select(
        "request", row_no.cast("long").alias("row_no"), *LABELS
    )


def with_labels(df: DataFrame) -> DataFrame:
    """Rename report or mart columns to their display labels."""
    return df.withColumnsRenamed({"calday": DAY_LABEL, **LABELS})


def register_mart_view(mart: DataFrame, view_name: str) -> None:
    """Register the labelled mart as a temp view for dashboard SQL to group and filter."""
    with_labels(mart).createOrReplaceTempView(view_name)


def register_report_view(
    mart: DataFrame,
    view_name: str,
    first: DayLike | None = None,
    last: DayLike | None = None,
) -> None:
    """Register the labelled report as the temp view ``view_name``."""
    with_labels(report_by_store(mart, first, last)).createOrReplaceTempView(view_name)


def grouping_level() -> Column:
    """Return the grouping level name for a cube over ``store_code`` and ``month_start``."""
    levels = lit(["store_month", "store", "month", "chain"])
    return levels[grouping_id().cast("int")].alias("grouping_level")
