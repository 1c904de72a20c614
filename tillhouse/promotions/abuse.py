"""Anomaly scores for coupon use, used to prioritize receipts for investigation.

Each signal is a count per receipt, scored by its surprisal in bits: -log2 of the fraction of
coupon receipts with an equal or higher count. Rare values therefore outweigh common ones without
manually tuned weights. A receipt's score is the sum of its signal scores.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    hour,
    isnull,
    lit,
    log2,
    nullif,
    struct,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_money, sum_or_zero
from tillhouse.functions.codes import has_code, normalize_code
from tillhouse.operators.joins import selective_semi_join, lookup, union_all
from tillhouse.plans.pricing import RECEIPT_PRODUCT_KEY, coupon_discount
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.promotions.misuse import PRICED_DESPITE, validate_coupons
from tillhouse.promotions.offers import is_promotion_active
from tillhouse.scratch import spool
from tillhouse.sources.tables import Tables

# Each signal counts the coupons on a receipt that meet the given condition.
SIGNALS = (
    "reused",  # code was already redeemed
    "stacked",  # in excess of the units purchased
    "returned",  # covered only by units returned on the same receipt
    "out_of_period",  # redeemed outside the promotion's date range
    "other_store",  # store code differs from the receipt's after normalization
    "quiet_hour",  # redeemed in an hour of the day when the store has very few sales
    "not_bought",  # product has no sale line on the receipt
    "no_receipt",  # no matching receipt header on that day
)
QUIET_HOUR_SHARE = 0.005


def abuse_scores(tables: Tables) -> DataFrame:
    """Return each coupon receipt's signals, ``score`` and top contributor (``main_signal``)."""
    receipts = spool(receipt_signals(tables))
    surprisals = spool(_surprisals(receipts))
    scored = receipts
    for name in SIGNALS:
        signal_scores = surprisals.filter(col("signal") == name).select("level", "bits")
        scored = scored.join(signal_scores.toDF(name, f"{name}_bits"), name)
    score = F.round(reduce(add, [col(f"{name}_bits") for name in SIGNALS]), 6)
    top_signal = greatest(
        *[
            struct(col(f"{n}_bits").alias("bits"), lit(n).alias("signal"))
            for n in SIGNALS
        ]
    )
    main_signal = when(top_signal["bits"] > 0, top_signal["signal"])
    return scored.select(
        *receipts.columns, score.alias("score"), main_signal.alias("main_signal")
    )


def receipt_signals(tables: Tables) -> DataFrame:
    """Return one row per ``bill_id`` referenced by a coupon, with the ``SIGNALS`` counts."""
    reason = col("reason")
    is_priced = reason.isNull() | reason.isin(*PRICED_DESPITE)
    signal_flags = _coupon_signals()
    coupons = spool(
        validate_coupons(tables).select(
            "coupon_id",
            "bill_id",
            "product_id",
            *[flag.alias(name) for name, flag in signal_flags.items()],
            when(has_code(), normalize_code()).alias("code"),
            when(is_priced, coupon_discount()).alias("discount"),
        )
    )
    first_uses = (
        coupons.filter(all_not_null("code"))
        .groupBy("code")
        .agg(F.min("coupon_id").alias("first_use"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    signal_counts = (
        union_all(
            lookup(coupons, first_uses, ["code"], "left"),
            _excess_coupons(coupons, tables.lines),
        )
        .filter(all_not_null("bill_id"))
        .groupBy("bill_id")
        .agg(
            count("coupon_id").alias("coupon_count"),
            sum_money("discount").alias("discount"),
            count_if(col("coupon_id") > col("first_use")).alias("reused"),
            sum_or_zero("stacked").alias("stacked"),
            sum_or_zero("returned").alias("returned"),
            *[count_if(name).alias(name) for name in signal_flags],
        )
    )
    headers = tables.heads.select(
        "bill_id", "store_code", "calday", hour("sold_at").alias("hour")
    )
    joined = signal_counts.join(headers, "bill_id", "left")
    return (
        lookup(joined, _quiet_hours(headers), ["store_code", "hour"], "left")
        .withColumn("quiet_hour", when(col("quiet"), col("coupon_count")).otherwise(0))
        .select("bill_id", "store_code", "calday", "coupon_count", "discount", *SIGNALS)
    )


def _coupon_signals() -> dict[str, Column]:
    """Return independent signal flags for a validated coupon. Missing values are not flagged."""
    store, header_store = (
        nullif(normalize_code(c), lit("")) for c in ("store_code", "head_store")
    )
    return {
        "out_of_period": ~is_promotion_active(),
        "other_store": store != header_store,
        "not_bought": all_not_null(*RECEIPT_PRODUCT_KEY) & isnull("line_no"),
        "no_receipt": all_not_null(*RECEIPT_KEY) & isnull("has_head"),
    }


def _excess_coupons(coupons: DataFrame, lines: DataFrame) -> DataFrame:
    """Count coupons exceeding units sold, before and after returns, per receipt and product."""
    keys = ["bill_id", "product_id"]
    keyed_coupons = coupons.select(*keys, "coupon_id").filter(all_not_null(*keys))
    product_counts = (
        union_all(keyed_coupons, selective_semi_join(lines, keyed_coupons, keys))
        .groupBy(keys)
        .agg(
            count("coupon_id").alias("coupons"),
            sum_or_zero(_clip_at_zero(col("qty"))).alias("bought"),
            _clip_at_zero(sum_or_zero("qty")).alias("kept"),
        )
    )
    stacked = _clip_at_zero(col("coupons") - col("bought"))
    returned = _clip_at_zero(col("coupons") - col("kept")) - stacked
    return product_counts.filter("bought > 0").select(
        "bill_id", stacked.alias("stacked"), returned.alias("returned")
    )


def _quiet_hours(headers: DataFrame) -> DataFrame:
    hourly = (
        headers.filter(all_not_null("store_code", "hour"))
        .groupBy("store_code", "hour")
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("store_code"))
    return hourly.select(
        "store_code", "hour", (share < QUIET_HOUR_SHARE).alias("quiet")
    )


def _surprisals(receipts: DataFrame) -> DataFrame:
    """Compute surprisal ``bits`` per ``signal`` and ``level`` from a histogram of small counts."""
    unpivoted = receipts.unpivot([], list(SIGNALS), "signal", "level")
    histogram = unpivoted.groupBy("signal", "level").count()
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("level")))
    return histogram.withColumn(
        "bits", log2(F.sum("count").over(signal_window) / tail_count)
    )


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0))
