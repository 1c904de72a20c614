"""Predict whether the buyer of a promoted product will redeem a coupon.

A logistic regression scores any offer, including those of unseen promotions, from the discount
value, the product's line count and the number of competing promotions. Per-store and per-promotion
corrections then adjust the log-odds, with less shrinkage for groups that have more history.
Training uses aggregated counts rather than individual offers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import DayLike, day_literal
from tillhouse.operators.joins import union_all
from tillhouse.plans.pricing import PRICED_KINDS, promoted_lines, with_promo_terms
from tillhouse.promotions.offers import offers, with_promotion_count
from tillhouse.scratch import checkpoint, spool
from tillhouse.sources.tables import Tables

FEATURE_COLUMNS = ["kind", "discount_value", "line_count", "promotions"]
CORRECTION_COLUMNS = ("store_code", "promo_id")
# Pseudo-count added to both outcomes to shrink each correction towards zero.
PRIOR_OFFERS = 10
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class CouponUseModel:
    log_odds: Column
    corrections: dict[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability``. Requires the feature columns, ``store_code`` and ``promo_id``."""
        scored = df.withColumn("log_odds", self.log_odds)
        for column, shifts in self.corrections.items():
            scored = (
                scored.join(shifts, column, "left")
                .withColumn("log_odds", col("log_odds") + zeroifnull("shift"))
                .drop("shift")
            )
        probability = F.round(1 / (1 + exp(-col("log_odds"))), 6)
        return scored.withColumn("probability", probability).drop("log_odds")


def fit_coupon_use(train_df: DataFrame) -> CouponUseModel:
    offer_counts = checkpoint(
        train_df.groupBy(*CORRECTION_COLUMNS, *FEATURE_COLUMNS).agg(
            count("*").alias("offers"), count_if("taken").alias("taken")
        )
    )
    model = CouponUseModel(_fit_base_log_odds(offer_counts), corrections={})
    for column in CORRECTION_COLUMNS:
        shifts = spool(_log_odds_shifts(model.predict(offer_counts), column))
        model = CouponUseModel(model.log_odds, {**model.corrections, column: shifts})
    return model


def predict_coupon_use(tables: Tables, cutoff: DayLike) -> DataFrame:
    """Return each offer from ``cutoff`` on with its outcome and redemption probability."""
    product_days = promoted_lines(tables).select("product_id", "calday").distinct()
    promo_counts = spool(with_promotion_count(product_days, tables.promos))
    features_df = with_promo_terms(offers(tables), tables).join(
        promo_counts, product_days.columns
    )
    is_train = col("calday") < day_literal(cutoff)
    predictions = fit_coupon_use(features_df.filter(is_train)).predict(
        features_df.filter(~is_train)
    )
    return predictions.select(
        "promo_id",
        "bill_id",
        "product_id",
        "store_code",
        "calday",
        "taken",
        "probability",
    )


def _features() -> dict[str, Column]:
    features = {"log_lines": log("line_count"), "log_promotions": log("promotions")}
    for kind in PRICED_KINDS:
        has_discount = (col("kind") == kind) & (col("discount_value") > 0)
        features[f"is_{kind}"] = when(has_discount, 1.0).otherwise(0.0)
        features[f"log_{kind}"] = when(has_discount, log("discount_value")).otherwise(
            0.0
        )
    return features


def _fit_base_log_odds(offer_counts: DataFrame) -> Column:
    """Fit the logistic regression and return its log-odds as a column expression.

    Groups are weighted by the square root of their offer count so that large promotions do not
    dominate. One pseudo-offer at the overall redemption rate is added to each group, and another
    as a separate row. This keeps the log-odds finite for sparse, empty or single-class data.
    """
    features = _features()
    num_redeemed, num_offers = offer_counts.agg(
        sum_or_zero("taken"), sum_or_zero("offers")
    ).first()
    base_rate = (num_redeemed + 1) / (num_offers + 2)
    smoothed_rates = offer_counts.groupBy("promo_id", *FEATURE_COLUMNS).agg(
        ((F.sum("taken") + base_rate) / (F.sum("offers") + 1)).alias("share"),
        sqrt(F.sum("offers") + 1).alias("weight"),
    )
    prior_df = offer_counts.sparkSession.range(1, numPartitions=1).withColumns(
        {
            "share": lit(base_rate),
            "weight": lit(1.0),
            **dict.fromkeys(features, lit(0.0)),
        }
    )
    train_df = checkpoint(union_all(smoothed_rates.withColumns(features), prior_df))
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share",
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = regression.fit(assembler.transform(train_df))
    terms = [
        round(float(c), 6) * x for c, x in zip(model.coefficients, features.values())
    ]
    return reduce(add, terms, lit(round(model.intercept, 6)))


def _log_odds_shifts(predictions: DataFrame, group_col: str) -> DataFrame:
    """Return the smoothed log ratio of observed to predicted odds for each group."""
    num_offers = F.sum("offers")

    def smoothed_logit(num_redeemed: Column) -> Column:
        return log(
            (num_redeemed + PRIOR_OFFERS) / (num_offers - num_redeemed + PRIOR_OFFERS)
        )

    shift = smoothed_logit(F.sum("taken")) - smoothed_logit(
        F.sum(col("offers") * col("probability"))
    )
    return predictions.groupBy(group_col).agg(F.round(shift, 6).alias("shift"))
