"""Estimate the incremental net turnover of each promotion.

For every promoted product and trading day, the counterfactual unit sales are imputed as

    baseline units per receipt  x  the chain's receipts that day  x  price ** elasticity

Receipt counts capture seasonal and weekday effects, and the last factor captures shelf price
changes. The baseline rate is estimated from non-promoted days. Where that data is sparse, it is
supplemented with promoted days, adjusted for the chain-wide lift. Actual and expected turnover are
both net of returns, and overlapping promotions split a day's uplift equally. Cannibalisation of
other products is estimated chain-wide, along with its uncertainty.

These are observational estimates. They are causal only to the extent that promotions were not
timed to coincide with demand that would have occurred anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    log,
    min_by,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_money, sum_or_zero
from tillhouse.functions.dates import day_series, week_start
from tillhouse.operators.joins import union_all
from tillhouse.plans.pricing import PROMO_PRODUCT_KEY, priced_coupons
from tillhouse.promotions.offers import is_promotion_active, with_promotion_count
from tillhouse.schemas import DATE, MONEY_TOTAL
from tillhouse.scratch import spool
from tillhouse.sources.tables import Tables

# Prior strength, as a pseudo-count of units sold. A value of 4 means that a product's lift is
# expected to differ from the chain-wide lift by about 50%.
PRIOR_UNITS = 4

# The prior on the cannibalisation rate has the mean and variance of Uniform(0, 1).
PRIOR_SHARE, PRIOR_SHARE_VARIANCE = 0.5, 1 / 12


def promotion_effects(tables: Tables) -> DataFrame:
    """Estimate each promotion's effect, net of all priced coupons, even those outside its dates.

    ``borrowed_share`` is the fraction of expected turnover based on the pooled lift rather than on
    the products' own non-promoted days. ``standard_error`` covers uncertainty in the sales, the
    baseline and ``diverted_share``. A promotion whose products never sold has no estimate.
    """
    sales = spool(_daily_sales(tables))
    trading_days = tables.heads.filter(all_not_null("calday")).groupBy("calday")
    receipts = spool(trading_days.agg(count("*").alias("receipts")))
    panel = spool(
        _with_expected_turnover(spool(_build_panel(sales, receipts, tables.promos)))
    )
    diverted_share, diverted_se = _estimate_cannibalisation(panel, sales, receipts)

    uplift = sum_or_zero("actual") - sum_or_zero("expected")
    variance = sum_or_zero("variance")
    net_variance = (1 - diverted_share) ** 2 * variance + diverted_se**2 * (
        variance + uplift * uplift
    )
    has_data = count("actual") + count("discount") > 0
    amounts = {
        "actual_turnover": sum_or_zero("actual"),
        "expected_turnover": sum_or_zero("expected"),
        "taken_from_others": uplift * diverted_share,
        "discount": sum_money("discount"),
        "extra_net_turnover": when(
            has_data, uplift * (1 - diverted_share) - sum_or_zero("discount")
        ),
        "standard_error": when(has_data, sqrt(net_variance)),
    }
    combined = union_all(
        _promoted_products(panel, tables.promos),
        priced_coupons(tables).select("promo_id", "discount"),
        tables.promos.select("promo_id"),
    )
    return combined.groupBy("promo_id").agg(
        sum_or_zero("product_days").alias("product_days"),
        *[value.cast(MONEY_TOTAL).alias(name) for name, value in amounts.items()],
        F.round(try_divide(F.sum("borrowed"), F.sum("expected")), 6).alias(
            "borrowed_share"
        ),
        lit(diverted_share).alias("diverted_share"),
        lit(diverted_se).alias("diverted_share_error"),
    )


def _daily_sales(tables: Tables) -> DataFrame:
    """Aggregate gross sales and ``turnover`` net of returns by promoted product and day.

    All other products are grouped under a null ``product_id``.
    """
    is_sale = F.expr("qty > 0 AND amount > 0")
    amount = col("amount").cast("double")
    promoted_ids = tables.promos.selectExpr(
        "product_id", "product_id AS promoted_id"
    ).distinct()
    return (
        tables.lines.filter(all_not_null("calday"))
        .join(promoted_ids, "product_id", "left")
        .groupBy(col("promoted_id").alias("product_id"), "calday")
        .agg(
            sum_or_zero(when(is_sale, col("qty"))).alias("units"),
            sum_or_zero(when(is_sale, col("amount"))).cast("double").alias("sold"),
            sum_or_zero(amount * amount).alias("squared_amounts"),
            sum_or_zero("amount").cast("double").alias("turnover"),
        )
    )


def _build_panel(sales: DataFrame, receipts: DataFrame, promos: DataFrame) -> DataFrame:
    """Build one row per trading day for each promoted product with at least one sale.

    Prices are forward-filled, and days before the first sale use the first observed price.
    """
    date_range = [
        lit(day).cast(DATE)
        for day in receipts.agg(F.min("calday"), F.max("calday")).first()
    ]
    price = try_divide("sold", "units")
    by_product = (
        sales.filter(all_not_null("product_id"))
        .filter("units > 0")
        .groupBy("product_id")
    )
    first_prices = by_product.agg(min_by(price, "calday").alias("price"))
    ffill_window = Window.partitionBy("product_id").orderBy("calday")
    panel = (
        first_prices.withColumn("calday", explode(day_series(*date_range)))
        .join(receipts, "calday")
        .join(sales, ["product_id", "calday"], "left")
        .fillna(0)
        .withColumn(
            "price", coalesce(last(price, ignorenulls=True).over(ffill_window), "price")
        )
    )
    return with_promotion_count(panel, promos)


def _with_expected_turnover(panel: DataFrame) -> DataFrame:
    """Add the counterfactual ``expected`` turnover and the columns needed for its variance.

    ``dispersion`` is the variance per rouble of turnover. It is estimated from non-promoted days
    and shrunk towards a prior that assumes independent receipt lines.
    """
    is_non_promo = col("promotions") == 0
    product_window = Window.partitionBy("product_id")

    def sum_where(expr: str, condition: Column) -> Column:
        return F.sum(condition.cast("int") * F.expr(expr)).over(product_window)

    def per_rouble_sold(column: str) -> Column:
        return try_divide(
            F.sum(column).over(product_window), F.sum("sold").over(product_window)
        )

    elasticity = _estimate_elasticity(panel.filter(is_non_promo))
    exposure_df = panel.withColumn(
        "exposure", col("receipts") * F.pow("price", elasticity)
    )
    weight = PRIOR_UNITS / (PRIOR_UNITS + sum_where("units", ~is_non_promo))
    effective_units = sum_where("units", is_non_promo) + weight * sum_where(
        "units", ~is_non_promo
    )
    promo_exposure = (
        weight * _pooled_lift(exposure_df) * sum_where("exposure", ~is_non_promo)
    )
    total_exposure = sum_where("exposure", is_non_promo) + promo_exposure
    baseline_df = exposure_df.withColumns(
        {
            "usual_sold": effective_units
            / total_exposure
            * col("exposure")
            * col("price"),
            "evidence": effective_units,
            "borrowed_share": promo_exposure / total_exposure,
        }
    ).withColumn("expected", col("usual_sold") * per_rouble_sold("turnover"))

    prior = PRIOR_UNITS * avg("price").over(product_window)
    sum_sq = sum_where("pow(turnover - expected, 2)", is_non_promo)
    sum_sq += prior * per_rouble_sold("squared_amounts")
    return baseline_df.withColumn(
        "dispersion", sum_sq / (sum_where("usual_sold", is_non_promo) + prior)
    )


def _estimate_elasticity(non_promo_days: DataFrame) -> float:
    """Estimate price elasticity with one Newton step of a Poisson regression.

    Units are regressed on log price with product fixed effects. A standard normal prior shrinks
    the estimate towards 0 when prices vary little.
    """
    window = Window.partitionBy("product_id")
    receipts = col("receipts")
    total_receipts = F.sum(receipts).over(window)
    centred = non_promo_days.select(
        "units",
        (F.sum("units").over(window) / total_receipts * receipts).alias("usual"),
        (
            log("price") - F.sum(receipts * log("price")).over(window) / total_receipts
        ).alias("x"),
    )
    slope = centred.selectExpr(
        "sum(x * (units - usual)) / (1 + sum(usual * x * x))"
    ).first()[0]
    return round(slope or 0.0, 6)


def _pooled_lift(panel: DataFrame) -> float:
    """Return the Mantel-Haenszel ratio of promoted to non-promoted rates, shrunk towards 1."""
    is_promoted = (col("promotions") > 0).cast("int")
    product_stats = panel.groupBy("product_id").agg(
        F.sum(is_promoted * col("units")).alias("during"),
        F.sum((1 - is_promoted) * col("units")).alias("outside"),
        (F.sum(is_promoted * col("exposure")) / F.sum("exposure")).alias("covered"),
    )
    promo_units, non_promo_units = product_stats.agg(
        sum_or_zero(F.expr("during * (1 - covered)")),
        sum_or_zero(F.expr("outside * covered")),
    ).first()
    return round((promo_units + PRIOR_UNITS) / (non_promo_units + PRIOR_UNITS), 6)


def _promoted_products(panel: DataFrame, promos: DataFrame) -> DataFrame:
    """Aggregate turnover by promotion and product, split equally among overlapping promotions."""
    share = 1 / col("promotions")
    baseline_sales = F.sum(col("usual_sold") * share)
    # Sampling variance of the promoted days plus the variance of the baseline estimate.
    variance = F.max("dispersion") * (
        F.sum(col("usual_sold") * share * share)
        + try_divide(baseline_sales * baseline_sales, F.max("evidence") * avg("price"))
    )
    return (
        panel.join(
            promos.select(*PROMO_PRODUCT_KEY, "starts_on", "ends_on"), "product_id"
        )
        .filter(is_promotion_active())
        .groupBy(PROMO_PRODUCT_KEY)
        .agg(
            count("*").alias("product_days"),
            F.sum(col("turnover") * share).alias("actual"),
            F.sum(col("expected") * share).alias("expected"),
            F.sum(col("expected") * share * col("borrowed_share")).alias("borrowed"),
            variance.alias("variance"),
        )
    )


def _estimate_cannibalisation(
    panel: DataFrame, sales: DataFrame, receipts: DataFrame
) -> tuple[float, float]:
    """Estimate the share of uplift diverted from non-promoted products, and its standard error.

    Basket size is a confounder: large baskets raise both series and mask the loss. The expected
    turnover on promotion is set in advance by the calendar, so it serves as an instrumental
    variable. At the true share, other products' sales plus their loss are uncorrelated with it
    (Anderson and Rubin, 1949). Each candidate share is weighted by that likelihood and its prior.
    Data is aggregated by week because daily errors are autocorrelated.
    """
    combined = union_all(
        panel.filter("promotions > 0").selectExpr(
            "calday", "expected AS on_offer", "turnover - expected AS surplus"
        ),
        panel.filter("promotions = 0").selectExpr(
            "calday", "turnover - expected AS others"
        ),
        sales.filter("product_id IS NULL").selectExpr("calday", "turnover AS others"),
        receipts,
    )
    metrics = ("on_offer", "surplus", "others")
    per_receipt = [
        try_divide(sum_or_zero(name), F.sum("receipts")).alias(name) for name in metrics
    ]
    weekly_rows = combined.groupBy(week_start()).agg(*per_receipt).dropna().collect()
    weekly = np.array([row[1:] for row in sorted(weekly_rows)], float).reshape(-1, 3)
    instrument, uplift, other_sales = (
        weekly - weekly.sum(axis=0) / max(len(weekly), 1)
    ).T

    z_scores = np.linspace(-8, 8, 4001)
    share_grid = PRIOR_SHARE + z_scores * PRIOR_SHARE_VARIANCE**0.5
    residuals = other_sales + np.outer(share_grid, uplift)
    scale = (
        np.square(residuals).sum(axis=1) * (instrument @ instrument)
        + np.finfo(float).tiny
    )
    unexplained = (
        np.abs(1 - np.square(residuals @ instrument) / scale) + np.finfo(float).eps
    )
    log_weights = (max(len(weekly) - 2, 0) * np.log(unexplained) - z_scores**2) / 2
    weights = np.exp(log_weights - log_weights.max())
    posterior_mean = np.average(share_grid, weights=weights)
    posterior_std = (
        np.average(np.square(share_grid - posterior_mean), weights=weights) ** 0.5
    )
    return round(float(posterior_mean), 6), round(float(posterior_std), 6)
