"""Test that models beat their baselines on the holdout period without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_table,
    index_by_key,
    to_records,
    run_sql,
    merge_by_key,
    make_tables,
    format_rows,
    write_folder,
)
from tillhouse.catalog import discover_queries
from tillhouse.models import queries
from tillhouse.models.coupon_use import predict_coupon_use
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend
from tillhouse.models.traffic import forecast_traffic
from tillhouse.operators import pairs
from tillhouse.plans.duckdb_sql import COUPON_PRICING, DAILY_TRAFFIC
from tillhouse.promotions.duckdb_sql import OFFERS
from tillhouse.schemas import COUPONS
from tillhouse.sources.tables import read_folder

MARCH = date(2021, 3, 1)


def relative_forecast_error(rows):
    def total_absolute_error(column):
        return sum(
            abs(row[column] - row["actual"])
            for row in rows
            if row["actual"] is not None
        )

    assert all(0 <= row["forecast"] < math.inf for row in rows)
    return total_absolute_error("forecast") / total_absolute_error("baseline")


@pytest.mark.parametrize(
    "query", [q for n, q in discover_queries().items() if hasattr(queries, n)]
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert format_rows(query(spark, empty_folder)) == []


def test_traffic_forecast(spark, sample_folder):
    reference_sql = f"""
    WITH observed AS (FROM ({DAILY_TRAFFIC}) d WHERE d.traffic > 0 AND store_code IS NOT NULL)
    SELECT store_code, calday, o.traffic AS counted, mean FROM (
        SELECT store_code, avg(o.traffic) AS mean,
               DATE '2021-03-01' + CAST(unnest(range(14)) AS INT) AS calday
        FROM observed o WHERE month(o.calday) = 2 GROUP BY store_code HAVING count(*) >= 14
    ) LEFT JOIN observed o USING (store_code, calday)
    """
    forecasts = queries.traffic_forecast(spark, sample_folder)
    rows = merge_by_key(
        forecasts, run_sql(sample_folder, reference_sql), "store_code", "calday"
    )
    assert all(
        (row["actual"], row["baseline"]) == (row["counted"], row["mean"])
        for row in rows
    )
    assert relative_forecast_error(rows) <= 0.85


def test_demand_forecast(spark, sample_folder):
    reference_sql = """
    SELECT product_id, sum(if(calday BETWEEN '2021-03-08' AND '2021-03-14', qty, 0)) AS sold,
           sum(if(calday BETWEEN '2021-03-01' AND '2021-03-07', qty, 0)) AS week_before
    FROM bills_item WHERE product_id IS NOT NULL AND qty > 0
    GROUP BY product_id HAVING count(DISTINCT calday) FILTER (calday < '2021-03-08') >= 10
    """
    forecasts = queries.product_demand_forecast(spark, sample_folder)
    rows = merge_by_key(forecasts, run_sql(sample_folder, reference_sql), "product_id")
    assert all(
        (row["actual"], row["baseline"]) == (row["sold"], row["week_before"])
        for row in rows
    )
    assert relative_forecast_error(rows) <= 0.85


def test_coupon_use_model(spark, sample_folder):
    offers = run_sql(sample_folder, OFFERS).to_pandas()
    holdout = run_sql(sample_folder, f"FROM ({OFFERS}) WHERE calday >= '2021-03-01'")
    predictions = queries.coupon_use_model(spark, sample_folder)
    rows = pd.DataFrame(merge_by_key(predictions, holdout, *holdout.column_names))
    positives = rows.taken.sum()
    negatives = (~rows.taken).sum()
    rank_sum = rows.probability.rank()[rows.taken].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.72
    base_rate = offers.taken[offers.calday < MARCH].mean()
    assert ((rows.probability - rows.taken) ** 2).mean() < (
        (base_rate - rows.taken) ** 2
    ).mean()


@pytest.mark.parametrize(
    "taken_every", [1, 3, 1000], ids=["always", "sometimes", "never"]
)
def test_coupon_use_model_trains_on_single_promotion(spark, taken_every):
    days = {n: "2021-02-01" if n < 90 else "2021-03-01" for n in range(1, 92)}
    tables = make_tables(
        spark,
        promos=[(1, "", 1, 10, 5), (2, "unseen", None, 10, None, "2021-03-01")],
        promo_types=[(1, "fixed")],
        bills_head=[(n, "NEW" if n == 91 else "S001", day) for n, day in days.items()],
        bills_item=[(n, 1, 10, 1, 9, day) for n, day in days.items()],
        coupons=[
            (n, "S001", n, 10, 1, day)
            for n, day in days.items()
            if n % taken_every == 0
        ],
    )
    probabilities = [
        row.probability for row in predict_coupon_use(tables, MARCH).collect()
    ]
    assert probabilities == pytest.approx([1 / taken_every] * 4, abs=0.05)


def test_recommendations(spark, sample_folder):
    reference_sql = """
    SELECT calday, list(DISTINCT product_id) AS items FROM bills_item
    WHERE qty > 0 AND product_id IS NOT NULL AND calday IS NOT NULL GROUP BY bill_id, calday
    """
    support = Counter()
    holdout_baskets = defaultdict(set)
    for basket_id, basket in enumerate(
        to_records(run_sql(sample_folder, reference_sql))
    ):
        for item in basket["items"]:
            if basket["calday"] < MARCH:
                support[item] += 1
            else:
                holdout_baskets[item].add(basket_id)

    def hits(a, b):
        return len(holdout_baskets[a] & holdout_baskets[b])

    popular = [
        p for p in sorted(support, key=lambda i: (-support[i], i)) if support[p] >= 20
    ]
    recommendations = queries.basket_recommendations(spark, sample_folder)
    rows = index_by_key(recommendations, "product_id", "suggested_product_id")
    ranks = sorted((row["product_id"], row["place"]) for row in rows.values())
    assert ranks == [(item, rank) for item in sorted(popular) for rank in range(1, 6)]
    assert all(
        a != b and support[b] and row["hits"] == hits(a, b)
        for (a, b), row in rows.items()
    )
    baseline = sum(
        hits(a, b) for a in popular for b in [b for b in popular[:6] if b != a][:5]
    )
    assert sum(row["hits"] for row in rows.values()) >= 1.5 * baseline


def test_holdout_rows_do_not_leak_into_predictions(spark, messy_folder):
    tables = read_folder(spark, messy_folder)
    train_tables = tables.between(None, MARCH - timedelta(days=1))
    without_holdout_coupons = tables.replacing(COUPONS, train_tables.coupons)
    for predict, masked_tables, label_column in [
        (lambda t: forecast_traffic(t, MARCH), train_tables, "actual"),
        (lambda t: forecast_demand(t.lines, t.promos, MARCH), train_tables, "actual"),
        (lambda t: recommend(t.lines, MARCH), train_tables, "hits"),
        (lambda t: predict_coupon_use(t, MARCH), without_holdout_coupons, "taken"),
    ]:
        predictions = predict(tables).drop(label_column).toArrow()
        assert predictions.drop_null().num_rows == predictions.num_rows > 0
        assert_same_table(predict(masked_tables).drop(label_column), predictions)


def test_segment_inertia_is_no_worse_than_mean_hour_quartiles(spark, folder):
    reference_sql = """
    SELECT store_code, list(hour(sold_at)) AS hours FROM bills_head
    WHERE store_code IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
    """
    stores = merge_by_key(
        queries.store_segments(spark, folder),
        run_sql(folder, reference_sql),
        "store_code",
    )
    stores.sort(key=lambda store: (np.mean(store["hours"]), store["store_code"]))
    profiles = pd.DataFrame(
        np.bincount(s["hours"], minlength=24) / s["receipts"] for s in stores
    )

    def compute_distances(labels):
        return np.linalg.norm(
            profiles - profiles.groupby(np.array(labels)).transform("mean"), axis=1
        )

    model_distances = compute_distances([store["segment"] for store in stores])
    baseline_distances = compute_distances(
        [4 * rank // len(stores) for rank in range(len(stores))]
    )
    assert [store["distance"] for store in stores] == pytest.approx(model_distances)
    assert (model_distances**2).sum() <= (baseline_distances**2).sum() + 1e-12
    centroids = (
        profiles.groupby(np.array([store["segment"] for store in stores]))
        .mean()
        .to_numpy()
    )
    distance_matrix = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert distance_matrix.min(axis=1) == pytest.approx(model_distances)
    segments = [
        store["segment"]
        for store in sorted(stores, key=lambda store: store["store_code"])
    ]
    assert list(dict.fromkeys(segments)) == list(range(1, max(segments) + 1))


def make_known_uplift_data():
    """Build synthetic sales where promotion 1 adds 30 units a day at 100 roubles for 20 days.

    40% of the uplift is cannibalised from product 2 and coupons cost 10 roubles a day, so the true
    effect is 35,800. An overlapping seasonal peak doubles demand. Promotion 2 has no effect.
    """
    rng = random.Random(5)
    heads = []
    lines = []
    coupons = []
    for offset in range(80):
        day, is_promoted = date(2021, 1, 1) + timedelta(days=offset), 30 <= offset < 50
        scale, bill_id = 2 if 25 <= offset < 55 else 1, 100 * offset
        heads += [(bill_id + n, "S001", day) for n in range(10 * scale)]
        units = {
            1: 50 * scale + 30 * is_promoted,
            2: 400 * scale - 12 * is_promoted,
            3: 50 * scale,
        }
        for product, mean_qty in units.items():
            qty = mean_qty + rng.randint(-1, 1)
            lines.append((bill_id, product, product, qty, 100 * qty, day))
        coupons += [(offset, "S001", bill_id, 1, 1, day)] * is_promoted
    return {
        "bills_head": heads,
        "bills_item": lines,
        "coupons": coupons,
        "promo_types": [(1, "fixed")],
        "promos": [
            (1, "", 1, 1, 10, "2021-01-31", "2021-02-19"),
            (2, "", 1, 3, 10, "2021-01-26", "2021-02-24"),
            (3, "never sold", 1, 4, 10),
        ],
    }


def test_uplift_controls_for_seasonality_and_cannibalisation(spark, tmp_path):
    effects = queries.promo_causal_effect(
        spark, write_folder(tmp_path, make_known_uplift_data())
    )
    uplift = {row.promo_id: row.extra_net_turnover for row in effects.collect()}
    assert float(uplift[1]) == pytest.approx(35_800, rel=0.05)
    assert abs(uplift[2]) < 1500
    assert uplift[3] is None


def test_concurrent_price_cut_is_not_attributed_to_promotion(spark, tmp_path):
    days = [date(2021, 1, 1) + timedelta(days=offset) for offset in range(60)]
    sales = [
        (111, 9990) if 10 <= n < 20 or n >= 40 else (100, 10_000) for n in range(60)
    ]
    data = {
        "bills_head": [(n, "S001", day) for n, day in enumerate(days)],
        "bills_item": [(n, 1, 1, *sales[n], day) for n, day in enumerate(days)],
        "promos": [(1, "", 1, 1, 10, days[40], None)],
    }
    (effect,) = queries.promo_causal_effect(
        spark, write_folder(tmp_path, data)
    ).collect()
    assert effect.product_days == 20
    assert abs(effect.extra_net_turnover) < effect.actual_turnover / 100


def make_noisy_sales_data(seed):
    """Generate Poisson-distributed sales at 100 roubles a unit with a 10% return rate.

    Promotions 0 to 19 each raise their product's sales by 60% for four weeks, and promotion 20 does
    so for the entire date range. 30% of the incremental units are cannibalised from product 99.
    """
    rng, ids = np.random.default_rng(seed), count()
    days = [date(2021, 1, 4) + timedelta(days=offset) for offset in range(140)]
    starts = rng.choice([14, 21, 70, 77, 84], 20)
    periods = [*(days[start : start + 28] for start in starts), days]
    heads, lines, true_effects = [], [], np.zeros(21)
    for day in days:
        receipts = [next(ids) for _ in range(rng.integers(20, 40))]
        heads += [(bill_id, "S001", day) for bill_id in receipts]
        uplift = np.array([0.6 * len(receipts) * (day in period) for period in periods])
        true_effects += uplift * 100 * 0.9 * 0.7
        rates = dict(enumerate(len(receipts) + uplift))
        rates[99] = 20 * len(receipts) - 0.3 * sum(uplift)
        for product, rate in rates.items():
            units_sold = rng.poisson(rate)
            for qty in (units_sold, -rng.binomial(units_sold, 0.1)):
                lines.append((receipts[0], next(ids), product, qty, 100 * qty, day))
    promos = [
        (n, "", 1, n, 10, period[0], period[-1]) for n, period in enumerate(periods)
    ]
    return {"bills_head": heads, "bills_item": lines, "promos": promos}, true_effects


@pytest.mark.parametrize("seed", [1, 2])
def test_recovers_uplift_from_noisy_data_with_calibrated_standard_errors(
    spark, tmp_path, seed
):
    data, true_effects = make_noisy_sales_data(seed)
    rows = sorted(
        queries.promo_causal_effect(spark, write_folder(tmp_path, data)).collect()
    )
    stderr = np.array([row.standard_error for row in rows], float)
    z_scores = (
        np.array([row.extra_net_turnover for row in rows], float) - true_effects
    ) / stderr
    assert np.abs(z_scores).max() < 3.5
    assert 0.4 < np.sqrt(np.mean(z_scores**2)) < 1.6
    assert (stderr[:20] < true_effects[:20] / 4).all()
    assert abs(rows[0].diverted_share - 0.3) < 3 * rows[0].diverted_share_error < 0.2
    assert rows[0].borrowed_share < 0.01 and rows[20].borrowed_share == 1


def test_estimates_include_all_coupon_costs_and_standard_errors(spark, folder):
    costs_sql = f"""
    SELECT promo_id, coalesce(sum(discount), 0) AS cost
    FROM (SELECT DISTINCT promo_id FROM promos) LEFT JOIN ({COUPON_PRICING}) USING (promo_id)
    GROUP BY promo_id
    """
    effects = queries.promo_causal_effect(spark, folder)
    for row in merge_by_key(effects, run_sql(folder, costs_sql), "promo_id"):
        assert row["discount"] == row["cost"]
        assert row["diverted_share_error"] > 0
        if row["cost"] or row["actual_turnover"]:
            assert row["extra_net_turnover"] is not None
        if row["product_days"]:
            assert row["standard_error"] > 0


def test_large_baskets_of_infrequent_products_add_no_pairs(spark):
    day = "2021-02-01"
    frequent = [(n, item, item, 1, 1, day) for n in range(25) for item in (1, 2)]
    rare = [
        (n, item, item, 1, 1, day) for n in (100, 101) for item in range(1000, 3000)
    ]
    mixed = [
        (n, item, item, 1, 1, day)
        for n in (200, 201)
        for item in (1, *range(5000, 5100))
    ]
    with patch.object(pairs, "_add_held_back", wraps=pairs._add_held_back) as pairs_spy:
        result_df = recommend(
            make_tables(spark, bills_item=frequent + rare + mixed).lines, MARCH
        )
    assert pairs_spy.call_args.args[0].count() == 1 + 100
    assert format_rows(
        result_df.where("product_id = 1"), "place", "suggested_product_id"
    ) == [
        "1 2",
        *[f"{rank} {4998 + rank}" for rank in range(2, 6)],
    ]
