"""Test each operator against a brute-force reference implementation in plain Python."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.sql.functions import avg, ceil, col

from tests.support import assert_same_table, to_records, make_typed_df, format_rows
from tillhouse.operators.asof import asof_join
from tillhouse.operators.bloom import build_filter, probe_filter
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import mine_frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.pagerank import page_rank
from tillhouse.operators.pairs import pair_counts
from tillhouse.operators.quantiles import percentile_of, cumulative_counts
from tillhouse.operators.running import preceding_max, magnitude_block, running_sums
from tillhouse.operators.sampling import stratified_sample
from tillhouse.schemas import LONG, STRING, TIMESTAMP_NTZ


@pytest.fixture
def chance():
    return random.Random(3)


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_typed_df(spark, rows, basket=LONG, item=LONG)


def brute_force_frequent_itemsets(baskets, sizes, min_support):
    counts = Counter()
    for basket, size in product(baskets, sizes):
        counts.update(combinations(sorted(set(basket)), size))
    return {items: count for items, count in counts.items() if count >= min_support}


def test_lookup_uses_null_safe_equality(spark):
    df = make_typed_df(spark, [("",), (None,), ("a",)], key=STRING)
    lookup_df = make_typed_df(spark, [(None, 1), ("", 2)], key=STRING, value=LONG)
    assert format_rows(lookup(df, lookup_df, ["key"], "left")) == [
        " 2",
        "None 1",
        "a None",
    ]


def test_blockwise_running_aggregates_match_reference(spark, chance):
    rows = [
        (chance.choice("aaab"), n, chance.choice([None, -3, 1, n]))
        for n in range(-300, 300)
    ]
    df = make_typed_df(spark, rows, group=STRING, n=LONG, value=LONG)
    block = magnitude_block("n")
    df = running_sums(df, ["group"], block, ["n"], so_far=col("value"))
    df = preceding_max(df, ["group"], block, ["n"], "value", "greatest")
    results = to_records(df.orderBy("n"))
    for group in "ab":
        group_rows = [row for row in results if row["group"] == group]
        values = [value for name, _, value in rows if name == group]
        sums = list(accumulate(value or 0 for value in values))
        assert [(row["so_far"], row["so_far_total"]) for row in group_rows] == [
            (s, sums[-1]) for s in sums
        ]
        for index, row in enumerate(group_rows):
            assert row["greatest"] == max(
                (v for v in values[:index] if v is not None), default=None
            )


def test_exact_percentiles(spark, chance):
    groups = {
        "one": [7],
        "ties": [1] * 50 + [2] * 50,
        "wide": [
            chance.randint(-(2**62), 2**62) >> chance.randrange(62) for _ in range(777)
        ],
    }
    df = make_typed_df(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        g=STRING,
        v=LONG,
    )
    percentiles = (1, 50, 51, 99)
    result_df = (
        cumulative_counts(df, ["g"], "v")
        .groupBy("g")
        .agg(*[percentile_of("v", p) for p in percentiles])
    )
    assert {group: values for group, *values in result_df.collect()} == {
        group: [
            sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percentiles
        ]
        for group, values in groups.items()
    }


def test_asof_join_picks_latest_strictly_earlier_event_and_breaks_ties_by_max(
    spark, chance
):
    def generate_rows(count):
        times = [
            datetime(2021, 1, 1) + timedelta(hours=60 * step) for step in range(50)
        ]
        keys = [0] * 60 + list(range(30))
        return [(chance.choice(keys), chance.choice(times), n) for n in range(count)]

    probes = generate_rows(200)
    events = generate_rows(200)
    joined_df = asof_join(
        make_typed_df(spark, probes, key=LONG, time=TIMESTAMP_NTZ, probe=LONG),
        make_typed_df(spark, events, key=LONG, time=TIMESTAMP_NTZ, number=LONG),
        ["key"],
        "time",
        "latest",
    )
    assert sorted(map(tuple, joined_df.select("probe", "latest.number").collect())) == [
        (
            probe,
            max((e for e in events if e[0] == key and e[1] < time), default=[None])[-1],
        )
        for key, time, probe in probes
    ]


@pytest.mark.parametrize("minimum", [1, 3, 12])
def test_pair_counts_are_exact_with_many_large_baskets(spark, chance, minimum):
    baskets = [
        chance.choices(range(40), k=chance.choice([1, 2, 3, 4, 6, 9, 40]))
        for _ in range(150)
    ]
    baskets += [list(range(100, 110))] * 3 + [list(range(105, 125))] * 2
    pairs = pair_counts(make_basket_items_df(spark, baskets), minimum, narrow=4)
    expected = brute_force_frequent_itemsets(baskets, [2], minimum)
    assert sorted(((a, b), count) for a, b, count in pairs.collect()) == sorted(
        expected.items()
    )


def test_full_catalogue_baskets_are_counted_without_pair_explosion(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS basket", "id div 2 AS item"
    )
    pairs = pair_counts(
        large_baskets.union(make_basket_items_df(spark, [[1, 2], [1, 2, 99_999]])), 3
    )
    assert format_rows(pairs) == ["1 2 4", "1 99999 3", "2 99999 3"]


def test_mines_frequent_itemsets_of_all_sizes(spark, chance):
    baskets = [
        chance.choices(range(-3, 11), k=chance.randint(1, 6)) for _ in range(200)
    ]
    baskets += [list(range(6))] * 4 + [list(range(-3, 11)), [77] * 9 + [78] * 9]
    actual = mine_frequent_itemsets(make_basket_items_df(spark, baskets), 5).collect()
    expected = brute_force_frequent_itemsets(baskets, range(2, 15), 5)
    assert max(map(len, expected)) == 6
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )


def test_connected_components_of_long_chains_cycles_and_stars(spark, chance):
    nodes = chance.sample(range(-1000, 1000), 700)
    chain = nodes[:300]
    cycle = nodes[300:320]
    star = nodes[320:]
    edges = [
        *pairwise(chain),
        *pairwise(cycle * 2),
        *[(max(star), n) for n in star],
        (5000, 5000),
    ]
    actual = connected_components(make_typed_df(spark, edges, a=LONG, b=LONG)).collect()
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("broadcast_nodes", [0, 1000], ids=["shuffled", "broadcast"])
def test_page_rank(spark, chance, broadcast_nodes):
    edges = [
        (a, b, chance.randint(1, 9))
        for a, b in chance.sample([*combinations(range(15), 2)], 25)
    ]
    arcs = edges + [(b, a, weight) for a, b, weight in edges]
    strength = {node: sum(w for a, _, w in arcs if a == node) for node, _, _ in arcs}
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(7):
        inflow = {
            n: sum(scores[a] * w / strength[a] for a, b, w in arcs if b == n)
            for n in scores
        }
        scores = {node: 0.15 / len(scores) + 0.85 * inflow[node] for node in scores}
    edges_df = make_typed_df(spark, edges, a=LONG, b=LONG, weight=LONG)
    actual = page_rank(edges_df, 7, broadcast_nodes=broadcast_nodes).collect()
    assert {row.node: row.score for row in actual} == pytest.approx(scores)
    assert {row.node: row.strength for row in actual} == strength


@pytest.mark.parametrize("held", [0, 1, 30_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, held):
    codes_df = spark.range(80_000).selectExpr("id", "concat('CODE-', id) AS code")
    bloom_filter = build_filter(codes_df.filter(f"id < {held}"), "code")
    probed_df = probe_filter(codes_df, "code", bloom_filter, "maybe")
    assert probed_df.filter(f"maybe AND id < {held}").count() == held
    assert probed_df.filter(f"maybe IS NULL OR (maybe AND id >= {held})").count() < 250


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(3000).selectExpr("id", "least(id div 10, 1) AS stratum")

    def sample(input_df):
        return stratified_sample(
            input_df, ["stratum"], ["id"], lambda size: ceil(size / 3)
        )

    assert format_rows(sample(df).groupBy("stratum", "stratum_rows").count()) == [
        "0 10 4",
        "1 2990 997",
    ]
    assert sample(df).agg(avg("id")).first()[0] == pytest.approx(1500, rel=0.05)
    assert_same_table(sample(df.repartition(5)), sample(df))
