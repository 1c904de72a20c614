import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import apply_random_edits, prose, table, words
from tests.support import format_rows as lines_of
from tillhouse.llm import near_duplicates as near
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tillhouse.llm.weighted_shingles import (
    merge_classes,
    probability_jaccard,
    build_shingles,
    minhash_signature,
)


def count_shingles(text, width):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def reference_similarity(x, y):
    weight_counts = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_counts.items())
        for (xi, yi), count in weight_counts.items()
        if xi and yi
    )


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts, width=5):
    shingles = [count_shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(shingles[a], shingles[b]) > 0.7999999
    ]
    return reference_connected_components(len(texts), edges)


def generate_bags_of_words(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aaaabbcdefg", k=rng.randint(1, 25))) for _ in range(count)
    ]


def test_probability_jaccard_matches_reference_and_minhash_approximates_it():
    texts = [
        *generate_bags_of_words(12, 8),
        prose(random.Random(12), 30),
        prose(random.Random(12), 45),
    ]
    for left, right in combinations(texts, 2):
        expected = reference_similarity(
            count_shingles(left, 1), count_shingles(right, 1)
        )
        x = build_shingles(left, 1)
        y = build_shingles(right, 1)
        assert probability_jaccard(x, y) == pytest.approx(expected)
        assert np.mean(
            minhash_signature(x, 4096) == minhash_signature(y, 4096)
        ) == pytest.approx(expected, abs=0.035)


def test_similarity_bound_pruning_matches_brute_force():
    texts = generate_bags_of_words(13, 80)
    cluster_ids = merge_classes(
        [build_shingles(text, 1) for text in texts], np.arange(80), 0.8
    )
    assert list(cluster_ids) == brute_force_clusters(texts, width=1)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_texts=2, stray_blocks=4)]
)
def test_clusters_match_brute_force_regardless_of_block_size(spark, similarity):
    rng = random.Random(14)
    original = prose(rng, 5)
    passage = prose(rng, 3)
    edit_chain = [prose(rng, 5)]
    texts = [apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(60)]
    texts += [f"{passage} {' '.join(words(rng, 25))}" for _ in range(20)]
    texts += [f"{texts[-1]} more", original.upper(), *(prose(rng) for _ in range(10))]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = rng.sample(texts + edit_chain, len(texts + edit_chain))
    expected = brute_force_clusters(texts)
    clusters_df = near_duplicates(table(spark, enumerate(texts)), similarity)
    assert sorted(clusters_df.collect()) == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_finds_all_pairs_in_oversized_lsh_bucket(spark):
    rng = random.Random(15)
    passage = " ".join(f"w{n}" for n in range(3000))
    suffixes = [" ".join(f"t{pair}_{n}" for n in range(12)) for pair in range(20)]
    texts = [
        f"{passage} {suffix} {rng.random()}" for suffix in suffixes for _ in range(2)
    ]
    config = SimilarityConfig(
        0.998, shingle_words=1, bands=1, band_slots=1, block_texts=2
    )
    rows = near_duplicates(table(spark, enumerate(texts)), config).collect()
    assert {row.doc_id: row.class_id for row in rows} == {
        n: n - n % 2 for n in range(40)
    }


def test_threshold_is_inclusive_and_edge_case_rows_are_clustered(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    long_text = prose(random.Random(16), 5000)
    rows = [
        (1, make_text("a", 84)),
        (2, make_text("a", 104)),
        (3, make_text("b", 83)),
        (4, make_text("b", 104)),
    ]
    rows += [
        (5, None),
        (6, " \n"),
        (7, "Two words"),
        (7, "Two words"),
        (None, "two  words"),
    ]
    rows += [
        (8, "two other"),
        (None, "alone"),
        (9, long_text),
        (10, f"{long_text} end"),
    ]
    assert lines_of(near_duplicates(table(spark, rows))) == [
        "1 1 2 True",
        "10 9 2 False",
        "2 1 2 False",
        "3 3 1 True",
        "4 4 1 True",
        "5 5 2 True",
        "6 5 2 False",
        "7 7 2 True",
        "8 8 1 True",
        "9 9 2 True",
        "None 7 2 False",
        "None None 1 True",
    ]
    deduped_df = drop_near_duplicates(table(spark, rows))
    assert lines_of(deduped_df, "doc_id") == ["1", "3", "4", "5", "7", "8", "9", "None"]


def test_large_clusters_below_threshold_skip_blockwise_comparison(spark):
    prefix = " ".join(f"w{n}" for n in range(850))
    templates = [
        prefix + "".join(f" {variant}{n}" for n in range(150)) for variant in "ab"
    ]
    documents = table(spark, ((n, f"{templates[n % 2]} {n}") for n in range(300)))
    with patch.object(near, "_verify", wraps=near._verify) as verify_spy:
        rows = near_duplicates(
            documents, SimilarityConfig(block_texts=16, stray_blocks=0)
        ).collect()
    assert {row.doc_id: row.class_id for row in rows} == {n: n % 2 for n in range(300)}
    assert verify_spy.call_count == 2 and verify_spy.call_args.args[0].isEmpty()
