import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, table
from tests.support import index_by_key, to_records
from tillhouse.llm import queries
from tillhouse.llm.chain_crf import ForwardBackward, fit_crf
from tillhouse.llm.documents import read_documents, read_labels
from tillhouse.llm.quality_model import (
    drop_low_quality,
    fit_quality_model,
    score_lines,
    score_quality,
)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(17)
    offsets = np.array([0, 4, 4, 5, 11, 13])
    unary = rng.normal(size=13) * 2
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for start, end in pairwise(offsets):
        paths = np.array([*product((0, 1), repeat=end - start)], int)
        weights = np.exp(paths @ unary[start:end])
        weights *= np.exp(transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    messages = ForwardBackward(unary, transitions, offsets)
    assert messages.marginals() == pytest.approx(marginals)
    assert messages.expected_transitions() == pytest.approx(transition_counts)
    assert messages.log_partition() == pytest.approx(log_partition)


def test_crf_outperforms_pointwise_threshold_on_noisy_features():
    rng = np.random.default_rng(18)
    offsets = np.arange(0, 6001, 30)
    labels = (rng.random(6000) < 0.05).cumsum() % 2
    x_train, x_test = (
        labels[:, None] + rng.normal(size=(6000, 1)) * 0.8 for _ in range(2)
    )
    marginals = fit_crf(x_train, labels, offsets).marginals(x_test, offsets)
    assert np.mean((x_test[:, 0] > 0.5) == labels) < 0.76
    assert np.mean((marginals > 0.5) == labels) > 0.88


def test_document_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    rng = random.Random(19)
    mixed_df = table(spark, [(1, text := f"{prose(rng, 6)}\n{junk(rng, 4)}")])
    (row,) = score_lines(mixed_df, quality_model).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 6 + [False] * 4
    weighted_mean = np.average(
        row.line_scores, weights=[len(line) for line in text.split("\n")]
    )
    assert score_quality(mixed_df, quality_model).first().score == pytest.approx(
        weighted_mean
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, quality_model):
    rng = random.Random(20)
    clean = prose(rng, 3000)
    corrupted = f"{prose(rng, 500)}\n{junk(rng, 2500)}"
    documents = table(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (20, clean), (20, clean), (None, corrupted)],
    )
    scores = dict(score_quality(documents, quality_model).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[doc_id] for doc_id in range(5)] == [0] * 5
    retained_ids = [
        row.doc_id for row in drop_low_quality(documents, quality_model).collect()
    ]
    assert retained_ids.count(20) == 2 and None not in retained_ids


def test_unusable_labels_produce_neutral_model(spark):
    documents = table(spark, [(1, "one"), (2, "two"), (None, "three"), (4, None)])
    values_sql = "(1, 0), (1, 1), (2, NULL), (NULL, 1), (4, 1), (5, 1)"
    labels = spark.sql(f"SELECT * FROM VALUES {values_sql} AS (doc_id, quality)")
    scores = score_quality(documents, fit_quality_model(documents, labels)).collect()
    assert [row.score for row in scores] == pytest.approx([0.5, 0.5, 0.5, 0])


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, labelled_folder
):
    documents = read_documents(spark, labelled_folder)
    labels = read_labels(spark, labelled_folder)
    doc_capped = fit_quality_model(documents, labels, max_documents=10)
    line_capped = fit_quality_model(
        documents.union(documents).repartition(5), labels, max_lines=43
    )
    assert list(doc_capped.weights) == list(line_capped.weights)


def test_held_out_labels_do_not_leak_into_training(
    spark, labelled_folder, quality_model, tmp_path
):
    quality = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_df = read_labels(spark, labelled_folder).withColumn("quality", quality)
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, labelled_folder).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert list(queries.train_quality_model(spark, str(tmp_path)).weights) == list(
        quality_model.weights
    )


def test_per_class_recall_is_high_on_held_out_sample_data(spark, sample_folder):
    scores = index_by_key(queries.quality_scores(spark, sample_folder), "doc_id")
    assert len(scores) == read_documents(spark, sample_folder).count()
    for (doc_id,), row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    labels = to_records(read_labels(spark, sample_folder))
    labelled_rows = [row | scores[(row["doc_id"],)] for row in labels]
    for quality in (0, 1):
        held_out = [
            row
            for row in labelled_rows
            if row["held_out"] and row["quality"] == quality
        ]
        assert np.mean([row["predicted"] == quality for row in held_out]) >= 0.94
