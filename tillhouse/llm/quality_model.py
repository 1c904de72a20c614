"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own and its neighbours' features. A document's score
is the expected fraction of its characters that are in good lines. The model is fitted on a bounded
sample, and scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tillhouse.llm.batches import (
    to_list_array,
    map_column,
    lengths_to_offsets,
    ship_package,
    slice_by_size,
)
from tillhouse.llm.chain_crf import LinearChainCRF, fit_crf
from tillhouse.llm.documents import (
    document_id,
    texts_by_id,
    texts_by_key,
    sanitized_text,
)
from tillhouse.llm.line_features import FEATURE_NAMES, extract_line_features

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 200_000,
) -> LinearChainCRF:
    """Fit the CRF on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Whole labelled documents are sampled in hash order, up to ``max_documents`` documents and
    ``max_lines`` total lines. Null ids, null labels and conflicting labels are excluded.

    Lines inherit their document's label. Single-document sequences would teach the model that
    quality never changes within a text, so documents are concatenated in pairs.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy(document_id())
    valid_labels = valid_labels.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    doc_keys = texts_by_key(documents).select("doc", "doc.doc_id").distinct()
    sort_keys = [xxhash64("doc.doc_id"), "doc"]
    sampled_keys = (
        doc_keys.join(valid_labels, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
        .drop("doc_id")
    )
    sample = (
        texts_by_key(documents)
        .join(broadcast(sampled_keys), "doc")
        .dropDuplicates(["doc"])
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        features, _, offsets = extract_line_features(texts.to_pylist())
        return [
            pa.array(np.diff(offsets)),
            to_list_array(features.ravel(), offsets * len(FEATURE_NAMES)),
        ]

    sample_features = map_column(
        sample, "text", extract_features, "lines long, features array<double>"
    )
    table = (
        sample_features.filter(col("lines").between(1, max_lines))
        .withColumn("lines_so_far", F.sum("lines").over(Window.orderBy(*sort_keys)))
        .filter(col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("lines_so_far")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    line_counts = table["lines"].to_numpy()
    line_labels = np.repeat(table["label"].to_numpy().astype(np.int64), line_counts)
    return fit_crf(
        features,
        line_labels,
        np.append(lengths_to_offsets(line_counts)[::2], len(features)),
    )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id`` and quality ``score`` from 0 to 1. Blank texts score 0."""
    return documents.select(
        document_id(), _quality_score(documents, model).alias("score")
    )


def score_lines(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``doc_id`` and ``line_scores``, the probability that each non-blank line is good."""

    def compute_marginals(texts: pa.Array) -> list[pa.Array]:
        features, _, offsets = extract_line_features(texts.to_pylist())
        return [to_list_array(model.marginals(features, offsets), offsets)]

    return map_column(
        texts_by_id(documents), "text", compute_marginals, "line_scores array<double>"
    )


def drop_low_quality(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, including duplicates."""
    return documents.filter(_quality_score(documents, model) >= threshold)


def _quality_score(documents: DataFrame, model: LinearChainCRF) -> Column:
    ship_package(documents.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in slice_by_size(texts):
            features, lengths, offsets = extract_line_features(texts[chunk].to_pylist())
            num_docs = len(offsets) - 1
            doc_indices = np.repeat(np.arange(num_docs), np.diff(offsets))
            good_chars = np.bincount(
                doc_indices, lengths * model.marginals(features, offsets), num_docs
            )
            scores[chunk] = good_chars / np.bincount(
                doc_indices, lengths, num_docs
            ).clip(1)
        return pa.array(scores)

    return arrow_udf(score_batch, "double")(sanitized_text())
