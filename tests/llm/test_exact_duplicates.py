import hashlib
import random

import pytest
from pyspark.sql.functions import col, lower

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import format_rows as lines_of
from tillhouse.llm.exact_duplicates import (
    content_chunks,
    drop_exact_duplicates,
    exact_duplicates,
)


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, hash_bits):
    rng = random.Random(7)
    long_text = prose(rng, 400)
    head = prose(rng, 20) + "\n"
    tail = prose(rng, 20) + "\n"
    texts = [
        *EDGE_CASE_TEXTS,
        "Ärger",
        "ärger",
        "ÄRGER",
        "K",
        "K",
        "k",
        "x" * 5000,
        "X" * 5000,
    ]
    texts += [
        long_text,
        long_text.replace("b", "B"),
        long_text[:-1],
        long_text + " ",
        head + tail,
        tail + head,
    ]
    normalized = [(text or "").encode().lower() for text in texts]
    rows = (
        exact_duplicates(table(spark, enumerate(texts)), hash_bits)
        .orderBy("doc_id")
        .collect()
    )
    for doc_id, text in enumerate(normalized):
        group = [
            other_id for other_id in range(len(texts)) if normalized[other_id] == text
        ]
        digest = hashlib.sha256(text).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            digest,
        )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "B"), (2, "c"), (None, "c"), (None, "d")]
    groups_df = exact_duplicates(table(spark, rows)).drop("text_sha256")
    assert lines_of(groups_df) == [
        "1 1 1 True",
        "2 2 2 False",
        "2 2 2 True",
        "2 2 2 True",
        "None 2 2 False",
        "None None 1 True",
    ]
    deduped_df = drop_exact_duplicates(table(spark, rows)).withColumn(
        "text", lower("text")
    )
    assert lines_of(deduped_df) == ["1 a", "2 b", "2 c", "None d"]


def test_chunking_is_lossless_and_insertion_shifts_only_nearby_boundaries(spark):
    text = prose(random.Random(8), 200)
    versions_df = table(spark, enumerate([text, f"A new opening {text}", ""]))
    (before,), (after,), (empty,) = versions_df.select(
        content_chunks(col("text"))
    ).collect()
    assert "".join(before) == text and len(before) > 20
    assert before[1:] == after[1:]
    assert empty == [""]
