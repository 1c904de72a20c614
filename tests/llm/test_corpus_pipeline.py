import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, junk, prose, generate_sentences, table
from tests.support import to_records
from tillhouse.scratch import spool

CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "cut",
    "spans",
    "kept",
    "score",
    "node",
    "ids",
    "lang",
    "odd.name",
]


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, labelled_folder, codec
):
    rng = random.Random(25)
    duplicate = prose(rng)
    original = prose(rng, 8)
    passage = generate_sentences(rng, 12)
    unique_text = prose(rng, 6)
    long_text = prose(rng, 2000)
    rows = [
        (1, duplicate),
        (2, duplicate.replace("B", "b")),
        (3, original),
        (3, original),
    ]
    rows += [
        (4, apply_random_edits(rng, original, 1)),
        (5, f"{passage}\n{prose(rng, 6)}"),
        (7, passage),
    ]
    rows += [
        (6, f"{passage}\n{unique_text}"),
        (8, junk(rng)),
        (9, None),
        (10, ""),
        (None, long_text),
    ]
    extra_cols = {name: when(col("doc_id") > 2, name) for name in CONFLICTING_COLUMNS}
    docs = table(spark, rows).withColumns(
        {**extra_cols, "n_chars": length("text").cast("long")}
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = spool(stage(spark, docs, labelled_folder))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 3, 4, 5, 6, 7],
        [None, 2, 3, 4, 5, 6, 7],
        [None, 2, 3, 5, 6, 7],
        [None, 2, 3, 5, 6],
    ]
    assert docs.filter("doc_id = 6").first() == (
        6,
        unique_text,
        *CONFLICTING_COLUMNS,
        len(unique_text),
    )

    chunks = to_records(
        corpus_pipeline.pack_sequences(spark, docs, labelled_folder).orderBy("start")
    )
    for row in to_records(docs):
        ids = b"".join(
            chunk["ids"] for chunk in chunks if chunk["doc_id"] == row["doc_id"]
        )
        (decoded,) = codec.decode(
            pa.array([np.frombuffer(ids, "<u4")[:-1]])
        ).to_pylist()
        assert decoded == row["text"].encode()


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
)
def test_stage_handles_empty_input_and_null_rows(spark, labelled_folder, stage):
    for rows in ([], [(None, None)]):
        docs = table(spark, rows).withColumn("n_chars", lit(None).cast("long"))
        expected_count = (
            0 if stage is corpus_pipeline.keep_good_documents else len(rows)
        )
        assert len(stage(spark, docs, labelled_folder).collect()) == expected_count


def test_end_to_end_run_packs_exactly_the_clean_documents(spark, labelled_folder):
    packed_df = corpus_pipeline.run(spark, labelled_folder).select("doc_id").distinct()
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        n for n in range(240) if n % 4
    ]
