"""Tests for invariants shared by all operators."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import apply_random_edits, junk, prose, table
from tests.support import assert_same_table, get_query_plan
from tillhouse.llm import duckdb_sql, frames, queries
from tillhouse.llm.byte_pairs import encode_and_decode
from tillhouse.llm.exact_duplicates import exact_duplicates
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_model import score_quality
from tillhouse.llm.quality_rules import check_rules
from tillhouse.llm.repeated_passages import dedupe_passages
from tillhouse.llm.sharding import shard_documents
from tillhouse.llm.similar_lines import dedupe_lines
from tillhouse.llm.token_counts import count_tokens
from tillhouse.scratch import spool

# Maps each operator to its arguments after the documents DataFrame (fixture names or literals).
OPERATORS = {
    encode_and_decode: ["codec"],
    score_quality: ["quality_model"],
    near_duplicates: [],
    count_tokens: ["pieces"],
    pack_documents: ["codec"],
    shard_documents: [3],
    exact_duplicates: [],
    dedupe_lines: [],
    dedupe_passages: [],
    check_rules: [],
}
INTERNAL_COLUMN_NAMES = (
    """bytes count cut doc group hash ids kept length line lines n_words node offset
pool removed row score shard size slot spans start words""".split()
)


@pytest.fixture(params=OPERATORS, ids=lambda operator: operator.__name__)
def operator(request):
    args = [
        request.getfixturevalue(arg) if isinstance(arg, str) else arg
        for arg in OPERATORS[request.param]
    ]
    return lambda documents: request.param(documents, *args)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(24)
    text = prose(rng)
    return table(
        spark,
        enumerate([text, text, apply_random_edits(rng, text, 1), junk(rng), None]),
    )


def test_operator_handles_conflicting_columns_and_empty_input(
    spark, operator, documents
):
    wide_df = documents.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit(None).cast("date"))
    )
    expected_df, actual_df, empty_df = map(
        operator, (documents, wide_df, table(spark, []))
    )
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert (empty_df.collect(), empty_df.dtypes) == ([], expected_df.dtypes)


@pytest.mark.parametrize("built_in", [exact_duplicates, dedupe_lines, check_rules])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    monkeypatch, documents, built_in
):
    plans = []
    monkeypatch.setattr(
        frames, "spool", lambda df: plans.append(get_query_plan(df)) or spool(df)
    )
    plans.append(get_query_plan(built_in(documents)))
    assert len(plans) > 1
    assert not re.search("Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.rule_outcomes]
)
def test_query_matches_duckdb_reference(spark, sample_folder, query):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = pa.table(
            connection.sql(getattr(duckdb_sql, query.__name__.upper())).arrow()
        )
    assert_same_table(query(spark, sample_folder), expected)
