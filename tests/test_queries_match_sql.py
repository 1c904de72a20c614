"""Test each query that has an exact expected output against an independent SQL implementation."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_table, run_sql
from tillhouse.catalog import discover_queries

QUERIES = discover_queries()


def sql_of(name):
    module = QUERIES[name].__module__.rpartition(".")[0] + ".duckdb_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def compare(spark, name, folder):
    expected = run_sql(folder, sql_of(name))
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, folder), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_folder, sample_folder):
    """Run the selected cases concurrently, as one query on small tables leaves most cores idle."""
    folders = {"messy": messy_folder, "sample": sample_folder}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(compare, spark, name, folders[dataset])
        for name, dataset in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
