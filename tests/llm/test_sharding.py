import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import assert_same_table, to_records, merge_by_key
from tillhouse.llm import queries
from tillhouse.llm.documents import read_documents
from tillhouse.llm.sharding import difference, shard_documents, write_shards


def check_shard_sizes(rows):
    """Validate row sizes, slots and co-location of identical texts; return sorted shard loads."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    loads = Counter()
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[row["text"] or ""].add(row["shard"])
        loads[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads.values())


def test_differencing_outperforms_greedy_largest_first():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(difference(sizes, [0, 0]), sizes)) == [14, 16]


@pytest.mark.parametrize("shards", [1, 2, 3, 8])
def test_shard_loads_match_reference_karmarkar_karp(shards):
    rng = random.Random(shards)
    sizes = rng.sample(range(1, 10**12), 60)
    loads = rng.sample(range(10**12), shards)
    tuples = [
        np.sort(loads),
        *(np.array([0] * (shards - 1) + [size]) for size in sizes),
    ]
    while len(tuples) > 1:
        tuples.sort(key=np.ptp)
        tuples.append(np.sort(tuples.pop() + tuples.pop()[::-1]))
    totals = np.bincount(difference(sizes, loads), sizes, shards) + loads
    assert sorted(totals) == list(tuples[0])


def test_balances_skewed_groups_and_isolates_oversized_group(spark):
    rng = random.Random(6)
    texts = [f"{n} " + "x" * rng.randint(1, 200) for n in range(1500)]
    texts += ["giant" * 40] * 750 + ["heavy" * 30] * 300 + ["long" * 5000]
    documents = table(spark, enumerate(texts))
    sharded_df, resharded_df = (
        shard_documents(df, 4, [df.text], pool_groups_per_shard=32)
        for df in (documents, documents.repartition(7))
    )
    *other_loads, max_load = check_shard_sizes(to_records(sharded_df))
    assert max_load == 750 * 201
    assert other_loads[-1] - other_loads[0] < other_loads[0] / 1000
    assert_same_table(sharded_df, resharded_df)


def test_writes_edge_case_and_duplicate_rows_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, "a"), (5, "a"), (None, "b"), (None, "c")]
    write_shards(table(spark, rows), 3, str(tmp_path / "shards"))
    written_rows = to_records(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert len(check_shard_sizes(written_rows)) == 3
    for file in (tmp_path / "shards").rglob("*.parquet"):
        slots = [row.slot for row in spark.read.parquet(str(file)).collect()]
        assert slots == sorted(slots)


def test_shards_are_balanced_on_sample_data(spark, sample_folder):
    documents = read_documents(spark, sample_folder)
    rows = merge_by_key(
        queries.balanced_shards(spark, sample_folder), documents, "doc_id"
    )
    loads = check_shard_sizes(rows)
    assert len(loads) == 8 and loads[-1] - loads[0] <= 16
    assert all(row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in rows)
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
