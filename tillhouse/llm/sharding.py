"""Size-balanced sharding with Karmarkar-Karp differencing, co-locating identical texts.

Groups of identical texts are hash-partitioned into pools of bounded size, and each pool is balanced
in its own task. Groups too large to balance within a pool are assigned first, using the same
algorithm. Each pool then starts from a proportional share of that load and balances its own groups
on top of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import ship_package
from tillhouse.llm.documents import document_id, sanitized_text
from tillhouse.llm.frames import store
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.running import running_sums

POOL_GROUPS_PER_SHARD = 512
SLOT_BLOCKS = 1024

# A group is heavy if it exceeds the average bytes per pool per shard, divided by this factor.
_HEAVY_PER_PART = 4


def shard_documents(
    documents: DataFrame,
    shards: int,
    carried: Sequence[Column] = (),
    pool_groups_per_shard: int = POOL_GROUPS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``carried`` columns, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one. Identical texts, including duplicate rows,
    share a shard; a group larger than the average shard size gets its own. ``slot`` is a contiguous
    zero-based index within the shard, in deterministic pseudorandom order. Ties between equal sizes
    are broken by text hash.
    """
    if shards < 1 or pool_groups_per_shard < 4 * _HEAVY_PER_PART:
        raise ValueError(
            f"need one shard and {4 * _HEAVY_PER_PART} pool groups for each, or more"
        )
    ship_package(documents.sparkSession)
    size = (octet_length(sanitized_text()).cast("long") + 1).alias("size")
    row = struct(document_id(), size, *carried).alias("row")
    keyed_df = store(documents.select(xxhash64(sanitized_text()).alias("group"), row))
    groups_df = store(keyed_df.groupBy("group").agg(F.sum("row.size").alias("bytes")))
    assignments_df = _assign_groups_to_shards(
        groups_df, shards, shards * pool_groups_per_shard
    ).drop("bytes")
    sharded_df = store(lookup(keyed_df, assignments_df, ["group"]))

    sort_key = xxhash64("row.doc_id", "group")
    block = pmod(sort_key, lit(SLOT_BLOCKS))
    numbered_df = running_sums(
        sharded_df, ["shard"], block, [sort_key, "row.doc_id"], taken=lit(1)
    )
    return numbered_df.select("row.*", "shard", (col("taken") - 1).alias("slot"))


def write_shards(documents: DataFrame, shards: int, output_dir: str) -> None:
    """Write IDs and texts as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df = shard_documents(documents, shards, [col("text")])
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _assign_groups_to_shards(
    groups_df: DataFrame, shards: int, pool_size: int
) -> DataFrame:
    """Assign each ``group`` a ``shard``, balancing ``bytes``. At most half the groups are heavy."""
    n_groups, total_bytes = groups_df.agg(
        count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    n_pools = -(-n_groups // pool_size)
    if n_pools <= 1:
        return _balance_pools(groups_df, 1, [0.0] * shards)
    is_heavy = col("bytes") > total_bytes // (n_pools * shards * _HEAVY_PER_PART)
    heavy_df = store(
        _assign_groups_to_shards(groups_df.filter(is_heavy), shards, pool_size)
    )
    loads = dict(heavy_df.groupBy("shard").sum("bytes").collect())
    light_bytes = total_bytes - sum(loads.values())
    load_per_byte = [loads.get(shard, 0) / light_bytes for shard in range(shards)]
    return union_all(
        heavy_df, _balance_pools(groups_df.filter(~is_heavy), n_pools, load_per_byte)
    )


def _balance_pools(
    groups_df: DataFrame, n_pools: int, load_per_byte: list[float]
) -> DataFrame:
    def assign_shards(pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns("pool").sort_by("group")
        sizes = pool["bytes"].to_pylist()
        pool_bytes = sum(sizes)
        loads = [int(load * pool_bytes) for load in load_per_byte]
        return pool.append_column(
            "shard", pa.array(difference(sizes, loads), pa.int32())
        )

    by_pool = groups_df.withColumn("pool", pmod("group", lit(n_pools))).groupBy("pool")
    return by_pool.applyInArrow(assign_shards, "group long, bytes long, shard int")


def difference(sizes: Sequence[int], initial_loads: Sequence[int]) -> list[int]:
    """Return a shard index for each size, given the shards' ``initial_loads``.

    Each size starts as its own partial partition, and the initial loads form one more. The two
    partitions with the largest spread are merged, pairing the smallest subset of one with the
    largest of the other, until one remains. A partition stores only its non-empty subsets, as
    ascending (bytes, member) pairs.
    """
    shards, n_items = len(initial_loads), len(sizes)
    parents = list(range(n_items + shards))

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        subsets.sort()
        min_load = subsets[0][0] if len(subsets) == shards else 0
        return min_load - subsets[-1][0], subsets

    heap = [make_heap_entry([(size, member)]) for member, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(
            [(load, n_items + shard) for shard, load in enumerate(initial_loads)]
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(len(first) + len(second) - shards, 0)
        subsets = first[overlap:] + second[overlap:]
        for (load_a, root_a), (load_b, root_b) in zip(
            first[:overlap], reversed(second[:overlap])
        ):
            parents[min(root_a, root_b)] = max(root_a, root_b)
            subsets.append((load_a + load_b, max(root_a, root_b)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for member in reversed(range(n_items)):
        parents[member] = parents[parents[member]]
    return [root - n_items for root in parents[:n_items]]
