"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Documents with identical shingles collapse into one node. Nodes that share a band are candidates,
and buckets with the same minimum node form a candidate group, so each text is shuffled once per
group rather than once per band or pair. Groups are verified in blocks of bounded size, each of
which emits at most one edge per node. Most groups fit in one block and need no further work.

In larger groups each node is assigned to two blocks, which connects a set of duplicates in linear
time. Only the outliers (nodes outside the group's largest component) are then compared with all of
the group's nodes, tile by tile, so no candidate is missed and pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import to_list_array, map_column, lengths_to_offsets
from tillhouse.llm.documents import filter_kept_documents, texts_by_key
from tillhouse.llm.frames import bloom_filter_join, filter_duplicate_keys, store
from tillhouse.llm.weighted_shingles import (
    band_keys,
    merge_classes,
    build_shingles,
    minhash_signature,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import semi_join, lookup, union_all


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Banding has a false negative rate of 1 in 17,000 at the default threshold and 1 in 4 million at
    a similarity of 0.85. The block settings affect only performance, never the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_texts: int = 128
    block_bytes: int = 4 << 20
    stray_blocks: int = 16


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A class is a cluster of documents linked, directly or transitively, by a probability Jaccard
    similarity at or above the threshold. The document with the lowest id is kept and supplies the
    ``class_id``; null ids sort last, and ties are broken by text hash. Texts shorter than a shingle
    match only texts with the same words, so all blank texts form one cluster. Duplicate rows are
    counted once.
    """
    return _cluster_documents(documents, similarity).select(
        "doc.doc_id", col("keeper.doc_id").alias("class_id"), "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row from each cluster found by ``near_duplicates``."""
    return filter_kept_documents(documents, _cluster_documents(documents, similarity))


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = store(_compute_sketches(documents, similarity))
    members = store(_find_candidate_groups(sketches, similarity))
    candidates = (
        semi_join(sketches, members, ["node"]).groupBy("node").agg(F.min("doc"))
    )
    candidate_docs = bloom_filter_join(
        texts_by_key(documents), store(candidates.toDF("node", "doc")), "doc"
    )
    texts = store(candidate_docs.select("node", "text").dropDuplicates(["node"]))

    block_ids = array_distinct(array(_block(0, "blocks"), _block(1, "blocks")))
    blocks = members.select("pivot", "node", explode(block_ids).alias("tile"))
    edges = _verify(blocks.withColumn("component", col("node")), texts, similarity)
    components = connected_components(edges)
    multi_block_members = store(
        _with_components(members.filter("blocks > 1"), components)
    )
    if not multi_block_members.isEmpty():
        extra_edges = store(
            _verify(
                _build_comparison_tiles(multi_block_members, texts, similarity),
                texts,
                similarity,
            )
        )
        if not extra_edges.isEmpty():
            components = connected_components(union_all(components, extra_edges))

    doc_components = store(
        _with_components(sketches.select("doc", "node").distinct(), components)
    )
    canonical_doc = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"].alias("keeper")
    clusters = doc_components.groupBy("component").agg(
        canonical_doc, count("*").alias("class_size")
    )
    return lookup(doc_components, clusters, ["component"]).withColumn(
        "kept", expr("doc = keeper")
    )


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        nodes, signatures = [], []
        for text in texts.to_pylist():
            shingles = build_shingles(text, similarity.shingle_words)
            nodes.append(shingles.digest())
            signatures.append(
                minhash_signature(shingles, similarity.bands * similarity.band_slots)
            )
        keys = band_keys(np.stack(signatures), similarity.bands)
        offsets = np.arange(len(texts) + 1) * similarity.bands
        return [pa.array(nodes, pa.binary()), to_list_array(keys.ravel(), offsets)]

    texts = texts_by_key(documents).withColumn("bytes", octet_length("text"))
    return map_column(texts, "text", sketch_batch, "node binary, bands array<long>")


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group each ``node`` by the ``pivot`` (minimum node) of every LSH bucket it shares."""
    nodes = sketches.select("node", "bytes", "bands").dropDuplicates(["node"])
    collisions = store(
        filter_duplicate_keys(
            nodes.select("node", "bytes", explode("bands").alias("band")), "band"
        )
    )
    pivots = collisions.groupBy("band").agg(F.min("node").alias("pivot"))
    members = lookup(collisions, pivots, ["band"]).drop("band").distinct()
    return lookup(members, _count_blocks(members, similarity, "blocks"), ["pivot"])


def _count_blocks(
    members: DataFrame, similarity: SimilarityConfig, name: str
) -> DataFrame:
    num_texts = count("node")
    num_blocks = greatest(
        num_texts / similarity.block_texts, F.sum("bytes") / similarity.block_bytes
    )
    return members.groupBy("pivot").agg(least(ceil(num_blocks), num_texts).alias(name))


def _block(seed: int, num_blocks_col: str) -> Column:
    return pmod(xxhash64(lit(seed), "pivot", "node"), num_blocks_col)


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(nodes, components, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each component to the lowest component it merges with, per ``pivot`` and ``tile``."""
    shingle_size = similarity.shingle_words

    def find_edges(tile: pa.Table) -> pa.Table:
        component_ids, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        shingles = [
            build_shingles(text, shingle_size) for text in tile["text"].to_pylist()
        ]
        roots = np.arange(len(component_ids))
        roots[labels] = merge_classes(shingles, labels, similarity.threshold)
        is_merged = roots < np.arange(len(component_ids))
        endpoints = [
            pa.array(ids, pa.binary())
            for ids in (component_ids[is_merged], component_ids[roots[is_merged]])
        ]
        return pa.table(endpoints, names=["node", "component"])

    grouped = lookup(tiles, texts, ["node"]).drop("node").groupBy("pivot", "tile")
    return grouped.applyInArrow(find_edges, "node binary, component binary")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a node in another component, in linear time.

    A node's overlap is the weighted fraction of its shingles that also occur in other components.
    No pair can share more than that, so a node's overlap and the maximum overlap in its candidate
    group give an upper bound on its similarity. This prunes groups that share only a common
    passage, as well as large clusters that are only loosely similar to each other.
    """

    def compute_shingle_weights(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = [
            build_shingles(text, similarity.shingle_words) for text in batch.to_pylist()
        ]
        hashes, weights = map(np.concatenate, zip(*shingle_sets))
        structs = pa.StructArray.from_arrays(
            [hashes.view(np.int64), weights], ["shingle", "share"]
        )
        return [
            to_list_array(
                structs,
                lengths_to_offsets([len(shingles.hashes) for shingles in shingle_sets]),
            )
        ]

    schema = "shingles array<struct<shingle long, share double>>"
    nodes = members.select("node", xxhash64("component").alias("owner")).distinct()
    node_shingles = store(
        map_column(texts.join(nodes, "node"), "text", compute_shingle_weights, schema)
    )
    exploded = node_shingles.select("node", "owner", inline("shingles"))
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("owner") < F.max("owner")).alias("crosses")
    )
    shared_shingles = lookup(
        exploded, shingle_flags.filter("crosses"), ["shingle"], "left_semi"
    )
    overlaps = shared_shingles.groupBy("node").agg(F.sum("share").alias("p"))
    member_overlaps = store(members.join(overlaps, "node"))
    max_overlaps = member_overlaps.groupBy("pivot").agg(F.max("p").alias("q"))
    upper_bound = F.round(expr("p * q / (p + q - p * q)"), 6)
    return lookup(member_overlaps, max_overlaps, ["pivot"]).filter(
        upper_bound >= similarity.threshold
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    """Return the members outside the largest component of their candidate group."""
    sizes = members.groupBy("pivot", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("component")
    return lookup(
        members, sizes.groupBy("pivot").agg(largest), ["pivot", "component"], "anti"
    )


def _build_comparison_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair every outlier block with every member block in a candidate group.

    Each outlier block replicates the group's texts once. Above ``stray_blocks`` outlier blocks, it
    is cheaper to shuffle the group's shingles first and tile only the members that could match.
    """
    outliers = store(_exclude_largest_component(members))
    oversized_groups = _count_blocks(outliers, similarity, "rows").filter(
        f"rows > {similarity.stray_blocks}"
    )
    if not oversized_groups.isEmpty():
        pruned_members = _prune_candidates(
            lookup(members, oversized_groups, ["pivot"], "semi"), texts, similarity
        )
        members = store(
            union_all(
                lookup(members, oversized_groups, ["pivot"], "anti"), pruned_members
            )
        )
        outliers = store(_exclude_largest_component(members))
    grid_rows = _count_blocks(outliers, similarity, "rows")
    grid_shapes = store(
        grid_rows.join(_count_blocks(members, similarity, "columns"), "pivot")
    )

    def assign_tiles(nodes: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        bucketed = lookup(nodes, grid_shapes, ["pivot"]).withColumn(
            hash_axis, _block(2, hash_axis)
        )
        tiled = bucketed.withColumn(
            explode_axis, explode(sequence(lit(0), col(explode_axis) - 1))
        )
        return tiled.select(
            "pivot", "node", "component", struct("rows", "columns").alias("tile")
        )

    return union_all(
        assign_tiles(outliers, "rows", "columns"),
        assign_tiles(members, "columns", "rows"),
    )
