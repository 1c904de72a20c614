"""Weighted PageRank on an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tillhouse.operators.joins import lookup
from tillhouse.scratch import checkpoint, spool

# Each score row holds two numbers, so this limits the broadcast to a few tens of megabytes.
MAX_BROADCAST_NODES = 1_000_000
CHECKPOINT_INTERVAL = 5


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each ``node`` with its ``neighbours``, ``strength`` and ``score``. Scores sum to 1.

    ``edges`` must list each edge once, as two endpoints and a positive weight. For graphs with at
    most ``broadcast_nodes`` nodes, the scores are broadcast to avoid shuffling the edges.
    """
    symmetric_edges = edges.toDF("a", "b", "weight").selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    directed_edges = spool(symmetric_edges)
    degree_aggs = [count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    nodes = checkpoint(directed_edges.groupBy("node").agg(*degree_aggs))
    node_count = nodes.count()
    uniform_score = 1 / max(node_count, 1)
    ranks = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            ranks = checkpoint(ranks)
        scaled_ranks = ranks.select(
            "node", (col("score") / col("strength")).alias("per_weight")
        )
        if node_count <= broadcast_nodes:
            contributions = directed_edges.join(broadcast(scaled_ranks), "node")
        else:
            contributions = lookup(directed_edges, scaled_ranks, ["node"])
        incoming_score = F.sum(col("per_weight") * col("weight"))
        score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
            "score"
        )
        ranks = contributions.groupBy(col("target").alias("node")).agg(
            *degree_aggs, score
        )
    return ranks
