"""Lloyd's k-means with custom initial assignments, which MLlib's estimator does not support.

The sum of squared distances never increases, so the result is no worse than the initial clustering.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

CENTROID_DECIMALS = 12


def refine_clusters(points: DataFrame, features_col: str) -> DataFrame:
    """Refine the integer ``cluster`` labels and add each point's ``distance`` to its centroid.

    Each iteration scans ``points`` once and collects only the centroids. The loop stops when the
    centroids repeat, which is guaranteed because the number of possible assignments is finite.
    """
    assigned = points
    centroids = _compute_centroids(points, features_col)
    seen = []
    while (current := _round_centroids(centroids)) not in seen:
        seen.append(current)
        assigned = points.withColumn("cluster", _nearest_cluster(features_col, current))
        centroids = _compute_centroids(assigned, features_col)
    centroid = _as_map(centroids)[col("cluster")]
    return assigned.withColumn(
        "distance", sqrt(_squared_distance(features_col, centroid))
    )


def _compute_centroids(points: DataFrame, features_col: str) -> dict[int, list[float]]:
    coordinates = points.select(
        "cluster", posexplode(features_col).alias("axis", "value")
    )
    centroids: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(
        coordinates.groupBy("cluster", "axis").avg("value").collect()
    ):
        centroids.setdefault(cluster, []).append(mean)
    return centroids


def _round_centroids(centroids: dict[int, list[float]]) -> dict[int, list[float]]:
    """Round centroids to remove floating-point noise that depends on summation order."""
    return {
        key: [round(x, CENTROID_DECIMALS) for x in centroid]
        for key, centroid in centroids.items()
    }


def _as_map(centroids: dict[int, list[float]]) -> Column:
    entries = json.dumps(
        [{"key": key, "value": centroid} for key, centroid in centroids.items()]
    )
    schema = "array<struct<key: int, value: array<double>>>"
    return map_from_entries(from_json(lit(entries), schema))


def _nearest_cluster(features_col: str, centroids: dict[int, list[float]]) -> Column:
    def score_centroid(entry: Column) -> Column:
        return struct(
            _squared_distance(features_col, entry["value"]),
            entry["key"].alias("cluster"),
        )

    return array_min(transform(map_entries(_as_map(centroids)), score_centroid))[
        "cluster"
    ]


def _squared_distance(features_col: str, centroid: Column) -> Column:
    squared_diffs = zip_with(features_col, centroid, lambda x, c: (x - c) * (x - c))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
