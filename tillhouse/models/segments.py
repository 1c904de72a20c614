"""Store segmentation by hourly sales profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import integer_divide
from tillhouse.operators.kmeans import refine_clusters
from tillhouse.operators.running import running_sums
from tillhouse.scratch import checkpoint

NUM_SEGMENTS = 4
MIN_RECEIPTS = 30


def hourly_profiles(headers: DataFrame) -> DataFrame:
    """Return each store's distribution of receipts over the 24 hours, and its ``mean_hour``."""
    store_stats = (
        headers.filter(all_not_null("store_code", "sold_at"))
        .groupBy("store_code", F.hour("sold_at").alias("hour"))
        .count()
        .groupBy("store_code")
        .agg(
            F.sum("count").alias("receipts"),
            expr("sum(hour * count) / sum(count)").alias("mean_hour"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
    )
    profile = transform(
        sequence(lit(0), lit(23)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("receipts"),
    )
    return store_stats.withColumn("profile", profile).drop("by_hour")


def segment_stores(headers: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster hourly profiles with k-means, initialised from quantile bins of ``mean_hour``.

    Segments are numbered in the order of their lowest store codes.
    """
    profiles = checkpoint(
        hourly_profiles(headers).filter(col("receipts") >= MIN_RECEIPTS)
    )
    minute_bucket = floor(col("mean_hour") * 60)
    ranked = running_sums(
        profiles, [], minute_bucket, ["mean_hour", "store_code"], place=lit(1)
    )
    initial_cluster = integer_divide((col("place") - 1) * k, col("place_total")).cast(
        "int"
    )
    stores = refine_clusters(
        checkpoint(ranked.withColumn("cluster", initial_cluster)), "profile"
    )

    min_codes = (
        stores.groupBy("cluster").agg(F.min("store_code").alias("code")).collect()
    )
    cluster_ids = [row.cluster for row in sorted(min_codes, key=lambda row: row.code)]
    segment = array_position(lit(cluster_ids).cast("array<int>"), col("cluster")).cast(
        "int"
    )
    return stores.select("store_code", "receipts", segment.alias("segment"), "distance")
