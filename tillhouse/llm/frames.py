"""DataFrame and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, transform

from tillhouse.operators.bloom import build_filter, probe_filter
from tillhouse.operators.joins import lookup
from tillhouse.scratch import spool
from tillhouse.session import changed_settings

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# An 8 MB Bloom filter, which rejects most non-matches for up to about 30 million keys.
_FILTER_WORDS = 1 << 20


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch folder and let Spark clean up its shuffle files.

    A job with several such steps only needs enough disk for its largest shuffle, not all of them.
    """
    with changed_settings(df.sparkSession, _FREE_SHUFFLE_FILES):
        return spool(df)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once. ``df`` is scanned twice.

    Counts are pre-aggregated before the shuffle, and the join spreads skewed keys across tasks.
    """
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    return lookup(df, duplicate_keys_df, [key], "left_semi")


def bloom_filter_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a wide ``df`` to the smaller ``lookup_df``, which should already be materialised.

    A fixed-size Bloom filter drops most non-matching rows before the shuffle.
    """
    bloom_df = store(build_filter(lookup_df, key, _FILTER_WORDS))
    probed_df = probe_filter(df, key, broadcast(bloom_df), "is_likely")
    return probed_df.filter("is_likely").drop("is_likely").join(lookup_df, key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]
