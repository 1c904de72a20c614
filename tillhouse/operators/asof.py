"""As-of (point-in-time) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillhouse.functions.clock import day_of
from tillhouse.functions.dates import week_start
from tillhouse.operators.joins import semi_join, lookup, union_all
from tillhouse.operators.running import preceding_max
from tillhouse.scratch import checkpoint, spool


def asof_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest strictly earlier event with the same keys as the struct ``output_col``.

    Timestamp ties resolve to the greatest event, comparing the remaining columns in order. Keys and
    timestamps must not be null. To avoid a many-to-many join, both sides are unioned and aggregated
    to one row per key and timestamp, and the latest event is then forward-filled.
    """
    left = spool(left)
    value_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    matched_events = semi_join(events, left, keys)
    timeline = (
        union_all(
            matched_events.select(
                *keys, time_col, struct(time_col, *value_cols).alias("event")
            ),
            left.select(*keys, time_col, lit(True).alias("probed")),
        )
        .groupBy(*keys, time_col)
        .agg(F.max("event").alias("event"), F.max("probed").alias("probed"))
    )
    filled = preceding_max(
        checkpoint(timeline),
        keys,
        week_start(day_of(time_col)),
        [time_col],
        "event",
        output_col,
    )
    return lookup(
        left,
        filled.filter("probed").select(*keys, time_col, output_col),
        [*keys, time_col],
    )
