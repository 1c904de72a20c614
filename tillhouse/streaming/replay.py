"""Replay historical data through a streaming job in its original arrival order.

Stored files do not preserve that order. Backfill with this module instead of streaming them
directly if a job depends on arrival order or its cost grows with the number of days in a batch.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tillhouse.functions import typed_literal
from tillhouse.schemas import TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Tables
from tillhouse.streaming.job import StreamJob, read_inbox

DELIVERIES = 3


def replay(
    job: StreamJob, history: Tables, inbox: str, num_chunks: int = DELIVERIES
) -> None:
    """Copy every row of the job's inputs to ``inbox``, unchanged, in successive chunks.

    After each chunk, the job runs until it has processed all available data. Once the replay is
    complete, it can continue with live files that arrive in the same inbox.
    """
    spark = job.spark

    def split_table(spec: TableSpec) -> list[DataFrame]:
        return _split_into_ranges(history.read(spec), spec.arrival_column, num_chunks)

    chunks = run_concurrently(
        spark, {spec.name: partial(split_table, spec) for spec in job.inputs}
    )

    def write_chunk(spec: TableSpec, index: int) -> None:
        # Rebalance because each range spans only a few source files, which would limit parallelism.
        rebalanced_df = chunks[spec.name][index].hint("rebalance", spec.arrival_column)
        rebalanced_df.write.mode("append").parquet(spec.path_in(inbox))

    for index in range(num_chunks):
        run_concurrently(
            spark, {spec.name: partial(write_chunk, spec, index) for spec in job.inputs}
        )
        job.start(read_inbox(spark, inbox)).awaitTermination()


def _split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into ranges of an ID or timestamp column with roughly equal row counts."""
    percentiles = lit([i / num_ranges for i in range(1, num_ranges)]).cast(
        "array<double>"
    )
    bounds = df.agg(percentile_approx(column, percentiles, 100)).first()[0]
    if bounds is None:
        return [df] + [df.limit(0)] * (num_ranges - 1)
    above_bounds = [
        col(column) > typed_literal(bound, df.schema[column].dataType)
        for bound in bounds
    ]
    return [
        df.filter(a & ~b) for a, b in pairwise([lit(True), *above_bounds, lit(False)])
    ]
