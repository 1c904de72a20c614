"""Idempotent sinks that apply each micro-batch exactly once, even if Spark retries it."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from itertools import batched, groupby
from math import ceil, inf

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, trunc, when

from tillhouse.functions import all_not_null, null_safe_isin, typed_literal
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import first_of_month
from tillhouse.operators.joins import union_all
from tillhouse.schemas import DATE, LONG, TableSpec
from tillhouse.scratch import Staging
from tillhouse.session import glob_paths
from tillhouse.sources.slots import Segment, SegmentedTable
from tillhouse.sources.stored import NULL_PARTITION, MonthlyTable
from tillhouse.sources.tables import MONTH, conform_to_schema

Transform = Callable[[DataFrame], DataFrame]
DayRanges = Sequence[tuple]

SEGMENTS_PER_MERGE = 8
LARGEST_SEGMENT_BATCHES = 4096
RANGES_PER_READ = 8


class BatchLog(SegmentedTable):
    """An append-only table in which each batch writes one segment, partitioned by month.

    Segments with the same batch count are compacted eight at a time, so a year of five-minute
    batches takes about fifty segments and each row is rewritten four times. ``combine`` optionally
    aggregates the rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        combine: Transform | None = None,
    ):
        super().__init__(spark, root, spec)
        self.combine = combine or (lambda df: df)
        self.order = [name for name in (spec.day_column, spec.arrival_column) if name]

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first, excluding those superseded by compaction."""
        active: list[Segment] = []
        for segment in sorted(self.sealed_slots(), key=lambda s: (s.first, -s.last)):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def read(self) -> DataFrame:
        return self._read(self.segments())

    def read_latest_batch(self) -> DataFrame:
        return self._read(self.segments()[-1:])

    def ranges_of(self, df: DataFrame) -> DayRanges:
        """Return the minimum and maximum of the arrival column for each day in ``df``."""
        day_col = self.spec.day_column
        arrival_col = self.spec.arrival_column
        return df.groupBy(day_col).agg(F.min(arrival_col), F.max(arrival_col)).collect()

    def read_near(
        self, df_or_ranges: DataFrame | DayRanges, before_batch: float = inf
    ) -> DataFrame:
        """Read logged rows for the given days, within each day's range of the arrival column.

        Other month partitions are pruned before listing, and other days and ranges are skipped
        within files. Every row read is tested against every range, so adjacent ranges are merged
        when there are more than eight. Pass precomputed ranges instead of a DataFrame to save a scan.
        """
        segments = [
            segment for segment in self.segments() if segment.last < before_batch
        ]
        if not segments:
            return self._read_folders()
        day_col = self.spec.day_column
        arrival_col = self.spec.arrival_column
        ranges = (
            self.ranges_of(df_or_ranges)
            if isinstance(df_or_ranges, DataFrame)
            else df_or_ranges
        )
        months = {
            str(first_of_month(day)) if day else NULL_PARTITION for day, *_ in ranges
        }
        valid_ranges = sorted(
            (row for row in ranges if row[1] is not None), key=lambda row: str(row[0])
        )
        arrival_type = self.spec.schema[arrival_col].dataType
        predicate = isnull(arrival_col)
        for range_group in batched(
            valid_ranges, ceil(len(valid_ranges) / RANGES_PER_READ) or 1
        ):
            days, lows, highs = zip(*range_group)
            low = typed_literal(min(lows), arrival_type)
            high = typed_literal(max(highs), arrival_type)
            predicate |= null_safe_isin(day_col, days) & col(arrival_col).between(
                low, high
            )
        return self._read(segments, months).filter(predicate)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, then compact earlier segments if needed."""
        segments = self.segments()
        if not segments or segments[-1].last < batch_id:
            self._fill(self._writer(df), batch_id, batch_id, segments)
        if len(segments) >= SEGMENTS_PER_MERGE:
            self._merge_once()

    def write_unseen(
        self, df: DataFrame, batch_id: int, ranges: DayRanges | None = None
    ) -> None:
        """Write rows deduplicated within and across batches. Pass known ``ranges`` to save a scan."""
        existing_df = self.read_near(
            df if ranges is None else ranges, before_batch=batch_id
        )
        self.write(df.select(self.spec.columns).subtract(existing_df), batch_id)

    def _merge_once(self) -> None:
        segments = self.segments()
        for batch_count, tier in groupby(
            segments[:-1], key=lambda s: s.last - s.first + 1
        ):
            candidates = list(tier)[:SEGMENTS_PER_MERGE]
            if (
                len(candidates) == SEGMENTS_PER_MERGE
                and batch_count < LARGEST_SEGMENT_BATCHES
            ):
                clustering_cols = self.order or self.spec.key
                compacted_df = self.combine(self._read(candidates)).repartitionByRange(
                    *clustering_cols
                )
                self._fill(
                    self._writer(compacted_df),
                    candidates[0].first,
                    candidates[-1].last,
                    segments,
                )
                return

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        day = (
            col(self.spec.day_column) if self.spec.day_column else lit(None).cast(DATE)
        )
        output_df = conform_to_schema(df, self.spec).withColumn(
            MONTH, trunc(day, "month")
        )
        return output_df.sortWithinPartitions(MONTH, *self.order).write.partitionBy(
            MONTH
        )

    def _read(
        self, segments: Sequence[Segment], months: Collection[str] = ("*",)
    ) -> DataFrame:
        if not segments or not months:
            return self._read_folders()
        segment_glob = ",".join(segment.name for segment in segments)
        month_glob = ",".join(months)
        paths = glob_paths(
            self.spark, f"{self.path}/{{{segment_glob}}}/{MONTH}={{{month_glob}}}"
        )
        return self._read_folders(*[path.toString() for path in paths])


class RunningTotalsTable:
    """A keyed table of running totals updated by each batch, intended for few rows per day.

    Each row records the last batch ID applied to it, so retries are idempotent per row, even if
    the previous attempt wrote only some of the partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        finish: Transform | None = None,
    ):
        """Create the table. ``finish`` can filter the totals and add non-aggregated columns."""
        self.key = list(spec.key)
        self.finish = finish or (lambda df: df)
        self.table = MonthlyTable(
            spark, root, spec.with_columns(last_batch=LONG)
        ).create()
        self.staging = Staging(spark)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Sum ``df`` by key and add the results to the totals in the affected month partitions."""
        measure_cols = [
            n for n in self.table.spec.columns if n in df.columns and n not in self.key
        ]
        deltas_df = df.groupBy(self.key).agg(
            *[sum_or_zero(name).alias(name) for name in measure_cols]
        )
        staged_df = self.staging.put(deltas_df, "added")
        months = self.table.partitions_of(staged_df)

        def merge_total(name: str) -> Column:
            stored_total = F.sum(when(all_not_null("last_batch"), col(name)))
            return when(F.max("last_batch") >= batch_id, stored_total).otherwise(
                F.sum(name)
            )

        totals_df = (
            union_all(self.table.read_partitions(months), staged_df)
            .groupBy(self.key)
            .agg(
                lit(batch_id).alias("last_batch"),
                *[merge_total(n).alias(n) for n in measure_cols],
            )
        )
        self.table.replace_partitions(
            self.table.compacted(self.finish(totals_df)), months
        )
