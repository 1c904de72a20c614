"""Streaming jobs that aggregate door counter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.clock import hour_start, hours
from tillhouse.operators.joins import union_all
from tillhouse.schemas import (
    HEADS,
    LONG,
    STRING,
    TRAFFIC,
    TIMESTAMP_NTZ,
    TableSpec,
    columns,
)
from tillhouse.sources.tables import Tables
from tillhouse.stores.footfall import union_visits_and_sales, with_conversion
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.sinks import BatchLog, RunningTotalsTable

HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    columns(
        store_code=STRING,
        hour_start=TIMESTAMP_NTZ,
        readings=LONG,
        bad_readings=LONG,
        visitors=LONG,
    ),
    key=("store_code", "hour_start"),
    day_column="hour_start",
)

CONVERSION_WINDOWS = TableSpec(
    "conversion_windows",
    columns(
        store_code=STRING, window_start=TIMESTAMP_NTZ, receipts=LONG, visitors=LONG
    ),
    key=("store_code", "window_start"),
    day_column="window_start",
)
WINDOW_HOURS = 3


class HourlyTraffic(StreamJob):
    """Maintains hourly counts of visitors, readings and invalid readings per store."""

    inputs = (TRAFFIC,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.readings = BatchLog(spark, root, TRAFFIC)
        self.hourly = RunningTotalsTable(spark, root, HOURLY_TRAFFIC)

    def transform(self, streams: Tables) -> DataFrame:
        return streams.traffic.filter(all_not_null("store_code", "read_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.write_unseen(batch_df, batch_id)
        is_valid = col("visitors") >= 0
        deltas_df = self.readings.read_latest_batch().select(
            "store_code",
            hour_start("read_at").alias("hour_start"),
            lit(1).alias("readings"),
            when(is_valid, 0).otherwise(1).alias("bad_readings"),
            when(is_valid, col("visitors")).otherwise(0).alias("visitors"),
        )
        self.hourly.add(deltas_df, batch_id)

    def result(self) -> DataFrame:
        return self.hourly.read()


class SlidingConversion(StreamJob):
    """Maintains receipts, visitors and conversion per store in three-hour windows sliding hourly."""

    inputs = (HEADS, TRAFFIC)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.readings = BatchLog(spark, root, TRAFFIC)
        self.windows = RunningTotalsTable(spark, root, CONVERSION_WINDOWS)

    def transform(self, streams: Tables) -> DataFrame:
        return union_all(streams.heads.select("store_code", "sold_at"), streams.traffic)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.write_unseen(
            batch_df.filter(all_not_null("store_code", "read_at")), batch_id
        )
        hourly_df = (
            union_visits_and_sales(batch_df, self.readings.read_latest_batch())
            .groupBy("store_code", hour_start("time").alias("hour"))
            .agg(
                sum_or_zero("receipts").alias("receipts"),
                sum_or_zero("visitors").alias("visitors"),
            )
        )
        window_starts = array(
            *[col("hour") - hours(offset) for offset in range(WINDOW_HOURS)]
        )
        self.windows.add(
            hourly_df.withColumn("window_start", explode(window_starts)), batch_id
        )

    def result(self) -> DataFrame:
        return with_conversion(self.windows.read())
