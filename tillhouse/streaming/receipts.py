"""Streaming jobs for receipt totals, trading sessions and late-arriving receipts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, session_window, when

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_money, sum_or_zero
from tillhouse.functions.clock import hours
from tillhouse.operators.joins import union_all
from tillhouse.operators.running import preceding_max, with_range_block
from tillhouse.plans.sales import RECEIPT_KEY
from tillhouse.schemas import (
    DATE,
    HEADS,
    LINES,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.slots import VersionedTable
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.tables import Tables
from tillhouse.streaming.job import StatefulJob, StreamJob
from tillhouse.streaming.sinks import BatchLog

RECEIPT_TOTALS = TableSpec(
    "receipt_totals",
    columns(
        bill_id=LONG,
        calday=DATE,
        heads=LONG,
        store_code=STRING,
        line_count=LONG,
        items=LONG,
        amount=MONEY_TOTAL,
    ),
    key=tuple(RECEIPT_KEY),
    day_column="calday",
    arrival_column="bill_id",
)

SESSIONS = TableSpec(
    "trading_sessions",
    columns(
        store_code=STRING,
        first_sold_at=TIMESTAMP_NTZ,
        last_sold_at=TIMESTAMP_NTZ,
        receipts=LONG,
    ),
    key=("store_code", "first_sold_at"),
)
SESSION_GAP = "30 minutes"

ON_TIME_RECEIPTS = HEADS.named("on_time_receipts")
LATE_RECEIPTS = HEADS.named("late_receipts").with_columns(newest_sold_at=TIMESTAMP_NTZ)
LATEST_SALES = TableSpec(
    "newest_sales", columns(store_code=STRING, sold_at=TIMESTAMP_NTZ)
)
LATE_AFTER_HOURS = 24
ARRIVAL_ORDER = ["received_at", "bill_id"]


class ReceiptTotals(StreamJob):
    """Aggregates headers and lines into receipt totals, regardless of arrival order or delay.

    Each batch writes partial aggregates per receipt. The few receipts that span batches are
    re-aggregated on read, and their combined totals are persisted during segment compaction.
    """

    inputs = (HEADS, LINES)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.receipts = BatchLog(spark, root, RECEIPT_TOTALS, _sum_receipts)

    def transform(self, streams: Tables) -> DataFrame:
        return union_all(
            streams.heads.selectExpr(*RECEIPT_KEY, "1 AS heads", "store_code"),
            streams.lines.selectExpr(
                *RECEIPT_KEY, "1 AS line_count", "qty AS items", "amount"
            ),
        ).filter(all_not_null("calday"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.receipts.write(_sum_receipts(batch_df), batch_id)

    def result(self) -> DataFrame:
        status = (
            when(col("heads") == 0, "no_head")
            .when(col("line_count") == 0, "no_lines")
            .otherwise("matched")
        )
        receipts_df = _sum_receipts(self.receipts.read()).withColumn("status", status)
        return receipts_df.select(
            *RECEIPT_KEY, "status", "store_code", "line_count", "items", "amount"
        )


class TradingSessions(StatefulJob):
    """Sessionizes each store's sales with a 30-minute inactivity gap.

    Each task merges its receipts into sessions locally, so a busy store shuffles sessions rather
    than receipts to its state partition. A store has at most 48 sessions a day, few enough for a
    full overwrite, which also removes stale sessions that a late receipt has merged.
    """

    inputs = (HEADS,)
    output_mode = "complete"
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        super().__init__(spark, root, state_partitions)
        self.sessions = StoredTable(spark, root, SESSIONS).create()

    def transform(self, streams: Tables) -> DataFrame:
        return (
            streams.heads.filter(all_not_null("store_code", "sold_at"))
            .groupBy("store_code", session_window("sold_at", SESSION_GAP))
            .agg(
                F.min("sold_at").alias("first_sold_at"),
                F.max("sold_at").alias("last_sold_at"),
                count("*").alias("receipts"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.replace_all(batch_df)

    def result(self) -> DataFrame:
        return self.sessions.read()


class LateReceipts(StreamJob):
    """Routes each receipt to the late or on-time table.

    A receipt is late if it was sold over a day before the latest sale already received from its
    store. Batches must arrive in ``received_at`` order. Each batch saves the latest sale time per
    store as the high-water mark for the next.
    """

    inputs = (HEADS,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.on_time = BatchLog(spark, root, ON_TIME_RECEIPTS)
        self.late = BatchLog(spark, root, LATE_RECEIPTS)
        self.newest = VersionedTable(spark, root, LATEST_SALES)

    def transform(self, streams: Tables) -> DataFrame:
        return streams.heads

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = with_range_block(
            batch_df, ["store_code", *ARRIVAL_ORDER], "block"
        )
        heads_df = self.staging.put(bucketed_df, "receipts")
        is_valid = all_not_null("store_code", "sold_at")
        prior_latest_df = self.newest.read_before(batch_id)
        sales_by_store = union_all(prior_latest_df, heads_df.filter(is_valid)).groupBy(
            "store_code"
        )
        valid_df = self.staging.put(
            _with_latest_sale(heads_df.filter(is_valid), prior_latest_df), "compared"
        )
        is_late = col("sold_at") < col("newest_sold_at") - hours(LATE_AFTER_HOURS)
        outputs = {
            self.late: valid_df.filter(is_late),
            self.on_time: union_all(
                valid_df.filter(~is_late.eqNullSafe(True)), heads_df.filter(~is_valid)
            ),
            self.newest: sales_by_store.agg(F.max("sold_at").alias("sold_at")),
        }
        write_tasks = {
            table.path: partial(table.write, df, batch_id)
            for table, df in outputs.items()
        }
        run_concurrently(self.spark, write_tasks)

    def result(self) -> DataFrame:
        return self.late.read()


def _sum_receipts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(RECEIPT_KEY).agg(
        F.max("store_code").alias("store_code"),
        *[sum_or_zero(name).alias(name) for name in ("heads", "line_count", "items")],
        sum_money("amount").alias("amount"),
    )


def _with_latest_sale(df: DataFrame, prior_latest_df: DataFrame) -> DataFrame:
    batch_max_df = preceding_max(
        df, ["store_code"], col("block"), ARRIVAL_ORDER, "sold_at", "near"
    )
    return batch_max_df.join(
        prior_latest_df.toDF("store_code", "earlier"), "store_code", "left"
    ).select(*HEADS.columns, greatest("near", "earlier").alias("newest_sold_at"))
