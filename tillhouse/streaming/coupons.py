"""Streaming jobs for coupon ingestion, promotion spend and code reuse alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillhouse.functions import all_not_null
from tillhouse.operators.joins import semi_join, lookup, union_all
from tillhouse.operators.running import running_sums, with_range_block
from tillhouse.plans.pricing import priced_coupons
from tillhouse.promotions.misuse import coupons_with_codes
from tillhouse.schemas import (
    COUPON_FILES,
    COUPONS,
    DATE,
    LONG,
    MONEY_TOTAL,
    QUARANTINE,
    STRING,
    TableSpec,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import (
    get_valid_records,
    number_lines,
    parse_lines,
    get_rejected_lines,
)
from tillhouse.sources.stored import distinct_values
from tillhouse.sources.tables import Tables, empty_dataframe
from tillhouse.streaming.job import ROCKSDB, StatefulJob, StreamJob
from tillhouse.streaming.sinks import BatchLog, RunningTotalsTable

PROMO_SPEND = TableSpec(
    "promo_spend",
    columns(
        promo_id=LONG,
        calday=DATE,
        priced_coupons=LONG,
        unpriced_coupons=LONG,
        discount=MONEY_TOTAL,
    ),
    key=("promo_id", "calday"),
    day_column="calday",
)

CODE_USES = TableSpec(
    "code_uses",
    columns(coupon_id=LONG, code=STRING, store_code=STRING, calday=DATE),
    key=("coupon_id",),
)
USE = CODE_USES.columns

REUSED_CODES = TableSpec(
    "reused_code_uses",
    columns(
        coupon_id=LONG,
        code=STRING,
        first_coupon_id=LONG,
        use_no=LONG,
        store_code=STRING,
        calday=DATE,
    ),
    key=("coupon_id",),
)


class CouponFileIngest(StreamJob):
    """Parses incoming coupon files, deduplicates valid records and quarantines invalid lines."""

    inputs = (COUPON_FILES,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.coupons = BatchLog(spark, root, COUPONS)
        self.quarantine = BatchLog(spark, root, QUARANTINE)

    def transform(self, streams: Tables) -> DataFrame:
        return streams.read(COUPON_FILES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        parsed_df = self.staging.put(parse_lines(lines_df, COUPONS), "parsed_lines")
        writes = {
            "good": partial(
                self.coupons.write_unseen, get_valid_records(parsed_df), batch_id
            ),
            "bad": partial(
                self.quarantine.write, get_rejected_lines(parsed_df), batch_id
            ),
        }
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.coupons.read()


class PromoSpend(StreamJob):
    """Prices new coupons against static receipt lines and maintains each promotion's daily spend."""

    inputs = (COUPONS,)

    def __init__(self, spark: SparkSession, root: str, static_tables: Tables):
        super().__init__(spark, root)
        self.at_rest = static_tables
        self.coupons = BatchLog(spark, root, COUPONS)
        self.spend = RunningTotalsTable(spark, root, PROMO_SPEND)

    def transform(self, streams: Tables) -> DataFrame:
        return streams.coupons.filter(all_not_null("promo_id", "calday"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.coupons.write_unseen(batch_df, batch_id)
        new_coupons_df = self.coupons.read_latest_batch()
        filtered_tables = self.at_rest.on_days(
            distinct_values(new_coupons_df, col("calday"))
        )
        priced_df = priced_coupons(filtered_tables.replacing(COUPONS, new_coupons_df))
        deltas_df = new_coupons_df.join(
            priced_df.select("coupon_id", "discount"), "coupon_id", "left"
        ).selectExpr(
            *PROMO_SPEND.key,
            "int(discount IS NOT NULL) AS priced_coupons",
            "int(discount IS NULL) AS unpriced_coupons",
            "discount",
        )
        self.spend.add(deltas_df, batch_id)

    def result(self) -> DataFrame:
        return self.spend.read()


class CodeReuseAlerts(StatefulJob):
    """Emits an alert for every use of a code except the first (the lowest ``coupon_id``).

    The state store tracks each code's min and max use, which are independent of arrival order.
    Nearly all codes are used once and need no further processing. Each micro-batch assigns sequence
    numbers only for the reused codes it contains, and writes only new or renumbered uses.
    """

    inputs = (COUPONS,)
    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        super().__init__(spark, root, state_partitions)
        self.all_uses = BatchLog(spark, root, CODE_USES)
        self.numbered = BatchLog(spark, root, REUSED_CODES, _latest_use_numbers)

    def transform(self, streams: Tables) -> DataFrame:
        uses_df = coupons_with_codes(streams.coupons).select(USE)
        return union_all(uses_df, _min_max_uses(uses_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = self.staging.put(batch_df, "arrived")
        incoming_df = staged_df.filter(all_not_null("coupon_id"))
        reused_codes_df = staged_df.filter("lowest < highest")
        self.all_uses.write(incoming_df, batch_id)
        batch_uses_df = semi_join(incoming_df, reused_codes_df, ["code"])
        logged_df = _latest_use_numbers(
            semi_join(self.numbered.read(), reused_codes_df, ["code"])
        )
        previous_df = self.staging.put(logged_df, "before")
        state_uses_df = reused_codes_df.select(inline(array("lowest", "highest")))
        combined_df = union_all(
            batch_uses_df,
            previous_df,
            state_uses_df,
            self._hidden_uses(reused_codes_df, batch_uses_df, previous_df),
        )
        bucketed_df = with_range_block(
            combined_df.select(USE).distinct(), ["code", "coupon_id"], "block"
        )
        uses_df = self.staging.put(bucketed_df, "known")
        first_ids_df = uses_df.groupBy("code").agg(
            F.min("coupon_id").alias("first_coupon_id")
        )
        numbered_df = running_sums(
            uses_df, ["code"], col("block"), ["coupon_id"], use_no=lit(1)
        )
        updated_df = lookup(numbered_df, first_ids_df, ["code"])
        self.numbered.write(
            updated_df.join(previous_df, ["coupon_id", "use_no"], "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return _latest_use_numbers(self.numbered.read().filter("use_no > 1"))

    def _hidden_uses(
        self,
        reused_codes_df: DataFrame,
        batch_uses_df: DataFrame,
        previous_df: DataFrame,
    ) -> DataFrame:
        """Recover uses that were displaced from the state before being numbered.

        A code's only earlier use is displaced when one batch contains both a lower and a higher id.
        This is rare, and the only case that requires scanning the log of all uses.
        """
        batch_bounds_df = _min_max_uses(batch_uses_df).withColumnRenamed(
            "deliveries", "new_deliveries"
        )
        matching_bounds_df = reused_codes_df.join(
            batch_bounds_df, ["code", "lowest", "highest"]
        )
        candidate_codes_df = matching_bounds_df.filter(
            "deliveries > new_deliveries"
        ).select("code")
        unnumbered_codes_df = candidate_codes_df.join(
            previous_df.filter("use_no = 1"), "code", "left_anti"
        )
        if unnumbered_codes_df.isEmpty():
            return empty_dataframe(self.spark, CODE_USES)
        return semi_join(self.all_uses.read(), unnumbered_codes_df, ["code"])


def _min_max_uses(uses_df: DataFrame) -> DataFrame:
    use_struct = struct(*USE)
    return uses_df.groupBy("code").agg(
        F.min(use_struct).alias("lowest"),
        F.max(use_struct).alias("highest"),
        count("*").alias("deliveries"),
    )


def _latest_use_numbers(numbered: DataFrame) -> DataFrame:
    """Return the latest numbering for each use.

    Renumbering can only increase ``use_no`` and decrease ``first_coupon_id``, so their max and min
    are the latest values.
    """
    aggregates = F.min("first_coupon_id").alias("first_coupon_id"), F.max(
        "use_no"
    ).alias("use_no")
    return numbered.groupBy(USE).agg(*aggregates).select(REUSED_CODES.columns)
