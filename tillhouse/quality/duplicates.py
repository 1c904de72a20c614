"""Detection of duplicate purchases that a till reposted under a new receipt number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tillhouse.functions import all_not_null
from tillhouse.functions.arithmetic import sum_line_amounts
from tillhouse.operators.joins import lookup, union_all
from tillhouse.scratch import spool
from tillhouse.sources.tables import Tables

CONTENT = ["product_id", "qty", "amount"]
LOOKALIKE = ["store_code", "sold_at", "line_count", "amount", "fingerprint"]


def content_fingerprint() -> Column:
    """Sum the line hashes. The sum is order-independent and allows map-side aggregation."""
    return F.sum(F.hash(*CONTENT))


def find_duplicate_receipts(
    tables: Tables, fingerprint: Column | None = None
) -> DataFrame:
    """Return receipts with the same store, sale time and lines as one received earlier.

    The fingerprint only identifies a candidate original for each receipt. Matches are verified by
    comparing lines, and false positives from fingerprint collisions are regrouped and rechecked.
    """
    line_summaries = tables.lines.groupBy("bill_id").agg(
        count("*").alias("line_count"),
        sum_line_amounts().alias("amount"),
        (content_fingerprint() if fingerprint is None else fingerprint).alias(
            "fingerprint"
        ),
    )
    receipts = tables.heads.filter(all_not_null("store_code", "sold_at")).join(
        line_summaries, "bill_id"
    )
    confirmed = []
    while True:
        candidates = spool(_with_earliest_match(receipts))
        false_positives = spool(_false_positives(candidates, tables.lines))
        confirmed.append(candidates.join(false_positives, "bill_id", "left_anti"))
        if false_positives.isEmpty():
            return union_all(*confirmed).select(
                "bill_id",
                "original_bill_id",
                "store_code",
                "sold_at",
                "line_count",
                "amount",
            )
        receipts = candidates.join(false_positives, "bill_id", "left_semi")


def _with_earliest_match(receipts: DataFrame) -> DataFrame:
    receipts = _duplicate_candidates(
        receipts.select("bill_id", "received_at", *LOOKALIKE)
    )
    originals = (
        receipts.groupBy(LOOKALIKE)
        .agg(
            F.min(struct("received_at", "bill_id")).alias("first"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .select(*LOOKALIKE, col("first.bill_id").alias("original_bill_id"))
    )
    return lookup(receipts, originals, LOOKALIKE).filter("bill_id <> original_bill_id")


def _duplicate_candidates(receipts: DataFrame) -> DataFrame:
    """Filter out unique receipts (the vast majority) by shuffling only one hash per receipt."""
    hashed = spool(receipts).withColumn("look", xxhash64(*LOOKALIKE))
    duplicate_hashes = spool(
        hashed.groupBy("look").count().filter("count > 1").select("look")
    )
    return spool(hashed.join(duplicate_hashes, "look", "left_semi").drop("look"))


def _false_positives(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the IDs of candidates whose lines differ from those of their matched original.

    Candidate lines count as +1 and original lines as -1, so identical receipts net to zero.
    """
    signed_receipts = candidates.selectExpr(
        "bill_id AS suspect",
        "stack(2, bill_id, 1, original_bill_id, -1) AS (bill_id, sign)",
    )
    return (
        lines.join(signed_receipts, "bill_id")
        .groupBy("suspect", *CONTENT)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
        .select(col("suspect").alias("bill_id"))
        .distinct()
    )
