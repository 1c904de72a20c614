"""Helpers to read and key documents, and to join per-document decisions back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return ``doc``, a compact, non-null key that identifies a document and sorts by its id."""
    return struct(document_id(), xxhash64(sanitized_text()).alias("text_hash")).alias(
        "doc"
    )


def texts_by_id(documents: DataFrame) -> DataFrame:
    return documents.select(document_id(), sanitized_text().alias("text"))


def texts_by_key(documents: DataFrame) -> DataFrame:
    return documents.select(document_key(), sanitized_text().alias("text"))


def rows_by_key(documents: DataFrame) -> DataFrame:
    """Return ``doc`` and the full ``row``, nested in a struct to avoid column name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def filter_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row for each document whose ``doc`` key is marked ``kept`` in ``decisions_df``."""
    kept_keys_df = decisions_df.filter("kept").select("doc")
    deduplicated_df = rows_by_key(documents).dropDuplicates(["doc"])
    return deduplicated_df.join(kept_keys_df, "doc", "left_semi").select("row.*")
