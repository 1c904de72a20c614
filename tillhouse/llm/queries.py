"""Run the operators with production settings on a folder's ``documents`` and ``labels`` tables.

Vocabularies are read from the ``tokenizers`` folder, which defaults to the one in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, crc32, lit, sha2, size

from tillhouse.llm.byte_pairs import BytePairCodec, encode_and_decode
from tillhouse.llm.chain_crf import LinearChainCRF
from tillhouse.llm.documents import read_documents, read_labels, sanitized_text
from tillhouse.llm.exact_duplicates import exact_duplicates
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_model import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.quality_rules import check_rules
from tillhouse.llm.repeated_passages import dedupe_passages
from tillhouse.llm.sharding import shard_documents
from tillhouse.llm.similar_lines import dedupe_lines
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabularies import read_ranks, read_unigram_model, tokenizer_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 8


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = load_codec(tokenizer_path(RANKS_FILE, tokenizers))
    return encode_and_decode(read_documents(spark, folder), codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it is in the holdout set."""
    scores = score_quality(
        read_documents(spark, folder), train_quality_model(spark, folder)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicates(read_documents(spark, folder))


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under the unigram model."""
    model = read_unigram_model(tokenizer_path(PIECES_FILE, tokenizers))
    return count_tokens(read_documents(spark, folder), model)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece within the packed 1,024-token sequences."""
    return pack_for_training(read_documents(spark, folder), tokenizers).drop("ids")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by size in bytes.

    ``grown_shard`` is null because adding a shard would require a full rebalance.
    """
    checksum = crc32(sanitized_text()).alias("text_crc32")
    return shard_documents(
        read_documents(spark, folder), NUM_SHARDS, [checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text."""
    return exact_duplicates(read_documents(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that differ from an earlier line by at most one word."""
    cleaned = dedupe_lines(read_documents(spark, folder))
    return cleaned.withColumn("n_removed", size("removed").cast("long"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen long lines and passages from each document."""
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return dedupe_passages(read_documents(spark, folder)).withColumns(
        {
            "n_removed": size("removed").cast("long"),
            "removed_chars": removed_chars.cast("long"),
        }
    )


def rule_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the standard quality rules."""
    return check_rules(read_documents(spark, folder))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, whose labels are reserved for testing."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, folder: str) -> LinearChainCRF:
    labels = read_labels(spark, folder).filter(~is_held_out())
    return fit_quality_model(read_documents(spark, folder), labels)


def pack_for_training(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``documents`` and return each piece with its token ids and their CRC32 checksum."""
    codec = load_codec(tokenizer_path(PACKING_VOCABULARY_FILE, tokenizers))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(documents, codec).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


@cache
def load_codec(path: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(path))
