"""Exact duplicates from recipes of content-defined chunks, in built-in functions only.

Texts are cut where their content says so, and each distinct chunk crosses the network once, to
prove that its hash names no other chunk. A document is then its recipe, the ordered list of its
chunks' identifiers, and only recipes are grouped and joined. Equal recipes mean equal texts, with
no trust in a hash.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import filter_kept_documents, texts_by_key
from tillhouse.llm.frames import let, store
from tillhouse.operators.joins import lookup

# A segment ends at a full stop, a line break or its 1,024th character. A chunk ends after a segment
# whose hash is a multiple of SEGMENTS_PER_CHUNK, which makes about a kilobyte of prose.
SEGMENT_PATTERN = r"(?s)[^.\n]{0,1023}."
SEGMENTS_PER_CHUNK = 16


def exact_duplicates(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group the documents whose texts are identical after lower-casing A to Z.

    One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256``
    of the lower-cased text. The largest id of a group stays; a null id is the smallest, and the
    hash of the original text decides between equal ids. Repeated rows count once. Fewer
    ``hash_bits`` make more chunks travel as text and never change the result.
    """
    return _group_duplicates(documents, hash_bits).select(
        "doc.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row for each group of ``exact_duplicates``."""
    return filter_kept_documents(documents, _group_duplicates(documents, hash_bits=64))


def content_chunks(text: Column) -> Column:
    """The chunks that spell ``text``; one for an empty text. An edit moves only nearby cuts."""

    def chunks(segments: Column) -> Column:
        ends = transform(
            segments,
            lambda segment, at: when(
                xxhash64(segment) % SEGMENTS_PER_CHUNK == 0, at + 1
            ),
        )
        return let(
            F.filter(ends, lambda end: end < size(segments)),
            lambda cuts: zip_with(
                concat(array(lit(0)), cuts),
                concat(cuts, array(size(segments))),
                lambda start, end: array_join(
                    F.slice(segments, start + 1, end - start), ""
                ),
            ),
        )

    return let(regexp_extract_all(text, lit(SEGMENT_PATTERN), 0), chunks)


def _lower_ascii(text: Column) -> Column:
    """``lower`` is much the faster, and does the same where a text is all ASCII."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _build_chunk_signatures(documents: DataFrame, hash_bits: int) -> DataFrame:
    """A chunk's identifier is its hash, together with its text if that hash is ambiguous."""
    lowered = texts_by_key(documents).withColumn("text", _lower_ascii(col("text")))
    digested = lowered.withColumn("text_sha256", sha2("text", 256))
    chunks = digested.select(
        "doc",
        "text_sha256",
        posexplode(content_chunks(col("text"))).alias("position", "chunk"),
    ).withColumn("hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits))

    per_hash = chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    ambiguous = store(per_hash.filter("count > 1"))
    identifier = struct("hash", when(col("count") > 1, col("chunk")).alias("chunk"))
    steps = sort_array(collect_set(struct("position", identifier.alias("identifier"))))
    identified = chunks.join(ambiguous, "hash", "left")
    return identified.groupBy("doc", "text_sha256").agg(
        steps["identifier"].alias("recipe")
    )


def _group_duplicates(documents: DataFrame, hash_bits: int) -> DataFrame:
    recipes = store(_build_chunk_signatures(documents, hash_bits))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc").alias("keeper"), count("*").alias("group_size")
    )
    return lookup(recipes, groups, ["recipe"]).withColumn(
        "kept", col("doc") == col("keeper")
    )
