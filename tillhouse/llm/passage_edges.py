"""Extend a repeated passage from its outermost hashed units to its exact first and last words.

An edge is the offset ``at`` where a run of repeated units starts or, if ``forward`` is set, ends.
It corresponds to ``source_at`` in the ``source`` document, where that unit first occurred. The few
context words beyond the source offset (``flank``) are hashed once and joined to every edge that
references it. The match is extended for as long as the edge's own context words match them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import make_text_udf
from tillhouse.llm.frames import bloom_filter_join, store
from tillhouse.operators.joins import lookup

# Matches the same words as ``str.split``.
_WORD_PATTERN = r"[^\s\x1c-\x1f]+"
_FORWARDS = regex.compile(_WORD_PATTERN)
_BACKWARDS = regex.compile(_WORD_PATTERN, regex.REVERSE)

_CONTEXT_TYPE = pa.list_(pa.struct(dict(word=pa.int64(), reach=pa.int32())))
_EDGE_CONTEXTS_TYPE = pa.list_(
    pa.struct(dict(source_at=pa.int32(), forward=pa.bool_(), flank=_CONTEXT_TYPE))
)


def with_edge_context(edges: DataFrame, texts: DataFrame, max_words: int) -> DataFrame:
    """Group ``edges`` by ``doc``, adding up to ``max_words`` source context words as ``flank``.

    At most two contexts are extracted per source unit, however many documents repeat it.
    """

    def extract_contexts(text: str, positions: list[dict]) -> list[dict]:
        contexts = (
            _iter_context_words(text, pos["source_at"], pos["forward"])
            for pos in positions
        )
        return [
            pos | {"flank": list(islice(context, max_words))}
            for pos, context in zip(positions, contexts)
        ]

    positions = collect_set(struct("source_at", "forward")).alias("places")
    source_positions = store(edges.groupBy(col("source").alias("doc")).agg(positions))
    context_cols = inline(
        make_text_udf(extract_contexts, _EDGE_CONTEXTS_TYPE)("text", "places")
    )
    source_contexts = bloom_filter_join(texts, source_positions, "doc").select(
        col("doc").alias("source"), context_cols
    )
    join_keys = ["source", "source_at", "forward"]
    enriched_edges = lookup(
        edges, store(source_contexts.dropDuplicates(join_keys)), join_keys
    )
    edge = struct("at", "forward", "source.doc_id", "source_at", "flank")
    return enriched_edges.groupBy("doc").agg(
        sort_array(collect_list(edge)).alias("edges")
    )


def extend_matches(text: str, edges: Iterable[dict]) -> Iterator[dict]:
    """Yield the spans beyond ``edges`` where ``text`` continues to match each edge's source."""
    for edge in edges:
        edge_offset = edge["at"]
        match_offset = edge["at"]
        source_offset = edge["source_at"]
        for source_word, word in zip(
            edge["flank"], _iter_context_words(text, edge_offset, edge["forward"])
        ):
            if word["word"] != source_word["word"]:
                break
            match_offset = word["reach"]
            source_offset = source_word["reach"]
        if match_offset != edge_offset:
            yield {
                "start": min(edge_offset, match_offset),
                "end": max(edge_offset, match_offset),
                "source_doc_id": edge["doc_id"],
                "source_start": min(edge["source_at"], source_offset),
            }


def _iter_context_words(text: str, offset: int, forward: bool) -> Iterator[dict]:
    """Scan outward from ``offset``, yielding each lowercased word's hash and outer boundary."""
    for word in (
        _FORWARDS.finditer(text, offset)
        if forward
        else _BACKWARDS.finditer(text, 0, offset)
    ):
        boundary = word.end() if forward else word.start()
        yield {
            "word": xxh3_64_intdigest(word[0].lower().encode()) >> 1,
            "reach": boundary,
        }
