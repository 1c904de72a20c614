"""Corpus-wide passage deduplication based on line and word-window hashes.

Each text is split into units, which are normalised, hashed and grouped by digest across the corpus.
All occurrences except the earliest are removed at their original offsets.

Every sufficiently long line is a unit. Line hashes miss passages embedded in the middle of a line,
so units also include floating windows: fixed-length word sequences selected by winnowing
(Schleimer et al., 2003), regardless of line breaks. Both kinds of unit are grouped the same way.
Each run of duplicate windows is then extended word by word to the passage boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import (
    to_list_array,
    map_column,
    lengths_to_offsets,
    make_text_udf,
)
from tillhouse.llm.documents import document_key, texts_by_key, sanitized_text
from tillhouse.llm.frames import let, filter_duplicate_keys, store
from tillhouse.llm.passage_edges import extend_matches, with_edge_context
from tillhouse.llm.words import code_points, word_hashes
from tillhouse.operators.joins import lookup

# ``digest`` identifies candidate duplicates, and ``check`` extends the hash to 96 bits. ``word`` is
# the index of the unit's first word in the text, and ``words`` is its word count.
_INT32_FIELDS = "check", "start", "end", "word", "words"
_UNIT_DTYPE = np.dtype(
    [("digest", "<i8"), *[(name, "<i4") for name in _INT32_FIELDS], ("floats", "?")]
)
_SPAN_TYPE = pa.struct(
    dict(
        start=pa.int32(),
        end=pa.int32(),
        source_doc_id=pa.int64(),
        source_start=pa.int32(),
    )
)
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})

# There is no whitespace above U+3000, so the last entry covers all higher code points.
_IS_WORD_CHAR = np.array([not chr(code).isspace() for code in range(0x3002)])


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting a text into hashed units. Hashes ignore case and whitespace type.

    Lines need at least ``line_words`` words. Floating windows are ``floating_words`` long, and any
    passage of ``passage_words`` contains one within ``margin`` words of either end. The margin is
    also removed, as far as it matches the context of that window's earliest occurrence.
    """

    line_words: int = 20
    floating_words: int = 40
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.line_words < 1 or not 1 <= self.floating_words <= self.passage_words:
            raise ValueError(
                "units need a word at least, and a floating line must fit a passage"
            )

    @property
    def margin(self) -> int:
        return self.passage_words - self.floating_words

    def of(self, text: str) -> np.ndarray:
        hashes = word_hashes(text)
        characters = code_points(text)
        in_word = np.concatenate(
            [[False], _IS_WORD_CHAR.take(characters, mode="clip"), [False]]
        )
        starts, ends = (in_word[1:] != in_word[:-1]).nonzero()[0].reshape(-1, 2).T
        line_breaks = starts.searchsorted(
            (characters == ord("\n")).nonzero()[0]
        ).tolist()
        lines = zip([0, *line_breaks], [*line_breaks, len(hashes)])
        line_ranges = {
            (start, end) for start, end in lines if end - start >= self.line_words
        }
        window_ranges = {
            (start, start + self.floating_words) for start in self._anchors(hashes)
        }
        ranges = sorted(window_ranges) + sorted(line_ranges - window_ranges)

        units = np.empty(len(ranges), _UNIT_DTYPE)
        units["floats"] = np.arange(len(ranges)) < len(window_ranges)
        hash_bytes = hashes.tobytes()
        width = hashes.itemsize
        digests = b"".join(
            [xxh3_128_digest(hash_bytes[a * width : b * width]) for a, b in ranges]
        )
        units["digest"], units["check"] = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        word_starts, word_stops = np.array(ranges, np.int64).reshape(-1, 2).T
        units["start"], units["end"] = starts[word_starts], ends[word_stops - 1]
        # There is nothing to remove beyond the text boundaries, so treat those margins as covered.
        word_starts[word_starts == 0] -= self.margin
        word_stops[word_stops == len(hashes)] += self.margin
        units["word"], units["words"] = word_starts, word_stops - word_starts
        return units

    def _anchors(self, hashes: np.ndarray) -> set[int]:
        """Return the start index of the minimum-hash window in each span of ``passage_words``."""
        if len(hashes) < self.passage_words:
            return set()
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), hashes.cumsum()])
        window_hashes = (
            prefix_sums[self.floating_words :] - prefix_sums[: -self.floating_words]
        )
        candidates = sliding_window_view(
            window_hashes, self.passage_words - self.floating_words + 1
        )
        return set((candidates.argmin(axis=1) + np.arange(len(candidates))).tolist())


def dedupe_passages(
    documents: DataFrame, units: UnitConfig = UnitConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    Each span has ``start`` and ``end`` character offsets into the original text, plus the
    ``source_doc_id`` and ``source_start`` of its first unit's earliest occurrence. Occurrences are
    ordered by ``doc_id`` (nulls first), then by offset, so duplicates within a document are also
    removed. Duplicate rows get the same result and are not deduplicated against each other.
    """
    return _with_spans_removed(documents, texts_by_key(documents), units).select(
        "doc.doc_id", "cut.*"
    )


def strip_repeated_passages(
    documents: DataFrame, units: UnitConfig = UnitConfig()
) -> DataFrame:
    """Replace each text with its ``dedupe_passages`` result, dropping rows that become blank."""
    row = struct("*").withField("text", when(col("text").isNotNull(), "")).alias("row")
    keyed_df = documents.select(document_key(), sanitized_text().alias("text"), row)
    text = when(col("row.text").isNotNull(), col("cut.text"))
    should_keep = (size("cut.removed") == 0) | col("cut.text").rlike(r"(?U)\S")
    # A filter would be pushed below the projection and evaluate the UDF twice per text.
    retained_rows = when(should_keep, array(col("row").withField("text", text)))
    return _with_spans_removed(documents, keyed_df, units).select(inline(retained_rows))


def _with_spans_removed(
    documents: DataFrame, keyed_df: DataFrame, units: UnitConfig
) -> DataFrame:
    duplicates_df = store(
        _collect_spans_and_edges(_find_repeated_units(documents, units))
    )
    edges_df = duplicates_df.select("doc", inline("edges"))
    context_df = with_edge_context(edges_df, texts_by_key(documents), units.margin)
    removals_df = store(duplicates_df.drop("edges").join(context_df, "doc", "left"))
    removal_result = make_text_udf(_remove_spans, _REMOVAL_RESULT_TYPE)(
        "text", "spans", "edges"
    )
    return keyed_df.join(removals_df, "doc", "left").withColumn("cut", removal_result)


def _find_repeated_units(documents: DataFrame, units: UnitConfig) -> DataFrame:
    """Return each duplicate ``unit`` per ``doc``, trimming overlap with its ``first`` occurrence."""

    def hash_units(texts: pa.Array) -> list[pa.Array]:
        units_per_text = [units.of(text) for text in texts.to_pylist()]
        all_units = np.concatenate(units_per_text)
        structs = pa.StructArray.from_arrays(
            [all_units[n].copy() for n in _UNIT_DTYPE.names], _UNIT_DTYPE.names
        )
        return [
            to_list_array(
                structs,
                lengths_to_offsets([len(text_units) for text_units in units_per_text]),
            )
        ]

    int_fields_ddl = ", ".join(f"{name} int" for name in _INT32_FIELDS)
    schema = f"units array<struct<digest long, {int_fields_ddl}, floats boolean>>"
    units_df = store(map_column(texts_by_key(documents), "text", hash_units, schema))
    candidates_df = store(
        filter_duplicate_keys(units_df.select("doc", inline("units")), "digest")
    )

    occurrence = struct("doc", "start", "end")
    first = col("first")
    earliest_df = candidates_df.groupBy("digest", "check").agg(
        F.min(occurrence).alias("first")
    )
    duplicates_df = lookup(candidates_df, earliest_df, ["digest", "check"]).filter(
        occurrence > first
    )
    start = greatest("start", when(col("doc") == first.doc, first.end))
    flagged_df = _mark_uncovered_margins(
        duplicates_df.withColumn("whole", start == col("start")), units.margin
    )
    is_floating = (col("floats") & col("whole")).alias("floats")
    unit = struct(
        start.alias("start"), "end", is_floating, "bare_before", "bare_after", first
    )
    return flagged_df.select("doc", unit.alias("unit"))


def _mark_uncovered_margins(duplicates_df: DataFrame, margin: int) -> DataFrame:
    """Flag each side of a unit whose margin is not covered by a fully removed (``whole``) unit."""

    def is_uncovered(near_edge: Column, far_edge: Column) -> Column:
        window = Window.partitionBy("doc").orderBy(near_edge)
        window = window.rangeBetween(Window.unboundedPreceding, -margin)
        return coalesce(
            F.max(when(col("whole"), far_edge)).over(window) < near_edge, lit(True)
        )

    start = col("word")
    stop = col("word") + col("words")
    return duplicates_df.withColumns(
        {
            "bare_before": is_uncovered(start, stop),
            "bare_after": is_uncovered(-stop, -start),
        }
    )


def _collect_spans_and_edges(duplicates_df: DataFrame) -> DataFrame:
    """Collect duplicate ``spans`` per ``doc``, and the ``edges`` where matches may extend."""

    def build_span(start_unit: Column, end_unit: Column) -> Column:
        values = (
            start_unit.start,
            end_unit.end,
            start_unit.first.doc.doc_id,
            start_unit.first.start,
        )
        return struct(
            *[value.alias(name) for value, name in zip(values, _SPAN_TYPE.names)]
        )

    def build_edge(unit: Column, side: str) -> Column:
        return struct(
            unit[side].alias("at"),
            lit(side == "end").alias("forward"),
            unit.first.doc.alias("source"),
            unit.first[side].alias("source_at"),
        )

    def find_run_boundaries(windows: Column) -> Column:
        run_starts = F.filter(
            windows, lambda unit, i: ~_is_continuation(get(windows, i - 1), unit)
        )
        run_ends = F.filter(
            windows, lambda unit, i: ~_is_continuation(unit, get(windows, i + 1))
        )
        return struct(run_starts.alias("openings"), run_ends.alias("closings"))

    units_df = duplicates_df.groupBy("doc").agg(
        sort_array(collect_set("unit")).alias("units")
    )
    runs_df = units_df.withColumn(
        "runs", let(F.filter("units", lambda unit: unit.floats), find_run_boundaries)
    )
    fixed_spans = transform(
        F.filter("units", lambda unit: ~unit.floats),
        lambda unit: build_span(unit, unit),
    )
    spans = concat(fixed_spans, zip_with("runs.openings", "runs.closings", build_span))
    uncovered_starts = F.filter("runs.openings", lambda unit: unit.bare_before)
    uncovered_ends = F.filter("runs.closings", lambda unit: unit.bare_after)
    edges = concat(
        transform(uncovered_starts, lambda unit: build_edge(unit, "start")),
        transform(uncovered_ends, lambda unit: build_edge(unit, "end")),
    )
    return runs_df.select("doc", spans.alias("spans"), edges.alias("edges"))


def _is_continuation(unit: Column, next_unit: Column) -> Column:
    """Check that two units overlap, as do their earliest occurrences. False if either is null."""
    units_overlap = next_unit.start < unit.end
    sources_overlap = next_unit.first.start.between(unit.first.start, unit.first.end)
    return (
        units_overlap & sources_overlap & (next_unit.first.doc == unit.first.doc)
    ).eqNullSafe(True)


def _remove_spans(
    text: str, spans: list[dict] | None, edges: list[dict] | None
) -> tuple[str, list[dict]]:
    """Merge spans with no words between them, then remove each with its trailing separator.

    A trailing newline is removed only if the span starts a line, to avoid joining two lines.
    """
    removed: list[dict] = []
    duplicate_spans = [*(spans or ()), *extend_matches(text, edges or ())]
    for span in sorted(duplicate_spans, key=itemgetter("start", "end")):
        if removed and not text[removed[-1]["end"] : span["start"]].strip():
            removed[-1]["end"] = max(removed[-1]["end"], span["end"])
        else:
            removed.append(span)
    retained_parts, position = [], 0
    for span in removed:
        start, end = span["start"], span["end"]
        prev_char = text[start - 1] if start else "\n"
        next_char = text[end : end + 1]
        if prev_char.isspace() and next_char in (" ", prev_char):
            span["end"] += 1
        retained_parts.append(text[position:start])
        position = span["end"]
    return "".join([*retained_parts, text[position:]]), removed
