"""Text metrics as built-in column expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.frames import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def count_elements(values: Column) -> Column:
    return size(values).cast("long")


def count_characters(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")


def count_duplicates(lines: Column) -> Column:
    """Count duplicate lines, excluding first occurrences."""
    return let(
        lines,
        lambda values: count_elements(values) - count_elements(array_distinct(values)),
    )


def count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by any repeated n-gram, including its first occurrence.

    Sorting makes equal n-grams adjacent, so the cost is O(n log n) in the number of words.
    """

    def build_sorted_ngrams(tokens: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            content = concat_ws(
                " ", *[tokens[start + offset] for offset in range(ngram_size)]
            )
            return struct(content.alias("content"), start.alias("start"))

        starts = when(
            size(tokens) > ngram_size, sequence(lit(0), size(tokens) - ngram_size)
        )
        return sort_array(transform(starts, build_ngram))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            prev_content, next_content = (
                get(ngrams, i + offset).content for offset in (-1, 1)
            )
            return (ngram.content == prev_content) | (ngram.content == next_content)

        positions = transform(
            F.filter(ngrams, is_repeated),
            lambda ngram: array(
                *[ngram.start + offset for offset in range(ngram_size)]
            ),
        )
        return array_size(array_distinct(flatten(positions)))

    return coalesce(
        let(let(words, build_sorted_ngrams), count_covered_words), lit(0)
    ).cast("long")
