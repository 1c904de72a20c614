"""Quality rules as a short-circuit cascade, in built-in functions only.

A document leaves the cascade at the first rule that it fails. Each rule is timed on a sample, and
the rules are ordered by how many of the remaining documents they reject per second. The sample
decides only that order: the outcome for a document is the same in any.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm import text_measures as measure
from tillhouse.llm.documents import texts_by_id, sanitized_text
from tillhouse.llm.frames import store

SAMPLE_ROWS = 1000

# Timings closer together than this are noise.
_MIN_SECONDS = 0.005

Rules = Mapping[str, Column]


def base_measures(text: Column, words: Column) -> dict[str, Column]:
    return {
        "n_words": measure.count_elements(words),
        "word_chars": measure.count_characters(words),
        "n_symbols": measure.count_matches(text, measure.SYMBOL_PATTERN),
        "n_dup_lines": measure.count_duplicates(measure.non_blank_lines(text)),
        "n_repeat_words": measure.count_repeated_ngram_words(words),
    }


def standard_rules(text: Column, measures: Mapping[str, Column]) -> dict[str, Column]:
    """Conditions under which a text fails. A text exactly at a limit passes."""
    words = measures["n_words"]
    characters = measures["word_chars"]
    lines = measure.count_elements(measure.non_blank_lines(text))
    return {
        "too_short": words < 50,
        "repetitive": 100 * measures["n_repeat_words"] > 50 * words,
        "odd_word_length": ~try_divide(characters, words).between(2, 12),
        "symbols": 100 * measures["n_symbols"] > 10 * words,
        "repeated_lines": 100 * measures["n_dup_lines"] > 30 * lines,
        "capitals": 100 * measure.count_matches(text, r"\p{Lu}") > 40 * characters,
        "few_letters": 100 * measure.count_matches(text, r"(?:^|\s)[^\s\p{L}]++(?!\S)")
        > 20 * words,
        "cut_off_lines": 100
        * measure.count_matches(text, r"(?md)(?:\.\.\.|…)[ \t\r]*+$")
        > 30 * lines,
    }


def check_rules(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each row's ``doc_id``, its ``base_measures``, ``base_failed`` and ``kept``.

    ``base_failed`` means too short or repetitive, so an empty text fails, with all counts 0.
    ``kept`` means that no standard rule fails. Repeated rows are each checked.
    """
    text = col("text")
    measures = base_measures(text, col("words"))
    worded = texts_by_id(documents).withColumn("words", measure.extract_words(text))
    measured = worded.withColumns(measures).drop("words")
    rules = standard_rules(text, {name: col(name) for name in measures})
    order = profile_rules(measured, rules, sample_rows).order()
    return measured.select(
        "doc_id",
        *measures,
        (rules["too_short"] | rules["repetitive"]).alias("base_failed"),
        passes_rules(rules, order).alias("kept"),
    )


def drop_rule_failures(
    documents: DataFrame, rules: Rules | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that fail none of ``rules``. Nothing is measured for a row beyond its first failure.

    The rules are conditions on the columns of ``documents``, by default the standard ones.
    """
    if rules is None:
        text = sanitized_text()
        rules = standard_rules(text, base_measures(text, measure.extract_words(text)))
    return documents.filter(
        passes_rules(rules, profile_rules(documents, rules, sample_rows).order())
    )


def passes_rules(rules: Rules, order: Sequence[str]) -> Column:
    """Whether no rule holds, trying them in ``order`` until one does. A null is no failure."""
    cascade = when(lit(False), False)
    for name in order:
        cascade = cascade.when(rules[name], False)
    return cascade.otherwise(True)


@dataclass(frozen=True)
class RuleProfile:
    """Each rule's ``seconds`` on a sample, and how many of its rows fail each set of rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Most rejections per second first, counting only the rows that reach the rule."""
        order, reaching = [], dict(self.failures)

        def merit(name: str) -> tuple[float, float]:
            rejected = sum(rows for failed, rows in reaching.items() if name in failed)
            return rejected / self.seconds[name], -self.seconds[name]

        while waiting := [name for name in self.seconds if name not in order]:
            order.append(max(waiting, key=merit))
            reaching = {
                failed: n for failed, n in reaching.items() if order[-1] not in failed
            }
        return order


def profile_rules(
    documents: DataFrame, rules: Rules, sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Try the rules on at most ``sample_rows`` documents, drawn by hash from the whole table."""
    stride = documents.count() // sample_rows + 1
    drawn = documents.filter(xxhash64("doc_id", "text") % stride == 0)
    sample = store(drawn.limit(sample_rows))

    def seconds(condition: Column) -> float:
        started = time.perf_counter()
        sample.select(condition).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - started

    failed = array_compact(array(*[when(rule, name) for name, rule in rules.items()]))
    counted = sample.select(failed.alias("failed")).groupBy("failed").count().collect()
    reading = min(seconds(isnull("text")) for _ in range(2))
    return RuleProfile(
        {
            name: max(seconds(rule) - reading, _MIN_SECONDS)
            for name, rule in rules.items()
        },
        {frozenset(names): rows for names, rows in counted},
    )
