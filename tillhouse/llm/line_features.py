"""Line-level features for the quality model. They are structural, so they work for any language."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from operator import eq
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.words import code_points

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "distinct_word_share",
    "stutter_share",
    "starts_with_capital",
    "ends_with_punctuation",
    "seen_before",
)

# Punctuation used in ordinary prose. All other punctuation is classified as a symbol.
PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—…¿。、，"

_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)


class LineFeatures(NamedTuple):
    """Per-line features and lengths for a batch of texts, with each text's starting line offset."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: Iterable[str]) -> LineFeatures:
    """Extract features for each non-blank line in ``texts``."""
    lines, lines_per_text, line_stats = [], [], []
    for text in texts:
        seen, first_line_index = set(), len(lines)
        for line in filter(None, map(str.strip, text.split("\n"))):
            words = line.split()
            adjacent_repeats = sum(map(eq, words, words[1:]))
            line_stats.append(
                (len(line), len(words), len(set(words)), adjacent_repeats, line in seen)
            )
            seen.add(line)
            lines.append(line)
        lines_per_text.append(len(lines) - first_line_index)

    lengths, words, distinct_words, adjacent_repeats, is_duplicate = (
        np.array(line_stats, np.int64).reshape(-1, 5).T
    )
    char_classes = _build_character_classes().take(code_points("".join(lines)))
    line_offsets = lengths_to_offsets(lengths)
    bin_indices = (
        np.repeat(np.arange(len(lines)) * (_SYMBOL + 1), lengths) + char_classes
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(lines) * (_SYMBOL + 1))
        .reshape(-1, _SYMBOL + 1)
        .T
    )
    non_space_chars = lengths - class_counts[_SPACE]
    features = [
        np.log(words),
        np.log(non_space_chars / words),
        *(class_counts[[_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL]] / non_space_chars),
        distinct_words / words,
        adjacent_repeats / words,
        char_classes[line_offsets[:-1]] == _CAPITAL,
        char_classes[line_offsets[1:] - 1] == _PUNCTUATION,
        is_duplicate,
    ]
    return LineFeatures(
        np.column_stack(features), lengths, lengths_to_offsets(lines_per_text)
    )


@cache
def _build_character_classes() -> np.ndarray:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _LETTER
        if category[0] == "N":
            return _DIGIT
        return _SPACE if character.isspace() else _SYMBOL

    char_classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    # Letters, digits and whitespace are all in the first four Unicode planes.
    char_classes[:0x40000] = [classify(chr(code)) for code in range(0x40000)]
    char_classes[code_points(PROSE_PUNCTUATION)] = _PUNCTUATION
    return char_classes
