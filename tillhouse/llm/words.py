"""Executor-side helpers for splitting texts into words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_SPACE = 0x20

# Bytes that cannot begin a whitespace character in UTF-8.
_VISIBLE = np.arange(256) > _SPACE
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts``, and each text's boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of ``texts`` in order, and each text's word offsets.

    Words keep their leading space, so concatenating them reproduces the text. Texts are split only
    before a single space followed by a visible character, a boundary that no token crosses.
    """
    data, offsets = utf8_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    starts_word = (
        (data[spaces - 1] != _SPACE)
        & _VISIBLE[data[spaces + 1]]
        & ~is_start[spaces + 1]
    )
    is_start[spaces[starts_word]] = True
    bounds = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )
    return words.dictionary_encode(), np.searchsorted(bounds, offsets)


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each lowercased word, splitting on any whitespace."""
    words = text.lower().split()
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
