"""Unigram token counting without materialising tokens or shuffling.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts a
batch's distinct pre-tokens into a trie and caches the Viterbi forward score at each node. A new
pre-token only needs scoring beyond its longest cached prefix, and its terminal node holds its
token count.
"""

from __future__ import annotations

import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tillhouse.llm.batches import map_column
from tillhouse.llm.documents import texts_by_id
from tillhouse.llm.vocabularies import UnigramModel
from tillhouse.llm.words import dictionary_encode_words

# Bytes of text per trie. This bounds the node count, since each node represents one character.
TRIE_BYTES = 4 << 20


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_prob`` for each text's most likely segmentation.

    Non-empty texts are prefixed with a space; empty texts get 0 for both metrics. Ties are broken
    in favour of the segmentation with fewer tokens. Duplicate rows are counted separately.
    """
    broadcast_scores = documents.sparkSession.sparkContext.broadcast(
        _suffix_scores(model)
    )
    unknown_score = model.unknown_score

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        words, offsets = dictionary_encode_words(texts)
        trie = ScoredTrie(broadcast_scores.value, unknown_score)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        terminal_nodes = np.fromiter(map(trie.insert, distinct_words), np.intp)[
            words.indices.to_numpy()
        ]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return [
            pa.array(
                np.bincount(
                    text_indices, np.array(node_values)[terminal_nodes], len(texts)
                )
            ).cast(dtype)
            for node_values, dtype in (
                (trie.counts, pa.int64()),
                (trie.scores, pa.float64()),
            )
        ]

    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
    texts_df = texts_by_id(documents).withColumn("text", prefixed_text)
    return map_column(
        texts_df, "text", score_batch, "n_tokens long, log_prob double", TRIE_BYTES
    )


def _suffix_scores(model: UnigramModel) -> dict[str, float]:
    """Return the piece scores, adding ``-inf`` for suffixes that are not pieces themselves."""
    suffixes = (
        piece[start:] for piece in model.scores for start in range(1, len(piece))
    )
    return dict.fromkeys(suffixes, -math.inf) | dict(model.scores)


class ScoredTrie:
    """A trie whose nodes hold the score and token count of their prefix's best segmentation."""

    def __init__(self, suffix_scores: dict[str, float], unknown_score: float):
        self.endings = suffix_scores
        self.unknown_score = unknown_score
        self.children: dict[int, int] = {}
        self.scores = array("d", [0])
        self.counts = array("q", [0])

    def insert(self, word: str) -> int:
        """Insert ``word``, creating any missing nodes, and return its terminal node."""
        children, node, path = self.children, 0, [0]
        for character in word:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._extend(word, path)
            path.append(node)
        return node

    def _extend(self, word: str, path: list[int]) -> int:
        """Add a node below ``path``, maximising prefix plus piece score over pieces ending there."""
        scores = self.scores
        counts = self.counts
        get_score = self.endings.get
        end = len(path)
        last_char, parent = word[end - 1], path[-1]
        char_score = get_score(last_char, -math.inf)
        n_tokens = 1
        if char_score == -math.inf:
            char_score = self.unknown_score
            n_tokens = len(last_char.encode())
        best_score = scores[parent] + char_score
        best_count = counts[parent] + n_tokens
        start = end - 2
        while start >= 0 and (piece_score := get_score(word[start:end])) is not None:
            node = path[start]
            score = scores[node] + piece_score
            if score >= best_score and (
                score > best_score or counts[node] < best_count
            ):
                best_score, best_count = score, counts[node] + 1
            start -= 1
        scores.append(best_score)
        counts.append(best_count)
        return len(counts) - 1
