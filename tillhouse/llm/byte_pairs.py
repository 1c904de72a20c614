"""Byte-level BPE encoding and decoding, without a shuffle.

The distinct pre-tokens of a batch are concatenated into one linked list of tokens. Each mergeable
pair is queued by rank in a ``RankQueue``. The lowest-rank bucket is merged in one vectorized step,
skipping entries invalidated by earlier merges. Runtime is nearly linear in the number of bytes, so
a 1 MB pre-token costs no more than the same volume of short ones.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from tillhouse.llm.batches import to_list_array, map_column, lengths_to_offsets
from tillhouse.llm.documents import document_id, texts_by_id
from tillhouse.llm.rank_queue import RankQueue
from tillhouse.llm.words import dictionary_encode_words, utf8_bytes

# Pre-tokenization pattern used to train the supported vocabularies. Matches are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches are more efficient because each distinct word is encoded only once per batch.
ENCODING_BYTES = 14 << 20

_MERGED = -1


def encode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, including duplicate rows.

    Empty text produces no ids. Special token names are encoded as ordinary text.
    """
    return map_column(
        texts_by_id(documents),
        "text",
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
        ENCODING_BYTES,
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of each row's ``ids``.

    Null arrays and null ids produce no bytes. Out-of-vocabulary ids raise an error.
    """
    ids = array_compact(coalesce("ids", array())).cast("array<int>").alias("ids")
    df = encoded_df.select(document_id(), ids)
    return map_column(
        df, "ids", lambda id_lists: [codec.decode(id_lists)], "decoded binary"
    )


def encode_and_decode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Like ``encode``, but also return the round-trip ``decoded`` bytes in the same pass."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    result_schema = "ids array<int>, decoded binary"
    return map_column(
        texts_by_id(documents), "text", round_trip, result_schema, ENCODING_BYTES
    )


class BytePairCodec:
    """A BPE codec whose token ids are its merge ranks. On ties, the leftmost pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.limit = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(id_to_token.get, range(self.limit)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array([*sorted(merges), (self.limit,) * 3], np.int64).T
        self.pair_keys = left << 32 | right
        self.pair_ranks = merged.astype(np.int32)
        self.in_lower_rank = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = dictionary_encode_words(texts)
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        matches, counts = [], []
        for word_matches in map(
            pre_tokenize, words.dictionary.to_numpy(zero_copy_only=False)
        ):
            matches += word_matches
            counts.append(len(word_matches))
        pre_tokens = pa.array(matches, pa.binary()).dictionary_encode()
        del matches
        ids = self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        ids_by_word = _concat_lists(ids, lengths_to_offsets(counts))
        return _concat_lists(ids_by_word.take(words.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("some ids are not in the vocabulary")
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(to_list_array(tokens, offsets - offsets[0]), b"")

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Map in-vocabulary pre-tokens directly to their ids and apply BPE merges to the rest."""
        vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(-1).to_numpy()
        is_oov = vocab_ids < 0
        singletons = to_list_array(
            np.arange(self.limit, dtype=np.int32), np.arange(self.limit + 1)
        )
        merged = _TokenLinkedList(self, pre_tokens.filter(is_oov)).merge_all()
        indices = np.where(is_oov, self.limit + np.cumsum(is_oov) - 1, vocab_ids)
        return pa.concat_arrays([singletons, merged]).take(indices)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``limit`` if it cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.limit
        )


class _TokenLinkedList:
    """A doubly linked list of tokens, with unmergeable sentinel nodes between pre-tokens."""

    def __init__(self, codec: BytePairCodec, pre_tokens: pa.Array):
        data, offsets = utf8_bytes(pre_tokens)
        self.codec = codec
        self.tokens = np.insert(codec.byte_ids[data], offsets, codec.limit)
        nodes = np.arange(len(self.tokens), dtype=np.int32)
        self.before, self.after = nodes - 1, nodes + 1
        self.waits_for = np.full(len(nodes), codec.limit, np.int32)
        self.queue = RankQueue(codec.limit)
        for batch in np.array_split(nodes[:-1], len(nodes) // (1 << 18) + 1):
            self._enqueue(batch)

    def merge_all(self) -> pa.ListArray:
        while self.queue:
            rank, nodes = self.queue.pop()
            nodes = nodes[self.waits_for[nodes] == rank]
            if len(nodes):
                nodes.sort()
                self._merge(rank, self._due(rank, nodes))
        tokens = self.tokens[self.tokens != _MERGED]
        sentinels = np.flatnonzero(tokens == self.codec.limit)
        return to_list_array(
            np.delete(tokens, sentinels), sentinels - np.arange(len(sentinels))
        )

    def _enqueue(self, nodes: np.ndarray) -> None:
        """Queue the pair starting at each node, invalidating that node's earlier entries."""
        ranks = self.codec.rank_of(self.tokens[nodes], self.tokens[self.after[nodes]])
        self.waits_for[nodes] = ranks
        self.queue.push(ranks, nodes)

    def _due(self, rank: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes that sequential left-to-right BPE would merge next.

        Where pairs overlap, every other one is selected. If a merge creates a lower-rank pair,
        that pair takes priority and the nodes after it are requeued.
        """
        ready = nodes
        overlaps = self.after[nodes[:-1]] == nodes[1:]
        if overlaps.any():
            indices = np.arange(len(nodes))
            run_starts = np.maximum.accumulate(indices * np.append(False, ~overlaps))
            ready = nodes[(indices - run_starts) % 2 == 0]
        if len(ready) > 1 and rank in self.codec.in_lower_rank:
            prev = self.before[ready]
            pair_ends = self.after[ready]
            merged = np.full_like(ready, rank)
            left = self.tokens[prev]
            right = self.tokens[self.after[pair_ends]]
            left[1:][prev[1:] == pair_ends[:-1]] = rank
            new_ranks = np.minimum(
                self.codec.rank_of(left, merged), self.codec.rank_of(merged, right)
            )
            if new_ranks.min() < rank:
                ready = ready[: np.argmax(new_ranks < rank) + 1]
                self._enqueue(nodes[nodes > ready[-1]])
        return ready

    def _merge(self, rank: int, nodes: np.ndarray) -> None:
        pair_ends = self.after[nodes]
        successors = self.after[pair_ends]
        self.tokens[nodes], self.tokens[pair_ends] = rank, _MERGED
        self.waits_for[pair_ends] = self.codec.limit
        self.after[nodes], self.before[successors] = successors, nodes
        prev = self.before[nodes]
        unmerged_prev = prev[1:][prev[1:] != nodes[:-1]]
        self._enqueue(np.concatenate([prev[:1], unmerged_prev, nodes]))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
