"""A priority queue for small integer ranks: one bucket per rank, indexed by a hierarchical bitmap."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """Bucket queue of positions, keyed by ranks below ``limit``.

    A set bit at the lowest level marks a non-empty bucket, and a set bit at a higher level marks a
    non-zero word in the level below. Finding the lowest rank therefore takes one find-first-set per
    level (three for 50,000 ranks), regardless of how many positions are queued.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        num_words = limit
        while not self.levels or num_words > 1:
            num_words = -(-num_words // _WORD_BITS)
            self.levels.append([0] * num_words)

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket. Ranks >= ``limit`` mean unranked and are skipped."""
        has_rank = ranks < self.limit
        entries = ranks[has_rank].astype(np.int64) << 32 | positions[has_rank]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(ranks)]):
            self._bucket(ranks.item(start)).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its positions."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self.levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank), dtype=np.intp)

    def _bucket(self, rank: int) -> list[np.ndarray]:
        if rank not in self.buckets:
            self.buckets[rank] = []
            index = rank
            for level in self.levels:
                index, bit = divmod(index, _WORD_BITS)
                level[index] |= 1 << bit
        return self.buckets[rank]
