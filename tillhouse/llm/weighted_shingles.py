"""Probability Jaccard similarity of weighted shingles, and MinHash signatures that estimate it.

The similarity (Moulton and Jiang, 2018) equals the standard Jaccard index when no shingle repeats.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.words import word_hashes

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """A text's distinct shingles, sorted by hash, with weights (``shares``) that sum to 1."""

    hashes: np.ndarray
    shares: np.ndarray

    def digest(self) -> bytes:
        return xxh3_128_digest(self.hashes.tobytes() + self.shares.tobytes())


def build_shingles(text: str, width: int) -> Shingles:
    """Build frequency-weighted shingles of ``width`` lowercased words. Shorter texts yield one."""
    words = word_hashes(text)
    n_shingles = max(len(words) - width + 1, 1)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        hashes *= _MIX_MULTIPLIERS[0]
        hashes += words[offset : offset + n_shingles]
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    return Shingles(distinct_hashes, counts / n_shingles)


def minhash_signature(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature (Ertl, 2020).

    The probability that two signatures match in a slot equals the similarity of their texts.
    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a
    random slot. Each slot keeps the shingle with the earliest arrival. Sampling stops for a shingle
    once its time exceeds every slot's first arrival, which takes a single draw for long texts.
    """
    seeds, rates = shingles
    signature = np.zeros(size, np.uint64)
    first_arrival = np.full(size, np.inf)
    elapsed, total_draws = np.zeros(len(seeds)), 0
    target_arrivals = size * (math.log(size) + 2)
    while len(seeds):
        n_draws = math.ceil(target_arrivals / len(seeds))
        steps = (
            np.arange(total_draws + 1, total_draws + n_draws + 1, dtype=np.uint64)
            * _GOLDEN_GAMMA
        )
        bits = _mix(steps[:, None] + seeds)
        wait_times = np.log(2.0**40 / ((bits >> 24).view(np.int64) + 0.5)) / rates
        arrival_times = (elapsed + wait_times.cumsum(axis=0)).ravel()
        slots = (bits.ravel() & 0xFFFFFF).view(np.int64) * size >> 24
        np.minimum.at(first_arrival, slots, arrival_times)
        min_indices = (arrival_times == first_arrival[slots]).nonzero()[0]
        signature[slots[min_indices]] = seeds[min_indices % len(seeds)]
        elapsed = arrival_times[-len(seeds) :]
        active = elapsed < first_arrival.max()
        seeds = seeds[active]
        rates = rates[active]
        elapsed = elapsed[active]
        total_draws = total_draws + n_draws
    return signature


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute each signature's LSH keys by hashing each band's index and slot values."""
    keys = np.tile(
        np.arange(1, n_bands + 1, dtype=np.uint64) * _GOLDEN_GAMMA, (len(signatures), 1)
    )
    for slots in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = _mix(keys ^ slots)
    return keys.view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Sum ``1 / sum over j of max(x[j] / x[i], y[j] / y[i])`` over shared shingles ``i``.

    After sorting by ``x / y``, the second ratio is larger before ``i`` and the first after it.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.shares[left_indices]
    y = right.shares[right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def merge_classes(
    texts: Sequence[Shingles], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge classes linked by similar texts, giving each connected component its lowest label.

    If the shared shingles have total weight ``p`` in one text and ``q`` in the other, the similarity
    is at most ``pq / (p + q - pq)``. This upper bound is vectorised over all of a text's candidates,
    and only those whose bound meets the threshold are verified.
    """
    labels = labels.copy()
    min_similarity = threshold - _TOLERANCE
    offsets = lengths_to_offsets([len(text.hashes) for text in texts])
    distinct_hashes, ids = np.unique(
        np.concatenate([text.hashes for text in texts]), return_inverse=True
    )
    weights = np.concatenate([text.shares for text in texts])
    current_weights = np.zeros(len(distinct_hashes))
    for i in range(1, len(texts)):
        in_other_class = labels[:i] != labels[i]
        if not in_other_class.any():
            continue
        current_ids = ids[offsets[i] : offsets[i + 1]]
        earlier_slice = slice(offsets[i])
        current_weights[current_ids] = texts[i].shares
        matched_weights = current_weights[ids[earlier_slice]]
        current_weights[current_ids] = 0
        p = np.add.reduceat(matched_weights, offsets[:i])
        q = np.add.reduceat(weights[earlier_slice] * (matched_weights > 0), offsets[:i])
        for j in np.flatnonzero(
            in_other_class & (p > 0) & (p * q >= min_similarity * (p + q - p * q))
        ):
            if labels[j] == labels[i]:
                continue
            if probability_jaccard(texts[j], texts[i]) >= min_similarity:
                low, high = sorted(labels[[j, i]])
                labels[labels == high] = low
    return labels


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
