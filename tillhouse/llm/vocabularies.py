"""Readers for published tokenizer vocabularies, which are sent to executors with the task code."""

from __future__ import annotations

import base64
import json
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# Bytes that byte-level JSON vocabularies map to their own code points. The remaining bytes map to
# consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read each token's merge rank, which is also its ID, from a ``.tiktoken`` or ``.json`` file."""
    content = Path(path).read_bytes()
    if path.endswith(".json"):
        return _ranks_from_json(json.loads(content))
    entries = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def _ranks_from_json(tokenizer: dict) -> dict[bytes, int]:
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model = tokenizer["model"]
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if tokenizer["normalizer"] or not required_config.items() <= pre_tokenizer.items():
        raise ValueError(
            "only byte-level BPE without a normaliser or an added space has ranks"
        )
    token_ids = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=token_ids.get):
        raise ValueError(
            "the ids of this vocabulary do not follow the order of its merges"
        )
    unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}
    return {
        bytes(map(char_to_byte.get, token)): token_ids[token]
        for token in (*char_to_byte, *merged_tokens)
    }


@dataclass(frozen=True)
class UnigramModel:
    """Per-piece log probabilities. Out-of-vocabulary characters use byte fallback."""

    scores: Mapping[str, float]
    unknown_score: float


def read_unigram_model(path: str) -> UnigramModel:
    """Read the pieces and log probabilities of a SentencePiece model.

    BPE models store integer merge ranks instead of probabilities, so their probabilities are
    derived from rank order using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked_pieces = sorted(scores, key=scores.get, reverse=True)
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(ranked_pieces, start=1)
        }
    return UnigramModel(scores, min(scores.values()) - _UNKNOWN_PENALTY)
