import math
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import merge_by_key
from tillhouse.llm import queries
from tillhouse.llm.documents import read_documents
from tillhouse.llm.token_counts import ScoredTrie, count_tokens
from tillhouse.llm.vocabularies import UnigramModel, tokenizer_path


def options(model, piece):
    """Return ``[(score, -token_count)]`` for ``piece`` as one segment, or ``[]`` if invalid."""
    if piece in model.scores:
        return [(model.scores[piece], -1)]
    return [(model.unknown_score, -len(piece.encode()))] if len(piece) == 1 else []


def enumerate_segmentations(model, text):
    if not text:
        return [(0.0, 0)]
    return [
        (score + suffix_score, neg_count + suffix_neg_count)
        for end in range(1, len(text) + 1)
        for score, neg_count in options(model, text[:end])
        for suffix_score, suffix_neg_count in enumerate_segmentations(model, text[end:])
    ]


def reference_viterbi(model, text):
    max_piece_len = max(map(len, model.scores))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(
            max(
                (best[start][0] + score, best[start][1] + neg_count)
                for start in range(max(end - max_piece_len, 0), end)
                for score, neg_count in options(model, text[start:end])
            )
        )
    return best[-1]


def test_counts_match_best_segmentation_and_ties_prefer_fewer_tokens(spark):
    rng = random.Random(3)
    random_pieces = sorted(
        {"".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(20)}
    )
    scores = {
        piece: -float(rng.randint(1, 3))
        for piece in [*random_pieces, " a", " ab", "  ", "éa"]
    }
    model = UnigramModel(scores, unknown_score=-5.0)
    texts = ["".join(rng.choices("aabb é", k=rng.randint(1, 11))) for _ in range(300)]
    for row in count_tokens(table(spark, enumerate(texts)), model).collect():
        assert (row.log_prob, -row.n_tokens) == max(
            enumerate_segmentations(model, f" {texts[row[0]]}")
        )


def test_handles_edge_case_long_and_duplicate_rows_with_real_vocabulary(spark, pieces):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(4), 30), "lo" * 5000]
    rows = [*enumerate(texts), (5, texts[5])]
    results = count_tokens(table(spark, rows), pieces).collect()
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(results, rows):
        score, neg_count = reference_viterbi(pieces, f" {text}" if text else "")
        assert (row.n_tokens, row.log_prob) == (-neg_count, pytest.approx(score))


def test_shared_prefix_is_scored_once():
    trie = ScoredTrie({}, unknown_score=-1.0)
    end_nodes = [trie.insert(word) for word in ("there", "the", "then", "there")]
    assert len(trie.counts) == 1 + len("there") + len("n")
    assert [trie.counts[node] for node in end_nodes] == [5, 3, 4, 5]


def test_unigram_model_from_merge_ranks_is_normalized_and_approximates_bpe_counts(
    spark, sample_folder, pieces
):
    assert sum(map(math.exp, pieces.scores.values())) == pytest.approx(1)
    counts_df = queries.unigram_token_counts(spark, sample_folder)
    rows = merge_by_key(counts_df, read_documents(spark, sample_folder), "doc_id")
    bpe_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECES_FILE)
    )
    bpe_token_count = sum(len(bpe_tokenizer.encode(row["text"])) for row in rows)
    assert sum(row["n_tokens"] for row in rows) == pytest.approx(
        bpe_token_count, rel=0.03
    )
