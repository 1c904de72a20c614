import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import to_records, merge_by_key
from tillhouse.llm import queries
from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, decode, encode
from tillhouse.llm.documents import read_documents
from tillhouse.llm.rank_queue import RankQueue
from tillhouse.llm.vocabularies import read_ranks, tokenizer_path

EDGE_CASE_TEXT_STRATEGY = st.text("aab  \n\t'sd1.é  　日", max_size=30)


def make_tiktoken_encoder(ranks):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoder(read_ranks(tokenizer_path(queries.RANKS_FILE)))


@pytest.mark.parametrize("limit", [1, 64, 65, 300_000])
def test_rank_queue_pops_buckets_in_ascending_rank_order(limit):
    ranks = np.random.default_rng(1).integers(0, limit + 2, 500)
    queue = RankQueue(limit)
    for batch in np.split(np.arange(500), 2):
        queue.push(ranks[batch], batch)
    for rank in np.unique(ranks[ranks < limit]):
        popped_rank, positions = queue.pop()
        assert (popped_rank, sorted(positions)) == (
            rank,
            list(np.flatnonzero(ranks == rank)),
        )
    assert not queue


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(["ignored", *texts], pa.string())[1:])
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(30)]
    ids = BytePairCodec(ranks).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_encodes_very_long_pre_tokens(codec, expected_ids):
    letters = "".join(random.Random(2).choices("etaoinshr", k=100_000))
    texts = [letters, "a" * 100_001, "ha" * 50_000, "=" * 99_999, "\n" * 20_001 + "x"]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_round_trips_edge_case_and_duplicate_rows(spark, codec):
    rows = [*enumerate(EDGE_CASE_TEXTS), (6, EDGE_CASE_TEXTS[6]), (None, "no id")]
    decoded = decode(encode(table(spark, rows), codec), codec).collect()
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, codec):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(64, NULL)) AS (doc_id, ids)"
    )
    assert decode(encoded_df, codec).collect() == [(1, b""), (2, b"a")]
    with pytest.raises(IndexError):
        codec.decode(pa.array([[codec.limit]]))


def test_read_ranks_matches_across_formats_and_rejects_unsupported_tokenizers(tmp_path):
    filenames = (queries.RANKS_FILE, queries.PACKING_VOCABULARY_FILE)
    from_ranks, from_json = (read_ranks(tokenizer_path(name)) for name in filenames)
    assert from_ranks == from_json
    invalid_path = tmp_path / "other.json"
    invalid_path.write_text(
        json.dumps({"normalizer": None, "pre_tokenizer": None, "model": {}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(invalid_path))


@given(st.lists(st.text(max_size=20)), st.integers(1, 30))
def test_slice_by_size_covers_batch_and_respects_limit(texts, limit):
    parts = [texts[part] for part in slice_by_size(pa.array(texts, pa.string()), limit)]
    assert sum(parts, []) == texts
    assert all(part and len("".join(part[:-1]).encode()) <= limit for part in parts)


def test_digests_match_reference_on_sample_data(spark, sample_folder, expected_ids):
    documents = read_documents(spark, sample_folder)
    for row in merge_by_key(
        queries.byte_pair_digests(spark, sample_folder), documents, "doc_id"
    ):
        ids = expected_ids(row["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(row["text"].encode()).hexdigest()


def test_invalid_utf8_is_read_as_replacement_characters(spark, codec):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        to_records(decode(encode(invalid_df, codec), codec))[0]["decoded"]
        == "a�b".encode()
    )
