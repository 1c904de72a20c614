import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import assert_same_table, to_records
from tillhouse.llm import queries
from tillhouse.llm.documents import read_documents
from tillhouse.llm.packing import BestFitIndex, pack_documents, sequences
from tillhouse.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="module")
def terminated_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True

    def encode_with_eos(text):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )

    return encode_with_eos


def check_contiguous_totals(chunks, group_col, offset_col):
    totals = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == totals[chunk[group_col]]
        totals[chunk[group_col]] += chunk["length"]
    return totals


def check_packing_utilization(chunks, ids_by_doc, capacity):
    """Validate the packed chunks and return the fraction of sequence capacity used.

    Each token must appear exactly once, and documents may only split at multiples of ``capacity``.
    """
    assert check_contiguous_totals(chunks, "doc_id", "start") == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    for chunk in chunks:
        ids = ids_by_doc[chunk["doc_id"]]
        assert (chunk["doc_tokens"], chunk["start"] % capacity) == (len(ids), 0)
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
    sequence_lengths = check_contiguous_totals(chunks, "sequence_id", "offset").values()
    assert max(sequence_lengths) <= capacity
    return sum(sequence_lengths) / (capacity * len(sequence_lengths))


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_index_matches_linear_search(capacity):
    rng, index, free_space = random.Random(capacity), BestFitIndex(capacity), []
    for length in sorted((rng.randint(1, capacity) for _ in range(400)), reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        free_space += [capacity] * (best_fit == capacity)
        bin_id, offset = index.place(length)
        assert (free_space[bin_id], offset) == (best_fit, capacity - best_fit)
        free_space[bin_id] -= length


def test_packs_edge_cases_across_pools_regardless_of_partitioning(
    spark, codec, terminated_ids
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        *(prose(rng, 2) for _ in range(30)),
    ]
    documents = table(spark, enumerate(texts))
    packed_df, repacked_df = (
        pack_documents(df, codec, capacity=32, documents_per_pool=10)
        for df in (documents, documents.repartition(5))
    )
    assert_same_table(packed_df, repacked_df)
    chunks = to_records(packed_df.selectExpr("*", "crc32(ids) AS ids_crc32"))
    assert (
        check_packing_utilization(
            chunks, dict(enumerate(map(terminated_ids, texts))), 32
        )
        > 0.97
    )
    sequences_by_id = {
        row["sequence_id"]: row for row in to_records(sequences(packed_df))
    }
    for chunk in chunks:
        sequence = sequences_by_id[chunk["sequence_id"]]
        assert chunk["offset"] in sequence["offsets"]
        assert sequence["ids"][4 * chunk["offset"] :].startswith(chunk["ids"])


def test_packs_duplicate_rows_and_null_ids(spark, codec):
    chunks = to_records(
        pack_documents(table(spark, [(1, "a"), (1, "a"), (None, None)]), codec)
    )
    assert [(row["doc_id"], row["offset"]) for row in chunks] == [
        (1, 0),
        (1, 2),
        (None, 4),
    ]


def test_packing_utilization_is_high_on_sample_data(
    spark, sample_folder, terminated_ids
):
    documents = to_records(read_documents(spark, sample_folder))
    ids_by_doc = {row["doc_id"]: terminated_ids(row["text"]) for row in documents}
    assert (
        check_packing_utilization(
            to_records(queries.packed_pieces(spark, sample_folder)), ids_by_doc, 1024
        )
        > 0.99
    )
