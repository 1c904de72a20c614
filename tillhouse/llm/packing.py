"""Pack tokens into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a sequence, into full-length pieces and one remainder.
Pieces are hash-partitioned into pools, and each pool is streamed through a bin packer, longest
piece first. Pools grow in number with the corpus, not in size, and token ids are shuffled once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.batches import map_column, ship_package
from tillhouse.llm.byte_pairs import ENCODING_BYTES, BytePairCodec
from tillhouse.llm.documents import texts_by_id

DOCUMENTS_PER_POOL = 4096
ID_TYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    capacity: int = 1024,
    end_id: int = 0,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Encode each row's text, append ``end_id``, and pack the token ids with ``pack_tokens``.

    An empty text produces a piece containing only ``end_id``. Rows are not deduplicated.
    """

    def encode_with_eos(texts: pa.Array) -> list[pa.Array]:
        encoded = codec.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(ID_TYPE)
        byte_offsets = (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return [
            pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
                pa.binary()
            )
        ]

    tokens = map_column(
        texts_by_id(documents), "text", encode_with_eos, "ids binary", ENCODING_BYTES
    )
    return pack_tokens(
        tokens, capacity, pools=documents.count() // documents_per_pool + 1
    )


def pack_tokens(tokens: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Pack the ``ids`` (little-endian uint32 values) of each ``doc_id`` into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``ids``, and its assigned ``sequence_id`` and ``offset``. Pieces of
    equal length are ordered by document, so the result does not depend on input partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_package(tokens.sparkSession)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = BestFitIndex(capacity)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bin_id * pools + pool)
                offsets.append(offset)
            packed = batch.drop_columns("pool")
            packed = packed.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    pieces = _split_into_pieces(tokens, capacity)
    num_partitions = min(
        pools, int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pieces.withColumn("pool", pmod(xxhash64("doc_id", "start", "ids"), lit(pools)))
        .repartitionById(num_partitions, (col("pool") % num_partitions).cast("int"))
        .sortWithinPartitions(
            "pool", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            pack_partition, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumn("ids", concatenated_ids)
    )
    return grouped.select("sequence_id", "ids", col("pieces.offset").alias("offsets"))


def _split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    id_bytes = ID_TYPE.itemsize
    start = col("start")
    doc_tokens = col("doc_tokens")
    with_counts = tokens.select(
        "doc_id", "ids", expr(f"length(ids) DIV {id_bytes}").alias("doc_tokens")
    )
    starts = when(doc_tokens > 0, sequence(lit(0), doc_tokens - 1, lit(capacity)))
    return with_counts.withColumn("start", explode(starts)).select(
        "doc_id",
        start,
        least(doc_tokens - start, lit(capacity)).alias("length"),
        doc_tokens,
        substring("ids", start * id_bytes + 1, capacity * id_bytes).alias("ids"),
    )


class BestFitIndex:
    """Segment tree of partially filled bins (sequences), indexed by remaining capacity.

    A leaf stores its own index if some bin has exactly that much free space, and 0 otherwise. Inner
    nodes store their subtree's maximum, so one descent finds the leftmost leaf that is large enough.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.with_room: dict[int, list[int]] = defaultdict(list)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put ``length`` tokens in the best-fitting bin or a new one; return the bin id and offset."""
        if self.most_room[1] >= length:
            free_space = self._tightest(length)
            bin_id = self.with_room[free_space].pop()
            self._refresh(free_space)
        else:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            self.with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        return node - self.leaves

    def _refresh(self, free_space: int) -> None:
        tree = self.most_room
        node = self.leaves + free_space
        tree[node] = free_space if self.with_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
