"""Run this package's Python code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tillhouse.scratch import create_scratch_folder
from tillhouse.session import hadoop_path

SLICE_BYTES = 2 << 20

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column``, which must not contain nulls, with the columns ``func`` derives from it."""
    ship_package(df.sparkSession)
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(result_schema)])
    column_names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        for batch in batches:
            for span in slice_by_size(batch[column], slice_bytes):
                passthrough = batch[span].drop_columns(column).columns
                yield pa.record_batch(
                    [*passthrough, *func(batch[column][span])], column_names
                )

    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[..., object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. Its first argument must be the text."""

    def convert(*columns: pa.Array) -> pa.Array:
        _use_system_allocator()
        chunks = (
            [col[span].to_pylist() for col in columns]
            for span in slice_by_size(columns[0])
        )
        results = [pa.array(map(func, *chunk), return_type) for chunk in chunks]
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(convert, from_arrow_type(return_type))


def _use_system_allocator() -> None:
    """Use the same allocator as NumPy. Arrow's own pool retains freed memory, even when idle."""
    pa.set_memory_pool(pa.system_memory_pool())


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Slice strings or lists evenly. Each slice fits in ``limit``, excluding its last value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // limit + 1, endpoint=False
    )
    boundaries = sorted(
        {*np.searchsorted(offsets, target_offsets).tolist(), len(values)}
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    if sc in _CONTEXTS_WITH_PACKAGE or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    location = (
        f"{create_scratch_folder(spark, 'code')}/{package.name}-{uuid.uuid4().hex}.zip"
    )
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toUri().toString())
    _CONTEXTS_WITH_PACKAGE.add(sc)
