"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table of 64-bit words.

All bits for a value fall in one word. Building is therefore a ``bit_or`` by word and probing is an
equi-join, so the filter never has to fit on one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.schemas import LONG, columns

FILTER_SCHEMA = columns(word_count=LONG, word_no=LONG, bits=LONG)

# Three values per word and six bits per value give a false positive rate of about 0.15%.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 6


def build_filter(df: DataFrame, column: str, max_words: int | None = None) -> DataFrame:
    """Build a Bloom filter on ``column``, sized by its approximate distinct count.

    Capping the size with ``max_words`` adds false positives but never false negatives.
    """
    word_count = df.agg(approx_count_distinct(column)).first()[0] // VALUES_PER_WORD + 1
    word_count = min(word_count, max_words or word_count)
    return (
        df.groupBy(_word_index(column, word_count).alias("word_no"))
        .agg(bit_or(_mask(column)).alias("bits"))
        .select(lit(word_count).cast(LONG).alias("word_count"), "*")
    )


def probe_filter(
    df: DataFrame, column: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col``, with rare false positives and no false negatives."""
    first_row = bloom.select("word_count").first()
    indexed = df.withColumn(
        "word_no", _word_index(column, first_row[0] if first_row else 1)
    )
    unset_bits = _mask(column).bitwiseAND(bitwise_not(zeroifnull("bits")))
    return indexed.join(bloom, "word_no", "left").select(
        *df.columns, (unset_bits == 0).alias(output_col)
    )


def _word_index(column: str, word_count: int) -> Column:
    return pmod(xxhash64(column), lit(word_count))


def _mask(column: str) -> Column:
    """Build a value's bitmask, using consecutive six-bit chunks of a second hash as positions."""
    hash_value = xxhash64(column, lit("bits"))
    one = lit(1).cast(LONG)
    positions = [
        shiftright(hash_value, 6 * i).bitwiseAND(63) for i in range(BITS_PER_VALUE)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
