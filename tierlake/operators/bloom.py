"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

Each value hashes to one 256-bit block and sets eight bits in it (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built with an aggregation
and probed with a join. At 16 values per block, it uses 2.5 bytes per value and has a false
positive rate of about 0.15 percent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

VALUES_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")


def blocks_for(value_count: int) -> int:
    """Return the number of blocks needed for a filter holding ``value_count`` values."""
    return value_count // VALUES_PER_BLOCK + 1


def build_bloom_filter(df: DataFrame, value_col: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over a column, with one row per non-empty block."""
    return df.groupBy(_block_index(value_col, num_blocks).alias("block")).agg(
        *(bit_or(_bit_mask(value_col, word)).alias(word) for word in _WORDS)
    )


def probe_bloom_filter(
    df: DataFrame,
    value_col: str,
    bloom_filter: DataFrame,
    num_blocks: int,
    output_col: str,
) -> DataFrame:
    """Add a boolean membership column, with rare false positives and no false negatives."""
    all_bits_set = reduce(
        lambda left, right: left & right,
        (
            col(word).bitwiseAND(_bit_mask(value_col, word))
            == _bit_mask(value_col, word)
            for word in _WORDS
        ),
    )
    joined = df.join(
        bloom_filter, _block_index(value_col, num_blocks) == col("block"), "left"
    )
    return joined.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _block_index(value_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(value_col), lit(num_blocks))


def _bit_mask(value_col: str, word: str) -> Column:
    """Return a mask of the two bits that a value sets in one word of its block."""
    word_hash = F.hash(xxhash64(value_col), lit(word))
    one = lit(1).cast("bigint")
    first_bit = call_function("shiftleft", one, word_hash.bitwiseAND(63))
    second_bit = call_function(
        "shiftleft", one, shiftright(word_hash, 6).bitwiseAND(63)
    )
    return first_bit.bitwiseOR(second_bit)
