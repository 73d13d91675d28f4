"""Semi- and anti-joins of a large table against a batch of keys, without a full table shuffle.

Key sets within the broadcast threshold are broadcast directly. Larger sets are encoded in a
fixed-size Bloom filter, and only rows that pass it are shuffled for an exact join. The false
positive rate is about 3% at 16 million keys and approaches 100% at 200 million.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from reelmart.operators.joins import semi_join, anti_join
from reelmart.operators.sizing import is_broadcastable
from reelmart.schema import unique_column_name

# The Bloom filter is a table of at most 2**21 64-bit words, roughly 100 MB as a hash table.
_WORD_NUMBER_BITS = 21
_BITS_PER_KEY = 4


def sift_for(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns. Nulls never match."""
    if is_broadcastable(keys):
        return semi_join(rows, keys)
    # Use an inner join, because Spark would push a semi-join below the Bloom filter.
    return (
        apply_bloom_filter(rows, keys)
        .join(keys.distinct(), keys.columns)
        .select(rows.columns)
    )


def sift_out(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows not matched by :func:`sift_for`. Both inputs may be scanned twice."""
    if is_broadcastable(keys):
        return anti_join(rows, keys)
    bloom_match_col = unique_column_name(rows, "_passes")
    exact_match_col = unique_column_name(rows, "_found")
    flagged = _with_bloom_match(rows, keys, bloom_match_col)
    key_lookup = keys.distinct().withColumn(exact_match_col, lit(True))
    false_positives = (
        flagged.filter(bloom_match_col)
        .join(key_lookup, keys.columns, "left")
        .filter(isnull(exact_match_col))
    )
    return (
        flagged.filter(~col(bloom_match_col))
        .select(rows.columns)
        .union(false_positives.select(rows.columns))
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching ``keys``, plus some false positives, without shuffling ``rows``."""
    bloom_match_col = unique_column_name(rows, "_passes")
    return (
        _with_bloom_match(rows, keys, bloom_match_col)
        .filter(bloom_match_col)
        .drop(bloom_match_col)
    )


def _with_bloom_match(
    rows: DataFrame, keys: DataFrame, bloom_match_col: str
) -> DataFrame:
    """Flag rows whose key bits are all set in the Bloom filter. Each key maps to a single word."""
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys.columns)
    )
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    joined = rows.withColumn(word_col, word_index).join(
        broadcast(bloom_filter), word_col, "left"
    )
    return joined.select(
        *rows.columns,
        col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask).alias(bloom_match_col)
    )
