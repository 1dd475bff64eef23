"""Join helpers that tolerate skewed keys and avoid full shuffles for small batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in a Bloom filter. The false positive rate is 1 in 200 with
# one million keys, and 1 in 7 with four million.
BLOOM_FILTER_WORDS = 1 << 18


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` with a null-safe join on ``keys``.

    Spark splits a skewed join key across tasks only if the next step doesn't rely on the join's output
    partitioning. A null-safe join has none to reuse, so the split also happens before a ``groupBy(keys)``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``keys_df``.

    Spark can broadcast only the right side of a left or anti join, so such a join from a small batch
    to a large table shuffles the table. Pre-filtering the table with this semi join avoids that.
    """
    return join_lookup(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def key_hash(*keys: str) -> Column:
    """Return the 64-bit key hash for :func:`build_bloom_filter`. Equal keys must have the same types."""
    return xxhash64(*keys)


def build_bloom_filter(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a Bloom filter over ``hash_col`` in ``df``. Its size is bounded, so it can always be broadcast."""
    word_index, mask = _bloom_word_and_mask(hash_col)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    df: DataFrame, bloom: DataFrame, hash_col: Column, how: str = "left_semi"
) -> DataFrame:
    """Return rows that may be in a :func:`build_bloom_filter` result (the rest for an anti join), without a shuffle."""
    word_index, mask = _bloom_word_and_mask(hash_col)
    return df.join(
        broadcast(bloom),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        how,
    )


def _bloom_word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask. Shifts use only the lowest six bits of the shift amount."""
    shifts = (
        shiftrightunsigned(hash_col, offset).cast("int") for offset in (40, 46, 52)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return hash_col.bitwiseAND(BLOOM_FILTER_WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
