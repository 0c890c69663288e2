"""Equi-joins on several string columns that sort as fast as a join on one numeric key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64


def cast_like(df: DataFrame, key: str) -> Column:
    """Cast a column to its type in ``df``, since a number's hash depends on its type."""
    return col(key).try_cast(df.select(key).schema[0].dataType)


def hashed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | bool = True,
) -> DataFrame:
    """Join on equal ``keys`` and an extra ``condition`` (inner, left, left semi or left anti).

    The hash of the keys is the only join key, because Spark can radix sort a single numeric
    column. The key values are still compared in a join filter to rule out hash collisions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"The join must keep to the left side's rows, unlike {how!r}")
    key_aliases = {key: f"_table_{key}" for key in keys}
    right_cast = right.withColumns({key: cast_like(left, key) for key in keys})
    right_non_null = right_cast.dropna(subset=list(keys)).withColumnsRenamed(
        key_aliases
    )
    same_hash = xxhash64(*keys) == xxhash64(*key_aliases.values())
    equalities = [col(key) == col(alias) for key, alias in key_aliases.items()]
    # Nest the equalities so that Spark doesn't extract them as additional join keys.
    join_filter = coalesce(reduce(and_, equalities) & condition, lit(False))
    return left.join(right_non_null, same_hash & join_filter, how).drop(
        *key_aliases.values()
    )
