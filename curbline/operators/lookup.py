"""Lookup table joins that choose a strategy from the measured size rather than an estimate.

Spark estimates the size of a derived table from its inputs. A list of zips derived from a large
street table therefore looks large, and the other side of the join is shuffled before the actual
size is known.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from curbline.operators.joins import cast_like
from curbline.operators.skew import salted_join
from curbline.schemas import own_columns
from curbline.workspace import materialize_with_metrics

# Spark applies its threshold to compressed file sizes. Measured rows may be this much larger.
_COMPRESSION_RATIO = 4
_BYTES_PER_FIELD = 8
_BYTES_PER_HASH = 16
# A 64-bit Bloom filter mask has a false positive rate of 2% with 4 keys and 40% with 32.
_FEWEST_PER_MASK, _MOST_PER_MASK = 4, 32
# If the limit fits fewer masks than this, the broadcast overhead alone uses it up.
_MIN_MASKS = 16


def broadcast_limit(spark: SparkSession) -> int:
    """The most bytes to broadcast, after ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.match("(-?[0-9]+)([kmgtp]?)", threshold).groups()
    return _COMPRESSION_RATIO * int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def _bloom_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its measured size."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize a DataFrame and measure its size in rows and bytes."""
        content_bytes = octet_length(struct("*").cast("string"))
        row_bytes = content_bytes + _BYTES_PER_FIELD * len(df.columns)
        df, metrics = materialize_with_metrics(
            df, n_rows=count("*"), n_bytes=F.sum(row_bytes)
        )
        return cls(df, metrics["n_rows"], metrics["n_bytes"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)

    def where(self, condition: Column) -> "Lookup":
        """Filter the table, keeping the measured size as an upper bound."""
        return replace(self, table=self.table.where(condition))

    def thinned_for(self, small_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Prefilter a large table by the keys of ``small_df`` to avoid shuffling all of it."""
        if self.is_small:
            return self
        return replace(
            self, table=Lookup.of(small_df.select(*keys)).prefilter(self.table, keys)
        )

    def joined_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table, using a broadcast if it fits and ``salted_join`` otherwise."""
        if self.is_small:
            joined = df.join(broadcast(self.table), list(keys), how)
            return joined.select(
                *own_columns(df), *own_columns(joined)[len(df.columns) :]
            )
        if how in ("inner", "left_semi"):
            df = self.prefilter(df, keys)
        return salted_join(df, self.table, keys, how, key_counts=key_counts)

    def prefilter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter ``df`` to rows whose keys may be in the table, using null-safe equality.

        This avoids most of the shuffle in a later join. Only the key hashes are broadcast, or a
        Bloom filter if there are too many. If neither fits, all rows are kept.
        """
        key_filter = self._screen(df, keys)
        return df.join(*key_filter, "left_semi") if key_filter else df

    def divide(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that pass ``prefilter`` and rows that definitely have no match."""
        if key_filter := self._screen(df, keys):
            return df.join(*key_filter, "left_semi"), df.join(*key_filter, "left_anti")
        return df, df.limit(0)

    def _screen(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, Column] | None:
        """Build a broadcast key filter and its join condition, or return None if none fits."""
        max_hashes = broadcast_limit(df.sparkSession) // _BYTES_PER_HASH
        build_hash = xxhash64(*[cast_like(df, key) for key in keys])
        probe_hash = xxhash64(*keys)
        if self.n_rows <= max_hashes:
            return broadcast(
                self.table.select(build_hash.alias("_held"))
            ), probe_hash == col("_held")
        # A mask and its index take as much space as two hashes.
        n_masks = min(max_hashes // 2, self.n_rows // _FEWEST_PER_MASK)
        if n_masks < _MIN_MASKS or self.n_rows > n_masks * _MOST_PER_MASK:
            return None
        buckets = self.table.groupBy(pmod(build_hash, lit(n_masks)).alias("_mask_no"))
        masks = broadcast(buckets.agg(bit_or(_bloom_mask(build_hash)).alias("_mask")))
        all_bits_set = _bloom_mask(probe_hash).bitwiseAND(bitwise_not("_mask")) == 0
        same_bucket = pmod(probe_hash, lit(n_masks)) == col("_mask_no")
        return masks, same_bucket & all_bits_set
