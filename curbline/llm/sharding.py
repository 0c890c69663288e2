"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim
their most preferred free slot round-robin, so their slot counts differ by at most one, and adding
or removing a shard remaps few keys between the others. Assigning a row takes one hash and one
lookup in the broadcast table, whose size doesn't depend on the data.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from curbline.operators.skew import row_hash
from curbline.schemas import (
    literal_frame,
    own_columns,
    quote_identifier,
    require_columns,
)

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**20


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Generate slots in a shard's preference order. A prime table size ensures all are visited."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    skip = int.from_bytes(digest[8:16], "big")
    return (
        slot % table_size
        for slot in count(offset % table_size, skip % (table_size - 1) + 1)
    )


def build_lookup_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of shards."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) < table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"Need 1 <= shards < table size <= {MAX_TABLE_SIZE}")
    if any(table_size % divisor == 0 for divisor in range(2, isqrt(table_size) + 1)):
        raise ValueError(f"The table size must be prime, unlike {table_size}")
    permutations = {shard: _slot_permutation(shard, table_size) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shards), table_size):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to, and the ``shard`` that owns it.

    Keys of any length are hashed as strings, so 7 and "7" go to the same shard. Equal keys, null
    keys and duplicate rows are therefore co-located. Existing ``slot`` and ``shard`` columns are
    overwritten. Empty input yields empty output. No shuffle is required.
    """
    require_columns(df, key)
    array_df = literal_frame(
        df.sparkSession, [[build_lookup_table(shards, table_size)]], "o array<int>"
    )
    lookup = array_df.select(posexplode("o").alias("slot", "shard"))
    slot = pmod(
        xxhash64(col(quote_identifier(key)).cast("string")), lit(table_size)
    ).cast("int")
    hashed = df.withColumn("slot", slot).drop("shard")
    return hashed.join(broadcast(lookup), "slot", "left").select(
        *own_columns(hashed), "shard"
    )


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory as Parquet, partitioned by ``shard``, and read them back.

    Range partitioning balances rows across tasks, so many tasks write a large shard or a hot key.
    """
    repartitioned = df.repartitionByRange("shard", "slot", row_hash(df))
    repartitioned.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    written = df.sparkSession.read.schema(df.schema).parquet(output_dir)
    return written.select(own_columns(df))
