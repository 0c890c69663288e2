"""Skew-resistant joins and aggregations that avoid sending all rows of a hot key to one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from curbline.operators.joins import hashed_join
from curbline.schemas import literal_frame, quote_identifier
from curbline.session import get_observed_metrics, shuffle_partition_count

SALT_COLUMN = "_salt"
# Keys with at most this many rows aren't worth salting, regardless of their share of the input.
ROWS_PER_SALT = 50_000
# Salts are hash-partitioned, so each task needs several to balance the load.
_SALTS_PER_TASK = 4
_SAMPLED_ROWS_PER_SALT = 100


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns, whatever their types, distinguishing nulls in different positions."""
    values = []
    for name, dtype in rows.dtypes:
        value = col(quote_identifier(name))
        is_hashable = "map<" not in dtype and "variant" not in dtype
        values += [value if is_hashable else to_json(array(value)), value.isNull()]
    return xxhash64(*values)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the key columns, including null, and the number of salts for each.

    Hot keys are identified by hash. They only affect partitioning, never the results.
    """

    keys: Sequence[str]
    salts: DataFrame | None

    @classmethod
    def from_counts(cls, counts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a DataFrame with one row per key and its ``n_rows``.

        A key is hot if it holds over a quarter of one task's share of the rows. There are thus
        at most four per task regardless of input size, so they can be broadcast.
        """
        n_buckets = _SALTS_PER_TASK * shuffle_partition_count(counts.sparkSession)
        observed = counts.observe("all_rows", F.sum("n_rows"))
        candidates = observed.where(col("n_rows") > ROWS_PER_SALT).select(
            xxhash64(*keys), "n_rows"
        )
        top_df = candidates.orderBy(desc("n_rows")).limit(n_buckets)
        top_counts = top_df.collect()
        bucket_size = max(
            ROWS_PER_SALT,
            (
                get_observed_metrics(top_df, "all_rows")[0] / n_buckets
                if top_counts
                else 0
            ),
        )
        salt_counts = [
            (key_hash, ceil(n / bucket_size))
            for key_hash, n in top_counts
            if n > bucket_size
        ]
        if not salt_counts:
            return cls(keys, None)
        return cls(
            keys,
            literal_frame(counts.sparkSession, salt_counts, "_hot long, _n_salts int"),
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys between the outputs of ``spread`` and ``repeat``."""
        return list(self.keys) if self.salts is None else [*self.keys, SALT_COLUMN]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign salts by row position, so that duplicate rows are distributed too.

        Hot-key rows are first sorted by content within each partition. This keeps the salts
        deterministic if a task is retried and receives its input in a different order.
        """
        if self.salts is None:
            return rows
        content_hash = when(isnotnull("_n_salts"), row_hash(rows))
        sorted_df = self._with_n_salts(rows).sortWithinPartitions(
            content_hash.asc_nulls_last()
        )
        position_hash = xxhash64(monotonically_increasing_id())
        salt = pmod(position_hash, coalesce("_n_salts", lit(1))).cast("int")
        return sorted_df.withColumn(SALT_COLUMN, salt).drop("_n_salts")

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        if self.salts is None:
            return table
        salts = sequence(lit(0), coalesce("_n_salts", lit(1)) - 1)
        return (
            self._with_n_salts(table)
            .withColumn(SALT_COLUMN, explode(salts))
            .drop("_n_salts")
        )

    def _with_n_salts(self, rows: DataFrame) -> DataFrame:
        is_hot = xxhash64(*self.keys) == col("_hot")
        return rows.join(broadcast(self.salts), is_hot, "left").drop("_hot")


def estimate_counts(
    rows: DataFrame,
    keys: Sequence[str],
    derive_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Estimate ``n_rows`` for frequent keys from a sample, to avoid shuffling rare keys.

    If the keys are expensive to compute, pass ``derive_keys`` to compute them on the sample only.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    sample = rows.sample(fraction, seed=0)
    keyed = derive_keys(sample) if derive_keys else sample
    return keyed.groupBy(*keys).agg((count("*") / fraction).alias("n_rows"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | bool = True,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a ``hashed_join``, salting the hot keys of ``rows`` to distribute them across tasks.

    Passing precomputed ``key_counts`` (the keys and ``n_rows``) saves a pass over the data.
    """
    counts = estimate_counts(rows, keys) if key_counts is None else key_counts
    hot_keys = HotKeys.from_counts(counts, keys)
    # Size estimates ignore the replicated rows, so hint a sort-merge join to prevent a broadcast.
    replicated = (
        table if hot_keys.salts is None else hot_keys.repeat(table).hint("merge")
    )
    return hashed_join(
        hot_keys.spread(rows), replicated, hot_keys.salted_keys, how, condition
    ).drop(SALT_COLUMN)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key; nulls sort lowest.

    Uses an aggregate rather than a window to get partial aggregation before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    latest = max_by(struct(*order_cols, *value_cols), struct(*order_cols))
    deduplicated = rows.groupBy(*keys).agg(latest.alias("_latest"))
    return deduplicated.select(*keys, "_latest.*").select(rows.columns)
