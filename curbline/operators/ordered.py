"""Running aggregates over preceding or following rows in ordered groups of any size.

A plain window processes a whole group in one task. Here the rows are range-partitioned evenly,
regardless of group boundaries. Windows stay within a partition, and a group that spans several
partitions carries one partial aggregate from each to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
)

from curbline.workspace import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by a column that is unique in each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> "OrderedGroups":
        """Range-partition ``df`` and materialize it so that every step sees the same boundaries."""
        partitioned = df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order_col)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, so that later aggregates only see those matching the condition."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def max_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the maximum value over the group's preceding rows; null for its first row."""
        return self._running(output_col, F.max(value), F.max, greatest, asc)

    def min_after(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the minimum value over the group's following rows; null for its last row."""
        return self._running(output_col, F.min(value), F.min, least, desc)

    def _running(
        self,
        output_col: str,
        agg_expr: Column,
        agg_fn: Callable,
        combine_fn: Callable,
        sort_fn: Callable,
    ) -> "OrderedGroups":
        def preceding_window(partition_cols: Sequence[str], order_col: str):
            window = Window.partitionBy(*partition_cols).orderBy(sort_fn(order_col))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        partition_keys = [*self.keys, "_slice"]
        carry_df = (
            self.sliced.groupBy(*partition_keys)
            .agg(agg_expr.alias("_carried"))
            .withColumn(
                "_carried",
                agg_fn("_carried").over(preceding_window(self.keys, "_slice")),
            )
            .dropna(subset="_carried")
        )
        # Only one group can carry over into a partition, so at most one row each is broadcast.
        joined = self.sliced.join(broadcast(carry_df), partition_keys, "left")
        running = combine_fn(
            agg_expr.over(preceding_window(partition_keys, self.order)), col("_carried")
        )
        return replace(
            self, sliced=joined.withColumn(output_col, running).drop("_carried")
        )
