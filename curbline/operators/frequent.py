"""Single-pass detection of frequent values (heavy hitters) without shuffling the long tail."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from curbline.workspace import materialize


def frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return the strings that make up at least ``min_share`` of a column's non-null values, with
    their approximate count as ``approx_rows`` and the exact non-null row count as ``n_total``.

    Each Arrow batch emits only the values whose share of that batch exceeds ``error``. Counts are
    therefore underestimated by less than ``error * n_total``, and values with a share as low as
    ``min_share - error`` may be reported.
    """
    if not 0 <= error < min_share:
        raise ValueError("The error must be smaller than the share that is looked for")

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).drop_null()
            value_counts = pa.RecordBatch.from_struct_array(values.value_counts())
            yield value_counts.filter(
                pc.greater(value_counts["counts"], error * len(values))
            )
            yield pa.record_batch([[None], [len(values)]], schema=value_counts.schema)

    totals = materialize(
        df.select(column)
        .mapInArrow(count_values, "values string, counts long")
        .groupBy(col("values").alias(column))
        .agg(F.sum("counts").alias("approx_rows"))
    )
    n_total = totals.where(isnull(column)).select("approx_rows").scalar()
    return (
        totals.dropna()
        .withColumn("n_total", n_total)
        .where(col("approx_rows") >= (min_share - error) * col("n_total"))
    )
