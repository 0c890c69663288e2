"""Streaming aggregations that monitor record match rates and geocoder health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.types import StructType

from curbline.functions.dates import utc_day
from curbline.functions.text import is_blank
from curbline.geocoder.geocode import DEFAULT_MIN_SCORE, geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.replies import is_answered, with_outcome
from curbline.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from curbline.sources.keyed import KeyedTable
from curbline.streaming.job import StreamJob, deduplicate_stream
from curbline.workspace import materialize


def _open_counts_table(
    spark: SparkSession, folder: str, keys: StructType, *counts: str
) -> KeyedTable:
    """Open a table of running totals per key, each versioned by the last batch id it includes.

    The table grows with time rather than record volume, so a single bucket is enough.
    """
    schema = build_schema(keys, **dict.fromkeys(counts, LONG), batch_id=LONG)
    return KeyedTable(
        spark, f"{folder}/counts", schema, keys.names, ["batch_id"], n_buckets=1
    )


class MatchRateMonitor(StreamJob):
    """Counts total, blank and matched (score >= ``min_score``) records per site and UTC day."""

    _COUNTS = ("n_rows", "n_blank", "n_matched")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: StreetIndex,
        min_score: float = DEFAULT_MIN_SCORE,
    ):
        super().__init__(folder)
        self._index = index
        self._min_score = min_score
        key_schema = build_schema(record_day=DATE, site=TEXT)
        self._totals = _open_counts_table(spark, folder, key_schema, *self._COUNTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.dropna(subset="recorded_at")
        return timestamped_df.select(
            utc_day("recorded_at").alias("record_day"), "site", "address"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._totals.keys
        conditions = (lit(True), is_blank("address"), col("score") >= self._min_score)
        count_exprs = [
            count_if(condition).alias(name)
            for condition, name in zip(conditions, self._COUNTS)
        ]
        counts_df = materialize(
            geocode_single(batch_df, self._index).groupBy(keys).agg(*count_exprs)
        )
        previous_totals_df = self._totals.rows_of(counts_df.select(keys)).drop(
            "batch_id"
        )
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
        totals_df = previous_totals_df.union(counts_df).groupBy(keys).agg(*sum_exprs)
        self._totals.merge(totals_df.withColumn("batch_id", lit(batch_id).cast(LONG)))

    def read(self) -> DataFrame:
        totals_df = self._totals.read().drop("batch_id")
        return totals_df.withColumn("match_rate", col("n_matched") / col("n_rows"))


class ReplyHealthMonitor(StreamJob):
    """Counts geocoder calls, no-match replies and failures over a sliding window."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: str = "24 hours",
        step: str = "6 hours",
    ):
        super().__init__(folder)
        self._window = (period, step)
        key_schema = build_schema(period_start=TIMESTAMP)
        self._totals = _open_counts_table(
            spark, folder, key_schema, "n_calls", "n_no_match", "n_failed"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        outcomes_df = with_outcome(stream_df).select("call_id", "called_at", "outcome")
        counts_df = (
            deduplicate_stream(outcomes_df, "call_id")
            .groupBy(window("called_at", *self._window))
            .agg(
                count("*").alias("n_calls"),
                count_if(col("outcome") == "no_match").alias("n_no_match"),
                count_if(~is_answered()).alias("n_failed"),
            )
        )
        return counts_df.withColumn("period_start", col("window.start")).drop("window")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.merge(batch_df.withColumn("batch_id", lit(batch_id).cast(LONG)))

    def read(self) -> DataFrame:
        totals_df = self._totals.read().drop("batch_id")
        return totals_df.withColumn("failure_rate", col("n_failed") / col("n_calls"))
