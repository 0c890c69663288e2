"""Base class and shared helpers for streaming jobs.

No job uses a watermark, so late data is never dropped. Spark may replay a micro-batch to the
sink after a failure, so every job must write its batches idempotently.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is configured, keeping state off-heap as it never expires."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key.

    Spark's stateful deduplication shuffles every row. Dropping duplicates within each task first
    prevents a hot key from overloading the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one directory."""

    output_mode = "append"

    def __init__(self, folder: str):
        self._progress = f"{folder}/progress"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before the sink."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the output. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, draining available input or triggering every ``interval``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=self._progress
            )
