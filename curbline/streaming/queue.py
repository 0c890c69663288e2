"""Streaming job that queues incoming addresses for an external geocoder."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.text import clean_text, is_blank
from curbline.geocoder.replies import get_usable_calls
from curbline.operators.lookup import Lookup
from curbline.schemas import text_schema
from curbline.sources.parts import MultipartTable
from curbline.streaming.job import StreamJob, deduplicate_stream
from curbline.workspace import materialize


class AddressQueue(StreamJob):
    """Enqueues each normalized address when first seen, unless the call log has a usable reply."""

    def __init__(self, spark: SparkSession, folder: str, log_df: DataFrame):
        super().__init__(folder)
        self._answered = materialize(
            get_usable_calls(log_df).select("clean").distinct()
        )
        self.queue = MultipartTable(spark, f"{folder}/queue", text_schema(["clean"]))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        normalized_df = stream_df.where(~is_blank("address")).select(
            clean_text("address").alias("clean")
        )
        return deduplicate_stream(normalized_df, "clean")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a batch is consumed, so a replayed batch can't be skipped.
        new_addresses = Lookup.of(batch_df)
        answered_df = new_addresses.prefilter(self._answered, ["clean"])
        self.queue.write(
            batch_id, new_addresses.table.join(answered_df, "clean", "left_anti")
        )

    def read(self) -> DataFrame:
        return self.queue.read()
