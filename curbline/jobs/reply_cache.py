"""Persistent cache of an external geocoder's latest usable reply per address."""

from pyspark.sql import DataFrame, SparkSession

from curbline.geocoder.replies import CALL_ORDER, get_usable_calls
from curbline.schemas import LONG, TEXT, TIMESTAMP, build_schema
from curbline.sources.keyed import KeyedTable

REPLY_CACHE_SCHEMA = build_schema(
    clean=TEXT, call_id=LONG, called_at=TIMESTAMP, outcome=TEXT, reply=TEXT
)


class ReplyCache:
    """Caches replies by cleaned address. Empty replies overwrite older matches; failures are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = KeyedTable(spark, path, REPLY_CACHE_SCHEMA, ["clean"], CALL_ORDER)

    def merge(self, call_log: DataFrame) -> None:
        """Upsert a batch of the call log. Batches may arrive out of order or be replayed."""
        self.stored.merge(get_usable_calls(call_log))

    def read(self) -> DataFrame:
        """Return one row per cleaned address."""
        return self.stored.read()
