"""Streaming jobs that geocode incoming files and address change events."""

from pyspark.sql import DataFrame, SparkSession

from curbline.geocoder.geocode import geocode, geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.jobs.changes import CURRENT_ADDRESSES, FeedTable
from curbline.schemas import (
    LOCATION,
    LONG,
    MATCH_WITH_STATUS,
    TEXT,
    build_schema,
    text_schema,
)
from curbline.sources.deliveries import (
    DELIVERY_COLUMNS,
    REFUSAL,
    accepted_records,
    quarantined,
    read_deliveries,
)
from curbline.sources.delivery_files import take_in_lines
from curbline.sources.parts import MultipartTable
from curbline.streaming.job import StreamJob
from curbline.workspace import materialize


class FileGeocoder(StreamJob):
    """Appends each incoming file's geocoded records exactly once and quarantines invalid input.

    The input stream has one row per file, with ``file_id`` and ``csv_text`` columns.
    """

    _ORIGIN = build_schema(file_id=LONG)

    def __init__(self, spark: SparkSession, folder: str, index: StreetIndex):
        super().__init__(folder)
        self._index = index
        geocoded_schema = build_schema(
            self._ORIGIN, text_schema(DELIVERY_COLUMNS), MATCH_WITH_STATUS
        )
        quarantine_schema = build_schema(self._ORIGIN, REFUSAL)
        self._geocoded = MultipartTable(spark, f"{folder}/geocoded", geocoded_schema)
        self.quarantine = MultipartTable(
            spark, f"{folder}/quarantine", quarantine_schema
        )

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        return read_deliveries(batch_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._geocoded.has(batch_id):
            return
        entries_df = materialize(self._entries(batch_df))
        self.quarantine.write(batch_id, quarantined(entries_df))
        self._geocoded.write(
            batch_id, geocode(accepted_records(entries_df), self._index)
        )

    def read(self) -> DataFrame:
        return self._geocoded.read()


class FolderGeocoder(FileGeocoder):
    """A ``FileGeocoder`` for physical files of any size, streamed by ``watch_folder``."""

    _ORIGIN = build_schema(file_id=TEXT)

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        return take_in_lines(batch_df, DELIVERY_COLUMNS).entries


class CurrentLocations(StreamJob):
    """Maintains the current address and single best location per id from a change stream."""

    def __init__(self, spark: SparkSession, folder: str, index: StreetIndex):
        super().__init__(folder)
        self._index = index
        self._table = FeedTable(
            spark, folder, build_schema(CURRENT_ADDRESSES, LOCATION), "id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            batch_df, lambda upserts: geocode_single(upserts.table, self._index)
        )

    def read(self) -> DataFrame:
        current_df = self._table.read()
        return current_df.select(
            "id", "change_id", "changed_at", "address", *LOCATION.names
        )
