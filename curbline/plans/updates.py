"""Incremental table updates from change feeds and logs."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis.changes import geocode_address_history, find_moved_addresses
from curbline.dataset import Dataset
from curbline.jobs.changes import (
    CURRENT_ADDRESSES,
    FeedTable,
    GeocodedTable,
    starting_addresses,
)
from curbline.jobs.reply_cache import ReplyCache
from curbline.schemas import STREET_SEGMENTS
from curbline.sources.parts import split_into_batches
from curbline.workspace import Workspace, materialize


def address_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored table and return the current address per id."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "address_changes")
    table = FeedTable(spark, workspace.path("addresses"), CURRENT_ADDRESSES, "id")
    table.start(starting_addresses(dataset.read("addresses")))
    table.apply(dataset.read("address_changes"))
    return table.read().drop("changed_at")


def segment_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge segment changes into the stored street database and return the new version."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "segment_changes")
    table = FeedTable(spark, workspace.path("segments"), STREET_SEGMENTS, "segment_id")
    table.start(dataset.read("street_segments").distinct())
    table.apply(dataset.read("segment_changes"))
    return table.read().drop("changed_at")


def geocode_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a stored geocoded table, geocoding only the changed records."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "geocode_upsert")
    table = GeocodedTable(spark, workspace.path("geocoded"), dataset.index)
    table.start(materialize(starting_addresses(dataset.read("addresses"))))
    table.apply(dataset.read("address_changes"))
    return table.read()


def reply_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the call log into the cache in two batches and return the latest usable replies."""
    log_df = Dataset(spark, data_dir).log
    workspace = Workspace(spark, "reply_cache")
    cache = ReplyCache(spark, workspace.path("cache"))
    for batch_path in split_into_batches(log_df, workspace.path("batches"), 2):
        cache.merge(spark.read.schema(log_df.schema).parquet(batch_path))
    return cache.read()


def regeocode_street_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses whose location changes after street corrections, with the distance moved."""
    dataset = Dataset(spark, data_dir)
    return find_moved_addresses(
        dataset.parsed, dataset.index, dataset.read("segment_changes")
    )


def geocoded_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each id's address history from the change feed, with a location per validity period."""
    dataset = Dataset(spark, data_dir)
    return geocode_address_history(dataset.read("address_changes"), dataset.index)
