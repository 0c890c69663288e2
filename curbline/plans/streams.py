"""Streaming jobs, each replaying a full stored table in three batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from curbline.dataset import Dataset
from curbline.streaming.geocoding import CurrentLocations, FileGeocoder
from curbline.streaming.monitors import MatchRateMonitor, ReplyHealthMonitor
from curbline.streaming.queue import AddressQueue
from curbline.streaming.replay import replay
from curbline.workspace import Workspace


def stream_geocode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode records from incoming CSV files and append them exactly once."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream_files")
    job = FileGeocoder(spark, workspace.path("job"), dataset.index)
    return replay(dataset.deliveries, job, workspace.path("stream"))


def stream_current_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each id's current location from the address change stream."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream_changes")
    job = CurrentLocations(spark, workspace.path("job"), dataset.index)
    return replay(dataset.read("address_changes"), job, workspace.path("stream"))


def stream_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated queue of addresses with no cached external geocoder reply."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream_queue")
    job = AddressQueue(spark, workspace.path("job"), dataset.log)
    return replay(dataset.read("addresses"), job, workspace.path("stream"))


def stream_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's daily match rate as records arrive."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream_match_rate")
    job = MatchRateMonitor(spark, workspace.path("job"), dataset.index)
    return replay(dataset.read("addresses"), job, workspace.path("stream"))


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the external geocoder's failure rate over a one-day sliding window of its call log."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream_health")
    job = ReplyHealthMonitor(spark, workspace.path("job"))
    return replay(dataset.log, job, workspace.path("stream"))
