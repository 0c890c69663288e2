"""Table-to-table geocoding pipelines."""

from pyspark.sql import DataFrame, SparkSession

from curbline.dataset import Dataset
from curbline.geocoder.geocode import geocode, geocode_single
from curbline.geocoder.ranking import keep_single_match
from curbline.geocoder.replies import fall_back_to_replies, geocode_from_replies
from curbline.jobs.lake import geocode_typed
from curbline.jobs.match_cache import MonthlyGeocoder, summarize_cache_usage
from curbline.jobs.resume import ResumableRun
from curbline.sources.catalog import read_table, write_table
from curbline.workspace import Workspace


def geocode_table_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address record, returning its best matches or the reason it is unmatched."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "geocode")
    return write_table(
        geocode(dataset.read("addresses"), dataset.index), workspace.table("geocoded")
    )


def geocode_table_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each id and address into the declared 13-column schema, keeping unmatched rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "geocode_typed")
    source_table = dataset.register("addresses", workspace.table("addresses"))
    return geocode_typed(
        spark, source_table, workspace.table("geocoded"), dataset.index
    )


def geocode_table_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join address records to the objects in an external geocoder's latest reply, as strings."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "geocode_from_replies")
    addresses_df = read_table(
        spark, dataset.register("addresses", workspace.table("addresses"))
    )
    geocoded_df = geocode_from_replies(addresses_df, dataset.read("geocoder_replies"))
    return write_table(geocoded_df, workspace.table("geocoded"))


def geocode_single_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one location per record, for analyses where ties must not duplicate rows."""
    dataset = Dataset(spark, data_dir)
    return geocode_single(dataset.read("addresses"), dataset.index)


def geocode_reply_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode from street data, falling back to a stored reply when there is no good match."""
    dataset = Dataset(spark, data_dir)
    matches_df = keep_single_match(dataset.candidates)
    return fall_back_to_replies(dataset.parsed, matches_df, dataset.log)


def geocode_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode in three work units, stopping after the first and then resuming."""
    dataset = Dataset(spark, data_dir)
    run_dir = Workspace(spark, "geocode_resume").path("run")
    ResumableRun(dataset.read("addresses"), run_dir, n_units=3).run(
        dataset.index, max_units=1
    )
    resumed_run = ResumableRun(dataset.read("addresses"), run_dir, n_units=3)
    resumed_run.run(dataset.index)
    return resumed_run.result()


def geocode_cache_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode monthly batches with a match cache and summarize cache usage per batch."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "geocode_monthly")
    geocoder = MonthlyGeocoder(spark, workspace.path("monthly"), dataset.index)
    return summarize_cache_usage(geocoder.run(dataset.read("addresses")))
