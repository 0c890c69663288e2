"""Reports on match quality and geographic distribution."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import matches as analysis
from curbline.analysis.exposure import highway_exposure
from curbline.dataset import Dataset
from curbline.geocoder.ranking import keep_single_match
from curbline.sources.catalog import write_table
from curbline.workspace import Workspace


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's records by match precision or failure reason."""
    dataset = Dataset(spark, data_dir)
    return analysis.match_rates(dataset.read("addresses"), dataset.index)


def county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct ids that meet the minimum score by county, state and overall."""
    dataset = Dataset(spark, data_dir)
    return analysis.count_by_area(dataset.read("addresses"), dataset.index)


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records retained at each threshold to help choose a minimum score."""
    dataset = Dataset(spark, data_dir)
    return analysis.threshold_sweep(dataset.parsed, dataset.index)


def tie_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between tied matches to separate harmless ties from ambiguous ones."""
    dataset = Dataset(spark, data_dir)
    return analysis.tie_spreads(dataset.parsed, dataset.index)


def fallback_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the positional error of street-level and zip-level geocodes for each zip."""
    dataset = Dataset(spark, data_dir)
    return analysis.fallback_errors(
        keep_single_match(dataset.candidates), dataset.index
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 addresses per state and precision for manual review."""
    dataset = Dataset(spark, data_dir)
    return analysis.stratified_sample(keep_single_match(dataset.candidates))


def geocode_highway_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each record's highway proximity, omitting addresses and coordinates."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "highway_exposure")
    return write_table(
        highway_exposure(dataset.read("addresses"), dataset.index),
        workspace.table("exposure"),
    )
