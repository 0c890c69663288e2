"""Parsing and analysis of an external geocoder's call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from curbline.analysis import replies as analysis
from curbline.dataset import Dataset
from curbline.geocoder.replies import apply_min_score, explode_replies


def reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's outcome: ``matched``, ``no_match``, ``error`` or ``unreadable``."""
    n_objects = array_size("objects").alias("n_objects")
    calls_df = Dataset(spark, data_dir).calls
    return calls_df.select(
        "call_id", "address", "called_at", "outcome", n_objects, "error"
    )


def reply_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode replies into one typed row per match, keeping one row for calls with no results."""
    return explode_replies(Dataset(spark, data_dir).calls)


def reply_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter matches by the minimum score, keeping at least one row per call."""
    return apply_min_score(Dataset(spark, data_dir).calls)


def reply_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys present in geocoder replies to detect dropped or empty values."""
    return analysis.profile_reply_keys(Dataset(spark, data_dir).calls)


def reply_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses to retry because their latest call failed."""
    return analysis.find_addresses_to_retry(Dataset(spark, data_dir).calls)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the geocoder's scores for each precision level."""
    return analysis.score_quantiles(Dataset(spark, data_dir).calls)


def reply_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the street matcher's result with the external geocoder's for each call."""
    dataset = Dataset(spark, data_dir)
    return analysis.compare_geocoders(dataset.calls, dataset.index)


def review_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the manual review acceptance rate of geocoder matches by precision and score."""
    dataset = Dataset(spark, data_dir)
    return analysis.accuracy_by_precision(dataset.calls, dataset.read("match_reviews"))
