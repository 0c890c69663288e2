"""Individual geocoder stages, each run on the distinct address strings."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis.corrections import suggest_streets
from curbline.dataset import Dataset
from curbline.geocoder.candidates import match_range
from curbline.geocoder.ranking import (
    keep_best_matches,
    keep_finest_precision,
    score_candidates,
)
from curbline.schemas import MATCH_COLUMNS


def range_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match addresses to street sides by house number range and interpolate their coordinates."""
    dataset = Dataset(spark, data_dir)
    matches_df = match_range(dataset.parsed, dataset.sides)
    return matches_df.select("address", "segment_id", "lat", "lon", "fips_county")


def fuzzy_street_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled streets to known streets at edit distance 1 in the same zip or city."""
    dataset = Dataset(spark, data_dir)
    return suggest_streets(dataset.parsed, dataset.sides)


def match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's candidates at the finest available precision."""
    dataset = Dataset(spark, data_dir)
    candidate_cols = [name for name in MATCH_COLUMNS if name != "score"]
    return keep_finest_precision(dataset.candidates).select(
        "address", "segment_id", *candidate_cols
    )


def match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and its components for each finest-precision candidate."""
    dataset = Dataset(spark, data_dir)
    component_cols = [
        f"{component}_points" for component in ("number", "street", "place")
    ]
    scored_df = score_candidates(keep_finest_precision(dataset.candidates))
    return scored_df.select(
        "address", "segment_id", "street", "precision", *component_cols, "score"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring matches for each address, including ties."""
    return keep_best_matches(Dataset(spark, data_dir).candidates).drop("is_first")
