"""Model training, persistence and inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.dataset import Dataset
from curbline.learning.acceptance import AcceptanceModel, extract_match_features
from curbline.learning.calibration import calibrate_scores
from curbline.learning.positions import estimate_missing_positions
from curbline.learning.repair import repair_addresses
from curbline.learning.tagger import AddressTagger
from curbline.workspace import Workspace, materialize

_LOG = logging.getLogger(__name__)


def _report_metrics(
    spark: SparkSession, metrics: dict[str, float], workspace: Workspace
) -> None:
    """Log a model's holdout metrics and write them as JSON alongside the model."""
    _LOG.info("Held-out quality of %s: %s", workspace.path("model"), metrics)
    metric_cols = [lit(value).alias(name) for name, value in metrics.items()]
    spark.range(1, numPartitions=1).select(metric_cols).write.json(
        workspace.path("quality")
    )


def learned_match_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that manual review would accept each external geocoder match."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "acceptance")
    features_df = materialize(extract_match_features(dataset.calls))
    reviews_df = dataset.read("match_reviews")
    model = AcceptanceModel.train(features_df, reviews_df)
    model.save(workspace.path("model"))
    _report_metrics(spark, model.assess(features_df, reviews_df), workspace)
    return model.rate(features_df).select(
        "call_id", "match_no", "probability", "accept"
    )


def learned_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate external geocoder scores to the probability of a correct match."""
    dataset = Dataset(spark, data_dir)
    return calibrate_scores(dataset.calls, dataset.read("match_reviews"))


def learned_address_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on the labelled examples and tag every token of every address."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "tagger")
    labelled_df = dataset.read("tagged_addresses")
    tagger = AddressTagger.train(labelled_df)
    tagger.save(workspace.path("model"))
    _report_metrics(spark, tagger.assess(labelled_df), workspace)
    return tagger.tag(
        labelled_df.select("address").union(dataset.read("addresses").select("address"))
    )


def learned_address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses whose match improves after the tagger strips units and notes."""
    dataset = Dataset(spark, data_dir)
    tagger = AddressTagger.train(dataset.read("tagged_addresses"))
    return repair_addresses(dataset.read("addresses"), tagger, dataset.index)


def learned_number_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinates for out-of-range house numbers using per-street linear regression."""
    dataset = Dataset(spark, data_dir)
    return estimate_missing_positions(dataset.parsed, dataset.sides)
