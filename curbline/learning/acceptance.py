"""Train a classifier on manual reviews to accept or reject an external geocoder's matches.

A geocoder's score is a weak predictor of whether it found the *correct* street, so the logistic
regression also uses features measuring how well each match agrees with the address text.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    least,
    lit,
    log,
    regexp_replace,
    size,
    try_divide,
    when,
)

from curbline.analysis.replies import join_reviews
from curbline.functions.text import clean_text, trigrams
from curbline.geocoder.replies import explode_replies
from curbline.sources.hadoop import replacing
from curbline.workspace import materialize

_PRECISIONS = ("range", "intersection", "street", "zip", "city")
_REGULARIZATION = 0.003


def _pad_with_spaces(text: Column | str) -> Column:
    return concat(lit(" "), text, lit(" "))


def _feature_columns() -> list[Column]:
    address = col("written")
    street_name = col("name")
    n_shared_trigrams = size(
        F.filter(trigrams(street_name), lambda trigram: address.contains(trigram))
    )
    similarity = try_divide(n_shared_trigrams, size(trigrams(street_name)))
    component_matches = [
        address.contains(_pad_with_spaces(clean_text(component)))
        for component in ("number", "zip", "city", "state")
    ]
    return [
        least(greatest("score", lit(0.0)), lit(1.0)),
        isnull("score"),
        *[col("precision") == precision for precision in _PRECISIONS],
        street_name.isNull(),
        address.contains(street_name),
        when(street_name.isNotNull(), similarity),
        *component_matches,
        isnull("lat") | isnull("lon"),
        col("match_no") == 1,
        log("n_objects"),
    ]


def extract_match_features(calls: DataFrame) -> DataFrame:
    """Return ``call_id``, ``match_no``, ``score`` and features (``signals``) per match in parsed calls."""
    matched = calls.where(col("outcome") == "matched").withColumns(
        {
            "written": _pad_with_spaces(clean_text("address")),
            "n_objects": size("objects"),
        }
    )
    # Drop the street's last word because suffixes have many spellings.
    street_name = _pad_with_spaces(regexp_replace(clean_text("street"), " [^ ]+$", ""))
    features = array(
        [coalesce(feature.cast("double"), lit(0.0)) for feature in _feature_columns()]
    )
    return (
        explode_replies(matched, "written", "n_objects")
        .withColumn("name", street_name)
        .select("call_id", "match_no", "score", features.alias("signals"))
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("signals"))


@dataclass(frozen=True)
class AcceptanceModel:
    """Scores the rows returned by ``extract_match_features``."""

    regression: LogisticRegressionModel

    @classmethod
    def train(cls, features: DataFrame, reviews: DataFrame) -> "AcceptanceModel":
        """Fit the model on the reviews outside the holdout set."""
        examples = join_reviews(features, reviews.where(~col("holdout"))).select(
            col("accepted").cast("long").alias("label"), "signals"
        )
        # One all-zero example per class acts as a prior and keeps the fit defined without training data.
        zero_features = array_repeat(lit(0.0), len(_feature_columns()))
        prior = features.sparkSession.range(2, numPartitions=1).select(
            "id", zero_features
        )
        estimator = LogisticRegression(regParam=_REGULARIZATION, maxIter=50, tol=1e-4)
        return cls(
            estimator.fit(_with_feature_vector(materialize(examples.union(prior))))
        )

    @classmethod
    def load(cls, path: str) -> "AcceptanceModel":
        """Load a saved model."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model for later batches, replacing any existing model at ``path``."""
        with replacing(SparkSession.active(), path) as staging_path:
            self.regression.save(staging_path)

    def rate(self, features: DataFrame) -> DataFrame:
        """Add each match's acceptance ``probability`` and the boolean ``accept`` prediction."""
        probability = vector_to_array("probability")[1]
        prediction_cols = [
            probability.alias("probability"),
            (probability >= 0.5).alias("accept"),
        ]
        return self.regression.transform(_with_feature_vector(features)).select(
            *features.columns, *prediction_cols
        )

    def assess(self, features: DataFrame, reviews: DataFrame) -> dict[str, float]:
        """Compute the ROC AUC of the model and of the geocoder's score on the holdout reviews."""
        holdout = materialize(
            self.rate(join_reviews(features, reviews.where("holdout"))).select(
                col("accepted").cast("double").alias("label"),
                "probability",
                coalesce("score", lit(0.0)).alias("score"),
            )
        )

        def compute_auc(score_col: str) -> float:
            return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
                holdout
            )

        n_reviews = holdout.count()
        metrics = (
            {"model_auc": compute_auc("probability"), "score_auc": compute_auc("score")}
            if n_reviews
            else {}
        )
        return {"n_reviews": n_reviews, **metrics}
