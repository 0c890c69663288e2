"""Calibrate an external geocoder's scores to the probability that a match is correct."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from curbline.analysis.replies import join_reviews
from curbline.geocoder.replies import explode_replies
from curbline.workspace import materialize


def calibrate_scores(calls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each reviewed score with its review counts and isotonic regression ``probability``.

    Holdout reviews are excluded. Reviews are aggregated by score and weighted by count,
    which gives the same curve from far fewer rows.
    """
    review_counts = materialize(
        join_reviews(explode_replies(calls), reviews.where(~col("holdout")))
        .dropna(subset="score")
        .groupBy("score")
        .agg(count("*").alias("n_reviews"), count_if("accepted").alias("n_accepted"))
    )
    if review_counts.isEmpty():
        return review_counts.withColumn("probability", lit(None).cast("double"))
    estimator = IsotonicRegression(
        featuresCol="score",
        labelCol="share",
        weightCol="n_reviews",
        predictionCol="probability",
    )
    acceptance_rates = review_counts.withColumn(
        "share", col("n_accepted") / col("n_reviews")
    )
    return estimator.fit(acceptance_rates).transform(review_counts)
