"""Reports on an external geocoder. ``calls`` is the output of ``parse_replies``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    percentile_approx,
    struct,
    when,
)

from curbline.functions.geo import distance_m, zero_below_tolerance
from curbline.functions.text import is_blank
from curbline.geocoder.geocode import DEFAULT_MIN_SCORE, geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.replies import (
    CALL_ORDER,
    explode_replies,
    is_answered,
    top_location,
)
from curbline.operators.skew import salted_join
from curbline.schemas import MATCH_OR_ERROR
from curbline.workspace import materialize

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def profile_reply_keys(calls: DataFrame) -> DataFrame:
    """Profile each reply key: whether the schema expects it, completeness and first/last seen."""
    value = col("item")[col("key_name")]
    return (
        calls.select("called_at", explode("objects").alias("item"))
        .withColumn("key_name", explode(array_distinct(map_keys("item"))))
        .groupBy(
            "key_name", col("key_name").isin(MATCH_OR_ERROR.names).alias("expected")
        )
        .agg(
            count("*").alias("n_objects"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value == "").alias("n_empty"),
            F.min("called_at").alias("first_seen"),
            F.max("called_at").alias("last_seen"),
        )
    )


def find_addresses_to_retry(calls: DataFrame) -> DataFrame:
    """Return addresses whose latest call failed, with their consecutive failure count."""
    call = struct(*CALL_ORDER, "outcome", "error").alias("call")
    history = materialize(
        calls.where(~is_blank("address")).select(
            "address", call, is_answered().alias("answered")
        )
    )
    failing_addresses = (
        history.groupBy("address")
        .agg(
            F.max("call").alias("last"),
            F.max(when(col("answered"), col("call"))).alias("last_answer"),
            count("*").alias("n_calls"),
        )
        .where(~equal_null("last", "last_answer"))
    )
    return (
        salted_join(history.where(~col("answered")), failing_addresses, ["address"])
        .where(isnull("last_answer") | (col("call") > col("last_answer")))
        .select("address", "last.call_id", "last.outcome", "last.error", "n_calls")
        .groupBy("address", "call_id", "outcome", "error", "n_calls")
        .agg(count("*").alias("n_failed_since"))
    )


def score_quantiles(calls: DataFrame) -> DataFrame:
    """Return the score count and approximate p10, p50 and p90 scores for each precision."""
    quantiles = percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        explode_replies(calls)
        .dropna(subset="score")
        .groupBy("precision")
        .agg(
            count("*").alias("n_scores"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def join_reviews(matches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join exploded matches to the reviews that accepted or rejected them, one row per review."""
    completed_reviews = reviews.where(isnotnull("accepted") & (col("match_no") >= 1))
    return salted_join(completed_reviews, matches, ["call_id", "match_no"])


def accuracy_by_precision(
    calls: DataFrame, reviews: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return the review acceptance rate by precision and whether the match meets ``min_score``."""
    meets_min_score = coalesce(col("score") >= min_score, lit(False))
    return (
        join_reviews(explode_replies(calls), reviews)
        .groupBy("precision", meets_min_score.alias("passes"))
        .agg(
            count("*").alias("n_reviews"),
            count_distinct("call_id", "match_no").alias("n_matches"),
            count_if("accepted").alias("n_accepted"),
        )
        .withColumn("accuracy", col("n_accepted") / col("n_reviews"))
    )


def compare_geocoders(calls: DataFrame, index: StreetIndex) -> DataFrame:
    """Compare each answered call's top location with the street index match for its address."""
    external = col("outside")
    answered = calls.where(is_answered())
    top_locations = answered.select(
        "call_id", "address", top_location().alias("outside")
    )
    has_internal_match = isnotnull("precision")
    found_by = (
        when(has_internal_match & external.isNotNull(), "both")
        .when(has_internal_match, "own")
        .when(external.isNotNull(), "outside")
        .otherwise("neither")
    )
    return geocode_single(materialize(top_locations), index).select(
        "call_id",
        found_by.alias("found_by"),
        col("precision").alias("own_precision"),
        external["precision"].alias("outside_precision"),
        zero_below_tolerance(distance_m(struct("lat", "lon"), external)).alias(
            "distance_m"
        ),
        (col("fips_county") == external["fips_county"]).alias("same_county"),
    )
