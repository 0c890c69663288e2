"""Reports on address match quality.

``parsed`` holds the distinct addresses with ``n_rows``; ``matches`` holds one best match for each.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    least,
    lit,
    row_number,
    sha2,
    struct,
    try_divide,
    when,
)

from curbline.functions.geo import distance_m, zero_below_tolerance
from curbline.functions.text import is_blank
from curbline.geocoder.candidates import find_candidates
from curbline.geocoder.geocode import DEFAULT_MIN_SCORE, geocode_single, match_status
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.ranking import keep_best_matches, keep_single_match
from curbline.operators.diameter import compute_diameters
from curbline.operators.lookup import Lookup
from curbline.workspace import materialize

# Ranking by both columns preserves each address's record count, which avoids a join.
_ADDRESS_COUNT_COLUMNS = ("address", "n_rows")


def _sum_if(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def match_rates(
    records: DataFrame, index: StreetIndex, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Summarize each site's records by match precision or, if unmatched, by failure reason."""
    # Flag blank addresses up front to avoid shuffling the address strings.
    flagged = records.select("site", "address", is_blank("address").alias("is_blank"))
    geocoded = geocode_single(flagged, index)
    status = match_status(min_score, col("is_blank"))
    outcome = when(status == "matched", col("precision")).otherwise(status)
    counts = geocoded.groupBy("site", outcome.alias("outcome")).agg(
        count("*").alias("n_rows"),
        count_if(col("n_ties") > 1).alias("n_tied"),
        avg("score").alias("mean_score"),
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("site"))
    return counts.select(
        "site", "outcome", "n_rows", "n_tied", share.alias("share"), "mean_score"
    )


def count_by_area(
    records: DataFrame, index: StreetIndex, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Count records and distinct ids that meet ``min_score``, by county, by state and overall."""
    meets_min_score = col("score") >= min_score
    geocoded = geocode_single(records.select("id", "address"), index).where(
        meets_min_score
    )
    level = when(grouping("state") == 1, "all").when(
        grouping("fips_county") == 1, "state"
    )
    count_exprs = {
        "n_rows": count("*"),
        "n_ids": count_distinct("id"),
        "n_range": count_if(col("precision") == "range"),
    }
    area_counts = geocoded.rollup("state", "fips_county").agg(
        level.otherwise("county").alias("area_level"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    empty_total = records.sparkSession.range(1).select(lit("all").alias("area_level"))
    return (
        area_counts.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("area_level", "state", "fips_county")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs])
    )


def threshold_sweep(
    parsed: DataFrame, index: StreetIndex, step_pct: int = 5
) -> DataFrame:
    """Count the records and match rows retained at each score threshold from 0 to 100 percent."""
    n_rows = col("n_rows")
    per_score = (
        keep_single_match(find_candidates(parsed, index), _ADDRESS_COUNT_COLUMNS)
        .groupBy("score")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows * col("n_ties")).alias("n_match_rows"),
        )
    )
    threshold_stats = [
        struct(
            lit(percent).alias("threshold_pct"),
            _sum_if(col("score") >= percent / 100, n_rows).alias("n_kept"),
            _sum_if(col("score") >= percent / 100, col("n_match_rows")).alias(
                "n_match_rows"
            ),
        )
        for percent in range(0, 101, step_pct)
    ]
    return (
        per_score.agg(array(threshold_stats).alias("lines"))
        .select(inline("lines"))
        .withColumn("share", try_divide("n_kept", parsed.agg(F.sum(n_rows)).scalar()))
    )


def tie_spreads(parsed: DataFrame, index: StreetIndex) -> DataFrame:
    """Return distinct attribute counts and the spatial spread of each address's tied matches."""
    best_matches = keep_best_matches(
        find_candidates(parsed, index), _ADDRESS_COUNT_COLUMNS
    )
    tied = materialize(best_matches.where(col("n_ties") > 1))
    count_columns = {
        "n_streets": "street",
        "n_zips": "zip",
        "n_counties": "fips_county",
    }
    spread = zero_below_tolerance(col("diameter_m")).alias("spread_m")
    return (
        tied.groupBy(*_ADDRESS_COUNT_COLUMNS, "precision", "n_ties")
        .agg(
            *[
                count_distinct(column).alias(name)
                for name, column in count_columns.items()
            ]
        )
        .join(compute_diameters(tied, "address"), "address")
        .select("address", "precision", "n_ties", *count_columns, spread, "n_rows")
    )


def fallback_errors(matches: DataFrame, index: StreetIndex) -> DataFrame:
    """Return mean and max distances from range matches to street and zip centroids, per zip."""
    point = struct("lat", "lon")
    zip_col = col("block").alias("zip")
    range_matches = matches.where(col("precision") == "range").select(
        "zip", "street", point.alias("at")
    )
    error_metrics = [
        zero_below_tolerance(
            agg_fn(distance_m(col("at"), col(f"{level}_centre")))
        ).alias(f"{stat}_{level}_m")
        for level in ("street", "zip")
        for stat, agg_fn in (("mean", avg), ("max", F.max))
    ]
    street_centroids = index.streets.select(
        zip_col, "street", point.alias("street_centre")
    )
    zip_centroids = Lookup.of(index.areas.select(zip_col, point.alias("zip_centre")))
    centroids = Lookup.of(zip_centroids.joined_to(street_centroids, ["zip"]))
    return (
        centroids.joined_to(materialize(range_matches), ["zip", "street"])
        .groupBy("zip")
        .agg(count("*").alias("n_addresses"), *error_metrics)
    )


def stratified_sample(matches: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a deterministic address sample stratified by state and precision, with weights.

    Rows are ordered by address hash. Spark also applies the limit before the shuffle, so no
    single task receives all of a large stratum.
    """
    stratum = struct("state", "precision").alias("stratum")
    population = materialize(matches.select("address", stratum, "lat", "lon", "score"))
    sample_window = Window.partitionBy("stratum").orderBy(sha2("address", 256))
    stratum_size = col("count")
    return (
        population.withColumn("draw_no", row_number().over(sample_window))
        .where(col("draw_no") <= per_stratum)
        .join(population.groupBy("stratum").count(), "stratum")
        .withColumn("weight", stratum_size / least(stratum_size, lit(per_stratum)))
        .select("address", "stratum.*", "draw_no", "lat", "lon", "score", "weight")
    )
