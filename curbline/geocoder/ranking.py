"""Scoring and ranking of the candidate matches for each address.

``keys`` names the columns that identify which address a candidate belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    length,
    lit,
    rank,
    struct,
    when,
)

from curbline.schemas import MATCH_COLUMNS

# Points awarded for each part of a candidate that matches the input address.
SCORE_WEIGHTS = {"number": 3000, "street": 4000, "zip": 2000, "city": 500, "state": 500}
TOTAL_WEIGHT = sum(SCORE_WEIGHTS.values())

# Ordered from finest to coarsest.
PRECISIONS = ("range", "street", "zip", "city")

_DEFAULT_KEYS = ("address",)


def score_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``number_points``, ``street_points``, ``place_points`` and a ``score`` from 0 to 1."""
    max_length = greatest(length("street"), length("written.street")).cast("long")
    # The edit distance between a candidate's street and the input street is always 0 or 1.
    edit_distance = (col("street") != col("written.street")).cast("long")
    street_points = floor(
        SCORE_WEIGHTS["street"] * (max_length - edit_distance) / max_length
    ).cast("int")
    points = {
        "number_points": when(
            col("precision") == "range", SCORE_WEIGHTS["number"]
        ).otherwise(0),
        "street_points": coalesce(street_points, lit(0)),
        "place_points": sum(
            when(col(part) == col(f"written.{part}"), SCORE_WEIGHTS[part]).otherwise(0)
            for part in ("zip", "city", "state")
        ),
    }
    return candidates.withColumns(points).withColumn(
        "score", sum(map(col, points)) / TOTAL_WEIGHT
    )


def _coarseness() -> Column:
    return array_position(lit(list(PRECISIONS)), col("precision"))


def keep_finest_precision(
    candidates: DataFrame, keys: Sequence[str] = _DEFAULT_KEYS
) -> DataFrame:
    """Keep only the candidates at the finest ``precision`` available for each address."""
    is_finest = _coarseness() == F.min(_coarseness()).over(Window.partitionBy(*keys))
    return (
        candidates.withColumn("_is_finest", is_finest)
        .where("_is_finest")
        .drop("_is_finest")
    )


def keep_best_matches(
    candidates: DataFrame, keys: Sequence[str] = _DEFAULT_KEYS
) -> DataFrame:
    """Keep each address's top-scoring candidates at its finest precision.

    The result includes ``segment_id`` and ``n_ties``. ``is_first`` flags one tied match,
    chosen deterministically by segment id, then by street.
    """
    # A top-ranked row's frame contains exactly its ties, so one window yields all three columns.
    rank_window = Window.partitionBy(*keys).orderBy("_coarseness", desc("score"))
    tiebreaker = struct("segment_id", "street")
    scored = score_candidates(candidates).withColumn("_coarseness", _coarseness())
    ranked = scored.select(
        *keys,
        "segment_id",
        *MATCH_COLUMNS,
        count("*").over(rank_window).alias("n_ties"),
        (tiebreaker == F.min(tiebreaker).over(rank_window)).alias("is_first"),
        rank().over(rank_window).alias("_rank"),
    )
    return ranked.where(col("_rank") == 1).drop("_rank")


def keep_single_match(
    candidates: DataFrame, keys: Sequence[str] = _DEFAULT_KEYS
) -> DataFrame:
    """Keep one best match per address, breaking ties deterministically."""
    return keep_best_matches(candidates, keys).where("is_first").drop("is_first")
