"""Batch geocoding: match each distinct address once and join the results back to the input rows.

Rows are parsed map-side and shuffled once to join to their matches. Each distinct parsed address
is matched once, regardless of how many spellings it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from curbline.functions.text import is_blank
from curbline.geocoder.candidates import find_candidates
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.parse import (
    PACKED_ADDRESS,
    ADDRESS_PARTS,
    distinct_addresses,
    pack_parts,
    unpack_parts,
    with_packed_parts,
)
from curbline.geocoder.ranking import keep_best_matches
from curbline.geocoder.sides import PLACE_COLUMNS
from curbline.operators.skew import HotKeys
from curbline.schemas import MATCH_COLUMNS, forbid_columns, own_columns, require_columns
from curbline.workspace import materialize

# Matches on zip or city alone score below this threshold; street matches score above it.
DEFAULT_MIN_SCORE = 0.5

RESULT_COLUMNS = (*MATCH_COLUMNS, "error", "match_status")
DETAIL_COLUMNS = ("segment_id", "n_ties")
# Alias detail columns internally so the input can use their names when details aren't requested.
_DETAIL_ALIASES = {name: f"_{name}" for name in DETAIL_COLUMNS}


def validate_input(df: DataFrame, *extra_result_cols: str) -> None:
    """Reject input that lacks an ``address`` column or has columns that collide with the result's."""
    require_columns(df, "address")
    forbid_columns(df, *RESULT_COLUMNS, *extra_result_cols)


def validate_min_score(min_score: float) -> None:
    """Raise ``ValueError`` unless ``min_score`` is between 0 and 1."""
    if not 0 <= min_score <= 1:
        raise ValueError(f"The minimum score must lie between 0 and 1, not {min_score}")


def match_status(
    min_score: float = 0.0, has_no_address: Column | None = None
) -> Column:
    """Return ``matched`` or the failure reason, based on a row's ``address`` and best ``score``.

    The ``address`` column isn't required if the caller supplies ``has_no_address``.
    """
    return (
        when(col("score") >= min_score, "matched")
        .when(isnotnull("score"), "below_threshold")
        .when(
            is_blank("address") if has_no_address is None else has_no_address,
            "no_address",
        )
        .otherwise("no_match")
    )


def _repartition_by_address(candidates: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Key the candidates by salted ``PACKED_ADDRESS`` and repartition on that key.

    Most have the same place names as their address, so values derivable from the key aren't shuffled.
    """
    place = struct(*PLACE_COLUMNS)
    input_place = struct([f"written.{part}" for part in PLACE_COLUMNS])
    pruned = candidates.select(
        *candidates.drop("written", *ADDRESS_PARTS).columns,
        when(place != input_place, place).alias("other_place"),
        pack_parts("written.").alias(PACKED_ADDRESS),
    )
    input_parts = struct([part.alias(name) for name, part in unpack_parts().items()])
    place_differs = isnotnull("other_place")
    is_side = col("precision") == "range"
    place_cols = {
        part: when(place_differs, col(f"other_place.{part}")).otherwise(
            col(f"written.{part}")
        )
        for part in PLACE_COLUMNS
    }
    house_cols = {
        part: when(is_side, col(f"written.{part}")) for part in ("prenum", "number")
    }
    shuffled = hot_keys.repeat(pruned).repartition(*hot_keys.salted_keys)
    return (
        shuffled.withColumn("written", input_parts)
        .withColumns(place_cols | house_cols)
        .drop("other_place")
    )


def _with_matches(df: DataFrame, index: StreetIndex, match_filter: Column) -> DataFrame:
    """Left join each row to the best matches for its address that satisfy ``match_filter``."""
    parsed = materialize(with_packed_parts(df, index.suffixes))
    addresses = materialize(distinct_addresses(parsed).drop(PACKED_ADDRESS))
    hot_keys = HotKeys.from_counts(
        addresses.withColumn(PACKED_ADDRESS, pack_parts()), [PACKED_ADDRESS]
    )
    # Salt before ranking so the ranking and the join share one shuffle of the candidates.
    best = keep_best_matches(
        _repartition_by_address(find_candidates(addresses, index), hot_keys),
        hot_keys.salted_keys,
    )
    matches = (
        best.where(match_filter).drop("is_first").withColumnsRenamed(_DETAIL_ALIASES)
    )
    joined = hot_keys.spread(parsed).join(
        matches.hint("merge"), hot_keys.salted_keys, "left"
    )
    return joined.drop(*hot_keys.salted_keys)


def _detail_column(name: str) -> Column:
    return col(_DETAIL_ALIASES[name])


def geocode(
    df: DataFrame,
    index: StreetIndex,
    *,
    min_score: float = 0.0,
    keep_unmatched: bool = True,
    details: bool = False,
) -> DataFrame:
    """Geocode the ``address`` column, returning one row per input row and best match, including ties.

    The output has all input columns, followed by the eleven match columns, ``error`` and
    ``match_status``. Rows with no match of at least ``min_score`` are kept with null match
    columns and the reason as their status, unless ``keep_unmatched`` is false. ``error`` exists
    for schema compatibility with external geocoder results and is always null, since no input
    string can make a join fail. ``details`` adds the match's ``segment_id`` and ``n_ties``.
    """
    extra_cols = DETAIL_COLUMNS if details else ()
    validate_input(df, *extra_cols)
    validate_min_score(min_score)
    result_cols = {name: col(name) for name in MATCH_COLUMNS} | {
        n: _detail_column(n) for n in extra_cols
    }
    meets_threshold = col("score") >= min_score
    # Keep one tied match even below the threshold, since the row's status depends on its score.
    matched = _with_matches(df, index, meets_threshold | col("is_first"))
    return (matched if keep_unmatched else matched.where(meets_threshold)).select(
        *own_columns(df),
        *[
            when(meets_threshold, value).alias(name)
            for name, value in result_cols.items()
        ],
        lit(None).cast("string").alias("error"),
        match_status(min_score).alias("match_status"),
    )


def geocode_single(df: DataFrame, index: StreetIndex) -> DataFrame:
    """Geocode the ``address`` column, breaking ties to return exactly one row per input row.

    Adds ``segment_id``, the eleven match columns and ``n_ties``, which is 0 for unmatched rows.
    """
    validate_input(df, *DETAIL_COLUMNS)
    return _with_matches(df, index, col("is_first")).select(
        *own_columns(df),
        _detail_column("segment_id").alias("segment_id"),
        *MATCH_COLUMNS,
        coalesce(_detail_column("n_ties"), lit(0)).alias("n_ties"),
    )
