"""Transform raw street segments into the street sides used for address matching.

Matching is restricted to a *block*: the sides in one zip or, for an address without a zip, in
one city. Each side therefore has up to two blocking keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from curbline.functions.geo import is_valid_coordinate
from curbline.functions.text import clean_text, is_blank, is_five_digits, matches
from curbline.geocoder.suffixes import SuffixLookup

ENDPOINT_COLUMNS = ("lat_from", "lon_from", "lat_to", "lon_to")
PLACE_COLUMNS = ("street", "city", "state", "zip")
SIDE_COLUMNS = (
    "segment_id",
    "side",
    *PLACE_COLUMNS,
    "from_num",
    "to_num",
    *ENDPOINT_COLUMNS,
    "fips_county",
)
# Source columns holding the first and last house number of side 0 and side 1.
SIDE_RANGE_COLUMNS = (("even_from", "even_to"), ("odd_from", "odd_to"))
# Partition column for stored street data.
STATE_KEY = "state_key"

# This character never appears in a zip or in cleaned text.
_CITY_BLOCK_SEPARATOR = ","
# Long streets are split across tasks in buckets of 16,384 house numbers.
_RUN_BITS = 14


def rejection_conditions() -> dict[str, Column]:
    """Return the conditions that exclude a raw segment from the street table, keyed by reason."""
    no_even_range, no_odd_range = (
        isnull(from_col) | isnull(to_col) for from_col, to_col in SIDE_RANGE_COLUMNS
    )
    return {
        "no_street": is_blank("street"),
        "bad_coordinates": ~(
            is_valid_coordinate("lat_from", "lon_from")
            & is_valid_coordinate("lat_to", "lon_to")
        ),
        "no_range": no_even_range & no_odd_range,
    }


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Drop duplicate segments, co-locating nearby segments of a street in the same partition."""
    number_bucket = shiftright(
        coalesce(*[from_col for from_col, _ in SIDE_RANGE_COLUMNS]), _RUN_BITS
    )
    return (
        segments.withColumn("_run", number_bucket)
        .repartition(*PLACE_COLUMNS, "_run")
        .distinct()
        .drop("_run")
    )


def clean_segments(segments: DataFrame, suffixes: SuffixLookup) -> DataFrame:
    """Drop invalid and duplicate segments, normalize names and set invalid zips to null."""
    for is_rejected in rejection_conditions().values():
        segments = segments.where(~is_rejected)
    cleaned_cols = {name: clean_text(name) for name in ("street", "city", "state")}
    cleaned_cols["zip"] = when(is_five_digits("zip"), col("zip"))
    return suffixes.standardize(
        _deduplicate_segments(segments).withColumns(cleaned_cols)
    )


def street_sides(segments: DataFrame, suffixes: SuffixLookup) -> DataFrame:
    """Return one row per valid segment and side (0 even, 1 odd) with a complete house number range."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(from_col).alias("from_num"),
            col(to_col).alias("to_num"),
        )
        for side, (from_col, to_col) in enumerate(SIDE_RANGE_COLUMNS)
    ]
    return (
        clean_segments(segments, suffixes)
        .select("*", inline(array(side_structs)))
        .dropna(subset=["from_num", "to_num"])
        .select(*SIDE_COLUMNS)
    )


def state_key(state: Column) -> Column:
    """Return a path-safe partition key: the two-letter state or ``other`` (at most 677 values)."""
    return (
        when(matches(state, r"\A[A-Z]{2}\z"), state).otherwise("other").alias(STATE_KEY)
    )


def partition_by_state(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add ``STATE_KEY``, rebalance on it and sort so each state's files are ordered by ``sort_cols``."""
    # Unlike repartitioning by state, rebalancing splits a large state across several tasks.
    rebalanced = df.select("*", state_key(col("state"))).hint("rebalance", STATE_KEY)
    return rebalanced.sortWithinPartitions(STATE_KEY, *sort_cols)


def city_block_key(state_col: str = "state", city_col: str = "city") -> Column:
    """Return the blocking key for a state and city, or null if either is null."""
    return concat(state_col, lit(_CITY_BLOCK_SEPARATOR), city_col)


def address_block_key() -> Column:
    """Return the blocking key of a parsed address: its zip, falling back to state and city."""
    return coalesce("zip", city_block_key())


def block_type() -> Column:
    """Classify a row's ``block`` as ``zip`` or ``city``."""
    return when(col("block").contains(_CITY_BLOCK_SEPARATOR), "city").otherwise("zip")


def explode_blocks(df: DataFrame) -> DataFrame:
    """Explode into one row per non-null blocking key (zip and city), stored in ``block``."""
    return df.withColumn("block", explode(array("zip", city_block_key()))).dropna(
        subset="block"
    )


def number_bounds() -> tuple[Column, Column]:
    """Return a side's minimum and maximum house number; ranges may be ascending or descending."""
    return least("from_num", "to_num"), greatest("from_num", "to_num")


def midpoint(axis: str) -> Column:
    """Return the midpoint of a side on the ``lat`` or ``lon`` axis."""
    return (col(f"{axis}_from") + col(f"{axis}_to")) / 2


def interpolate(axis: str, house_number: Column) -> Column:
    """Interpolate a house number's coordinate along a side; single-number sides use the midpoint."""
    from_num = col("from_num").cast("double")
    to_num = col("to_num").cast("double")
    fraction = coalesce(
        try_divide(house_number - from_num, to_num - from_num), lit(0.5)
    )
    start = col(f"{axis}_from")
    end = col(f"{axis}_to")
    return start + fraction * (end - start)
