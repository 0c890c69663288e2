"""Candidate generation for parsed addresses.

Most addresses name a known street and need one shuffle to join to its centroid and sides. Those
without a street join to their zip and city centroids in the same shuffle. Only the rest need a
preliminary street lookup: for single-edit typos, high house numbers or very wide address ranges.

``parsed`` holds distinct addresses with their parts. It is read more than once, so callers should
materialize it. Its other columns, such as the address string, are passed through.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from curbline.geocoder.index import StreetIndex
from curbline.geocoder.parse import ADDRESS_PARTS, house_number, house_side
from curbline.geocoder.sides import (
    ENDPOINT_COLUMNS,
    address_block_key,
    block_type,
    explode_blocks,
    interpolate,
    number_bounds,
    city_block_key,
)
from curbline.geocoder.street_names import (
    STREET_KEYS,
    match_streets,
    build_input_street_lookup,
)
from curbline.operators.intervals import (
    CELL_COLUMNS,
    cell_index,
    explode_interval_cells,
    interval_join,
)
from curbline.operators.lookup import Lookup
from curbline.operators.skew import SALT_COLUMN, HotKeys, estimate_counts
from curbline.workspace import materialize

_LOCATION_COLUMNS = ("street", "zip", "city", "state", "fips_county")
# Key columns of the lookup table. Zip and city centroids populate only the first.
_JOIN_KEY_COLUMNS = ("block", "street", "side", *CELL_COLUMNS)
# 64 consecutive cells share a join key, so most streets have a single key.
_SHARED_CELL_BITS = 6


def _carried(parsed: DataFrame) -> list[str]:
    return [name for name in parsed.columns if name not in ADDRESS_PARTS]


def _interpolate_point(number: Column) -> list[Column]:
    return [interpolate(axis, number).alias(axis) for axis in ("lat", "lon")]


def match_range(parsed: DataFrame, sides: DataFrame) -> DataFrame:
    """Join each address to the sides with the same block and street whose range contains its number.

    The address parts are replaced by the side's columns and the interpolated ``lat`` and ``lon``.
    """
    passthrough_cols = _carried(parsed)
    addresses = parsed.select(
        *passthrough_cols,
        "number",
        "street",
        address_block_key().alias("block"),
        house_side().alias("side"),
    )
    keys = [*STREET_KEYS, "side"]
    matched = interval_join(
        addresses, explode_blocks(sides), keys, house_number(), number_bounds()
    )
    return matched.select(
        *passthrough_cols, *sides.columns, *_interpolate_point(house_number())
    )


def find_unmatched_in_zip(parsed: DataFrame, sides: DataFrame) -> DataFrame:
    """Return the addresses that have no zip or no range match within it, materialized."""
    keys = ["street", "zip", "side"]
    addresses = parsed.withColumn("side", house_side()).select(
        "address", "number", *keys
    )
    matched = interval_join(addresses, sides, keys, house_number(), number_bounds())
    return materialize(parsed.join(matched, "address", "left_anti"))


def _cell_bucket(cell: Column) -> Column:
    """Return a cell's join key bucket within its street. A missing house number maps to bucket 0."""
    return coalesce(shiftright(cell, _SHARED_CELL_BITS), lit(0)).cast("long")


def _join_streets(
    addresses: DataFrame, input_streets: Lookup, streets: Lookup
) -> DataFrame:
    """Return one row per address and candidate street, with ``top_level`` (null without a street).

    Addresses that go through the street lookup also get each street's centroid as ``centre``.
    """
    with_block = addresses.withColumn("block", address_block_key())
    has_street = isnotnull("street") & isnotnull("block")
    has_high_number = has_street & (
        _cell_bucket(cell_index(house_number(), lit(0))) > 0
    )
    unknown_or_wide = input_streets.where(
        has_street & (~col("is_known") | (col("top_level") > 0))
    )
    unresolved, resolved = unknown_or_wide.divide(
        with_block.where(~has_high_number), STREET_KEYS
    )
    to_look_up = unresolved.union(with_block.where(has_high_number))
    looked_up = streets.joined_to(
        to_look_up, STREET_KEYS, "left", key_counts=input_streets.table
    )
    direct = resolved.withColumn("top_level", when(has_street, 0))
    return looked_up.unionByName(direct, allowMissingColumns=True)


def _build_probes(address_streets: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Build probe rows per street and interval level, or per zip and city if there is no street."""
    street_block = array("block")
    area_blocks = array("zip", city_block_key())
    blocks = when(isnotnull("top_level"), street_block).otherwise(area_blocks)
    return (
        address_streets.withColumn("in_block", explode(blocks))
        .dropna(subset="in_block")
        .withColumn("at_level", explode_outer(sequence(lit(0), "top_level")))
        .select(
            *passthrough_cols,
            struct(*ADDRESS_PARTS).alias("written"),
            "centre",
            "in_block",
            "at_level",
        )
        .withColumn("spot", _join_key(*_probe_key_columns()))
    )


def _join_key(
    block: Column, street: Column, _side: Column, level: Column, cell: Column
) -> Column:
    """Return a hashed join key shared by both sides of a street within a cell bucket.

    These rows are nearly identical, so co-locating them greatly improves shuffle compression.
    """
    return xxhash64(block, street, level, _cell_bucket(cell))


def _probe_key_columns() -> list[Column]:
    """Return the probe-side values to match against the lookup table's ``_JOIN_KEY_COLUMNS``."""
    number = house_number("written.number")
    level = col("at_level")
    street = when(level.isNotNull(), coalesce("centre.street", "written.street"))
    side = when(level.isNotNull(), house_side("written.number"))
    return [col("in_block"), street, side, level, cell_index(number, level)]


def _join_probes(
    probes: DataFrame,
    table: DataFrame,
    condition: Column,
    hot_keys: HotKeys,
    join_hint: str = "merge",
) -> DataFrame:
    """Left join probes already salted by ``hot_keys`` to ``table`` on ``spot`` and ``condition``.

    The probe key is recomputed rather than stored, since hashes don't compress in a shuffle.
    Consecutive joins share one shuffle. ``join_hint`` is needed as size estimates ignore fan-out.
    """
    probe_key = xxhash64(_join_key(*_probe_key_columns()), *hot_keys.salted_keys[1:])
    salted = (
        hot_keys.repeat(table)
        .withColumn("spot", xxhash64(*hot_keys.salted_keys))
        .drop(SALT_COLUMN)
    )
    # Nest the condition in coalesce so Spark doesn't extract its equalities as extra join keys.
    join_condition = (probe_key == col("spot")) & coalesce(condition, lit(False))
    return probes.join(salted.hint(join_hint), join_condition, "left").drop("spot")


def _with_street_centroids(
    probes: DataFrame, input_streets: Lookup, hot_keys: HotKeys
) -> DataFrame:
    """Add the input street's centroid as ``own_centre`` to probes in that street's first bucket."""
    first_bucket_key = _join_key(col("block"), col("street"), lit(None), lit(0), lit(0))
    known_streets = input_streets.table.where("is_known").select(
        "block", "centre", first_bucket_key
    )
    centroids = known_streets.toDF("own_block", "own_centre", "spot")
    same_block = col("own_block") == col("in_block")
    same_street = col("own_centre.street") == col("written.street")
    join_hint = "broadcast" if input_streets.is_small else "merge"
    return _join_probes(
        probes, centroids, same_block & same_street, hot_keys, join_hint
    )


def _build_lookup_table(index: StreetIndex, streets: Lookup) -> DataFrame:
    """Build the table that probes join to: street sides by cell, plus zip and city centroids.

    A centroid is represented as a zero-length side with no street or house numbers.
    """
    block_sides = explode_blocks(index.sides).withColumn("neighbour", col("street"))
    sides = explode_interval_cells(
        streets.prefilter(block_sides, ["neighbour", "block"]), *number_bounds()
    )
    endpoints = [col(name.partition("_")[0]).alias(name) for name in ENDPOINT_COLUMNS]
    centroids = index.areas.select("block", *_LOCATION_COLUMNS, *endpoints)
    locations = sides.unionByName(centroids, allowMissingColumns=True)
    return locations.withColumn("spot", _join_key(*map(col, _JOIN_KEY_COLUMNS)))


def _to_candidates(joined: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Convert joined probes to candidates, falling back to the street centroid if no side matched."""
    is_side = isnotnull("segment_id")
    is_matched = isnotnull("block")
    location = struct(
        *_LOCATION_COLUMNS, *_interpolate_point(house_number("written.number"))
    )
    precision = (
        when(is_side, "range").when(is_matched, block_type()).otherwise("street")
    )
    return joined.where(is_matched | (col("at_level") == 0)).select(
        *passthrough_cols,
        "written",
        "segment_id",
        inline(array(coalesce(when(is_matched, location), "centre", "own_centre"))),
        *[
            when(is_side, col(f"written.{part}")).alias(part)
            for part in ("prenum", "number")
        ],
        precision.alias("precision"),
    )


def find_candidates(parsed: DataFrame, index: StreetIndex) -> DataFrame:
    """Return all candidates for each address, possibly at several ``precision`` levels.

    The columns describe the candidate, except ``written``, which holds the parsed input parts.
    """
    passthrough_cols = _carried(parsed)
    index = index.near(parsed)
    centroid = struct(*_LOCATION_COLUMNS, "lat", "lon").alias("centre")
    known_streets = index.streets.select(*STREET_KEYS, centroid, "top_level")
    input_streets = build_input_street_lookup(parsed, known_streets)
    streets = Lookup.of(match_streets(input_streets, known_streets))

    def make_probes(addresses: DataFrame, street_lookup: Lookup) -> DataFrame:
        return _build_probes(
            _join_streets(addresses, input_streets, street_lookup), passthrough_cols
        )

    def make_sample_probes(sample: DataFrame) -> DataFrame:
        sample_keys = sample.select("street", address_block_key().alias("block"))
        return make_probes(sample, streets.thinned_for(sample_keys, STREET_KEYS))

    hot_keys = HotKeys.from_counts(
        estimate_counts(parsed, ["spot"], make_sample_probes), ["spot"]
    )
    probes = hot_keys.spread(make_probes(parsed, streets)).drop("spot")
    # Cast the house number once per probe instead of once per side it is compared with.
    number = house_number("written.number")
    with_centroids = _with_street_centroids(probes, input_streets, hot_keys).withColumn(
        "sought_house", number
    )
    keys_match = reduce(and_, map(equal_null, _probe_key_columns(), _JOIN_KEY_COLUMNS))
    in_range = isnull("segment_id") | col("sought_house").between(*number_bounds())
    joined = _join_probes(
        with_centroids,
        _build_lookup_table(index, streets),
        in_range & keys_match,
        hot_keys,
    )
    return _to_candidates(joined, passthrough_cols)
