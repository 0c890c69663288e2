"""Change feed analysis: address history per id and the impact of street data updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, equal_null, lit, struct, when

from curbline.functions.geo import distance_m, zero_below_tolerance
from curbline.functions.text import clean_text
from curbline.geocoder.candidates import find_candidates
from curbline.geocoder.geocode import geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.ranking import keep_single_match
from curbline.geocoder.sides import (
    address_block_key,
    explode_blocks,
    street_sides,
    city_block_key,
)
from curbline.geocoder.street_names import STREET_KEYS
from curbline.jobs.changes import deciding_changes, is_upsert, is_valid_change
from curbline.operators.lookup import Lookup
from curbline.operators.ordered import OrderedGroups
from curbline.operators.skew import latest_per_key
from curbline.schemas import LOCATION_COLUMNS
from curbline.workspace import materialize


def address_periods(feed: DataFrame) -> DataFrame:
    """Build each id's SCD Type 2 address history, with ``[valid_from, valid_to)`` periods.

    An upsert with the same normalized address extends a period; a delete or new address ends it.
    """
    changes = latest_per_key(
        feed.where(is_valid_change()), ["id", "changed_at"], ["change_id"]
    )
    normalized = when(is_upsert(), coalesce(clean_text("address"), lit("")))
    timeline = OrderedGroups.of(
        changes.withColumn("standing", normalized), ["id"], "changed_at"
    )
    transitions = timeline.max_before(
        "previous", struct("changed_at", "standing")
    ).where(~equal_null("standing", "previous.standing"))
    periods = transitions.min_after("valid_to", col("changed_at")).rows.where(
        is_upsert()
    )
    return periods.select(
        "id", col("changed_at").alias("valid_from"), "valid_to", "address"
    )


def geocode_address_history(feed: DataFrame, index: StreetIndex) -> DataFrame:
    """Return a feed's ``address_periods``, each with the location of its single best match."""
    periods = materialize(address_periods(feed))
    return geocode_single(periods, index).select(*periods.columns, *LOCATION_COLUMNS)


def _filter_to_changed_areas(
    parsed: DataFrame, index: StreetIndex, changed: DataFrame
) -> DataFrame:
    """Keep addresses with a changed street side in their zip, or city if no side has their zip."""
    known_blocks = index.areas.select("block", lit(False).alias("is_changed"))
    flags_by_block = known_blocks.union(changed.select("block", lit(True))).groupBy(
        "block"
    )
    block_lookup = Lookup.of(
        flags_by_block.agg(bool_or("is_changed").alias("is_changed"))
    )
    flagged = parsed
    for flag_col, block_key in (("in_zip", col("zip")), ("in_town", city_block_key())):
        joined = block_lookup.joined_to(
            flagged.withColumn("block", block_key), ["block"], "left"
        )
        flagged = joined.withColumnRenamed("is_changed", flag_col)
    return flagged.where(coalesce("in_zip", "in_town")).select(parsed.columns)


def _find_affected_addresses(
    parsed: DataFrame, index: StreetIndex, changed_sides: DataFrame
) -> DataFrame:
    """Return addresses in changed areas, excluding those on a known, unchanged street."""
    changed = materialize(explode_blocks(changed_sides).select(STREET_KEYS))
    unchanged = Lookup.of(
        index.streets.select(STREET_KEYS).join(changed, STREET_KEYS, "left_anti")
    )
    nearby = _filter_to_changed_areas(parsed, index, changed).withColumn(
        "block", address_block_key()
    )
    return unchanged.joined_to(nearby, STREET_KEYS, "left_anti").drop("block")


def find_moved_addresses(
    parsed: DataFrame,
    index: StreetIndex,
    segment_feed: DataFrame,
    min_move_m: float = 10.0,
) -> DataFrame:
    """Return addresses whose single best match changes when a feed is applied to the street data.

    Only addresses whose match may depend on a changed street side are geocoded.
    """
    changes = materialize(deciding_changes(segment_feed, "segment_id"))
    added = materialize(street_sides(changes.where(is_upsert()), index.suffixes))
    removed = index.sides.join(changes, "segment_id", "left_semi")
    sides = materialize(
        index.sides.join(changes, "segment_id", "left_anti").unionByName(added)
    )
    updated_index = StreetIndex.from_sides(sides, index.suffixes)
    affected = materialize(
        _find_affected_addresses(parsed, index, added.unionByName(removed))
    )

    match = struct("precision", "lat", "lon", "fips_county")
    before, after = (
        keep_single_match(find_candidates(affected, snapshot)).select(
            "address", match.alias(name)
        )
        for name, snapshot in (("old", index), ("new", updated_index))
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "gained")
        .when(new.isNull(), "lost")
        .when(old["precision"] != new["precision"], "precision")
        .when(~old["fips_county"].eqNullSafe(new["fips_county"]), "county")
        .when(distance_m(old, new) > min_move_m, "moved")
    )
    comparison_columns = [
        col(f"{version}.{field}").alias(f"{version}_{field}")
        for version in ("old", "new")
        for field in ("precision", "lat", "lon")
    ]
    return (
        before.join(after, "address", "full")
        .select(
            "address",
            change_kind.alias("change_kind"),
            *comparison_columns,
            zero_below_tolerance(distance_m(old, new)).alias("distance_m"),
        )
        .dropna(subset="change_kind")
    )
