"""Data quality checks on the street database, and analysis of input streets missing from it."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    try_add,
    try_subtract,
    when,
)

from curbline.functions.text import is_blank, is_five_digits
from curbline.geocoder.parse import house_number, house_side
from curbline.geocoder.sides import (
    SIDE_RANGE_COLUMNS,
    rejection_conditions,
    midpoint,
    number_bounds,
    clean_segments,
)
from curbline.geocoder.suffixes import SuffixLookup
from curbline.operators.components import connected_components
from curbline.operators.intervals import interval_join
from curbline.operators.lookup import Lookup
from curbline.operators.median import geometric_medians
from curbline.operators.one_edit import one_edit_pairs
from curbline.operators.ordered import OrderedGroups
from curbline.operators.similar import find_similar_names
from curbline.operators.skew import salted_join
from curbline.workspace import materialize

_STREET_SIDE_KEYS = ["street", "zip", "side"]


def find_segment_problems(segments: DataFrame) -> DataFrame:
    """Return one row per raw segment and ``problem``.

    A ``fatal`` problem excludes the segment from the street table.
    """
    wrong_parity = [
        pmod(name, lit(2)) != side
        for side, names in enumerate(SIDE_RANGE_COLUMNS)
        for name in names
    ]
    fatal_checks = rejection_conditions()
    checks = fatal_checks | {
        "bad_zip": ~is_five_digits("zip"),
        "bad_county": ~is_five_digits("fips_county"),
        "no_town": is_blank("city") | is_blank("state"),
        "wrong_parity": reduce(or_, wrong_parity),
    }
    violations = explode(
        array([when(condition, name) for name, condition in checks.items()])
    )
    problems = (
        segments.select("segment_id", violations.alias("problem")).dropna().distinct()
    )
    return problems.withColumn("fatal", col("problem").isin(*fatal_checks))


def _get_number_ranges(sides: DataFrame) -> DataFrame:
    low, high = number_bounds()
    with_zip = sides.dropna(subset="zip")
    return with_zip.select(
        *_STREET_SIDE_KEYS, "segment_id", low.alias("low"), high.alias("high")
    )


def find_range_overlaps(sides: DataFrame) -> DataFrame:
    """Return segment pairs with overlapping house number ranges on the same street, zip and side.

    Two ranges overlap if the later one starts inside the earlier one, so only nearby ranges
    are compared.
    """
    earlier = _get_number_ranges(sides)
    later = earlier.toDF(*_STREET_SIDE_KEYS, "later_id", "start", "end")
    pairs = interval_join(
        later, earlier, _STREET_SIDE_KEYS, col("start"), (col("low"), col("high"))
    )
    return pairs.where(
        struct("low", "segment_id") < struct("start", "later_id")
    ).select(
        least("segment_id", "later_id").alias("segment_a"),
        greatest("segment_id", "later_id").alias("segment_b"),
        "side",
        "zip",
        "street",
        col("start").alias("overlap_from"),
        least("high", "end").alias("overlap_to"),
    )


def find_range_gaps(sides: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the gaps between each street side's house number ranges, with their record counts."""
    ranges = (
        _get_number_ranges(sides)
        .groupBy(*_STREET_SIDE_KEYS, "low")
        .agg(F.max("high").alias("high"))
    )
    ordered = OrderedGroups.of(ranges, _STREET_SIDE_KEYS, "low").max_before(
        "covered", col("high")
    )
    start, end = col("gap_from"), col("gap_to")
    has_house_number = (start < end) | (
        (start == end) & (pmod(start, lit(2)) == col("side"))
    )
    gaps = materialize(
        ordered.rows.select(
            *_STREET_SIDE_KEYS,
            try_add("covered", lit(1)).alias("gap_from"),
            try_subtract("low", lit(1)).alias("gap_to"),
        ).where(has_house_number)
    )
    address_counts = parsed.groupBy("zip", "street", "number").agg(
        F.sum("n_rows").alias("n_rows")
    )
    addresses = materialize(address_counts.dropna()).withColumn("side", house_side())
    gap_addresses = interval_join(
        addresses, gaps, _STREET_SIDE_KEYS, house_number(), (start, end)
    )
    return (
        gaps.withColumn("n_rows", lit(0))
        .unionByName(gap_addresses.drop("number"))
        .groupBy("zip", "street", "side", "gap_from", "gap_to")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def find_street_components(segments: DataFrame, suffixes: SuffixLookup) -> DataFrame:
    """Label each valid segment with its connected component among segments of the same name.

    Each street name has its own graph, with junctions as nodes and segments as edges.
    """
    endpoints = {
        "a": least("from_node", "to_node"),
        "b": greatest("from_node", "to_node"),
    }
    edges = materialize(
        clean_segments(segments, suffixes)
        .withColumns(endpoints)
        .select("segment_id", "zip", col("street").alias("scope"), "a", "b")
    )
    valid_edges = edges.dropna(subset="a")
    labels = connected_components(valid_edges).withColumnRenamed("node", "a")
    labelled = materialize(salted_join(valid_edges, labels, ["scope", "a"]))
    component_keys = ["scope", "component"]
    component_stats = labelled.groupBy(component_keys).agg(
        F.min("segment_id").alias("piece_id"),
        count("*").alias("n_segments"),
        count_distinct("zip").alias("n_zips"),
    )
    singletons = edges.where(isnull("a")).withColumns(
        {
            "piece_id": col("segment_id"),
            "n_segments": lit(1),
            "n_zips": isnotnull("zip").cast("long"),
        }
    )
    return (
        salted_join(labelled, component_stats, component_keys)
        .drop("component")
        .unionByName(singletons)
        .select(
            "segment_id",
            col("scope").alias("street"),
            "piece_id",
            "n_segments",
            "n_zips",
        )
    )


def compute_geometric_medians(sides: DataFrame) -> DataFrame:
    """Return each zip's geometric median of street side midpoints, which is robust to outliers."""
    points = sides.select(
        "zip", midpoint("lat").alias("lat"), midpoint("lon").alias("lon")
    )
    return geometric_medians(points, "zip").withColumnRenamed("n_rows", "n_sides")


def _find_unknown_spellings(
    parsed: DataFrame, sides: DataFrame, area_col: str
) -> DataFrame:
    """Return input streets that match no street side in the same area, with record counts."""
    keys = [area_col, "street"]
    street_counts = (
        parsed.dropna(subset=keys).groupBy(keys).agg(F.sum("n_rows").alias("n_rows"))
    )
    return materialize(
        street_counts.join(sides.select(keys).distinct(), keys, "left_anti")
    )


def top_unknown_streets(
    records: DataFrame, parsed: DataFrame, sides: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most frequent input streets with no exact or fuzzy match, per known zip."""
    join_keys = ["zip", "street"]
    known = sides.select(join_keys).dropna().distinct()
    unknown = _find_unknown_spellings(parsed, sides, "zip")
    rank_window = Window.partitionBy("zip").orderBy(desc("n_rows"), "street")
    known_zips = Lookup.of(sides.select("zip").distinct())
    top_streets = Lookup.of(
        known_zips.joined_to(unknown, ["zip"], "left_semi")
        .join(one_edit_pairs(unknown, known, "zip", "street"), join_keys, "left_anti")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    addresses = Lookup.of(
        top_streets.joined_to(parsed.select("address", *join_keys), join_keys)
    )
    return (
        addresses.joined_to(
            records.select("id", "address"), ["address"], key_counts=parsed
        )
        .groupBy("zip", "place", "street", "n_rows")
        .agg(count_distinct("id").alias("n_ids"))
    )


def cluster_spellings(parsed: DataFrame, sides: DataFrame) -> DataFrame:
    """Cluster each zip's unknown spellings into connected components linked at edit distance 1."""
    spellings = _find_unknown_spellings(parsed, sides, "zip")
    names = spellings.select("zip", "street")
    edges = one_edit_pairs(names, names, "zip", "street").toDF("scope", "a", "b")
    labels = connected_components(edges.where(col("a") < col("b")))
    labelled = materialize(
        spellings.join(
            labels.toDF("zip", "street", "group"), ["zip", "street"], "left"
        ).withColumn("group", coalesce("group", "street"))
    )
    cluster_stats = labelled.groupBy("zip", "group").agg(
        F.min(struct(-col("n_rows"), "street"))["street"].alias("lead_street"),
        count("*").alias("n_spellings"),
        F.sum("n_rows").alias("group_rows"),
    )
    return salted_join(labelled, cluster_stats, ["zip", "group"]).drop("group")


def find_similar_streets(
    parsed: DataFrame, sides: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Match streets not found in their state to that state's streets by trigram similarity."""
    known = sides.select("state", "street").dropna().distinct()
    unknown = _find_unknown_spellings(parsed, sides, "state")
    pairs = find_similar_names(unknown, known, "state", "street", min_similarity)
    return pairs.toDF("state", "parsed_street", "street", "similarity")
