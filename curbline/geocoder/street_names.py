"""Match street names in input addresses to known streets.

Matching runs on distinct (street, block) pairs, which are far fewer than the addresses.
``known_streets`` has one row per such pair in the street data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from curbline.geocoder.sides import address_block_key
from curbline.operators.lookup import Lookup
from curbline.operators.one_edit import one_edit_pairs

STREET_KEYS = ["street", "block"]


def build_input_street_lookup(
    parsed_addresses: DataFrame, known_streets: DataFrame
) -> Lookup:
    """Build a lookup of distinct input ``street`` and ``block`` pairs, with counts in ``n_rows``.

    ``is_known`` flags pairs found in ``known_streets``; those also get that table's other columns.
    """
    grouped = parsed_addresses.groupBy("street", address_block_key().alias("block"))
    street_counts = grouped.agg(count("*").alias("n_rows"))
    joined = street_counts.join(
        known_streets.withColumn("is_known", lit(True)), STREET_KEYS, "left"
    )
    return Lookup.of(joined.fillna({"is_known": False}))


def match_fuzzy(written: Lookup, known_streets: DataFrame) -> DataFrame:
    """Pair each input street not found in its block with every known ``neighbour`` one edit away.

    A known street is never corrected, even if it lacks the house number: the number could
    otherwise match a nearby street with a similar name. Only blocks with an unknown input
    street are searched.
    """
    unknown = written.where(~col("is_known") & isnotnull("street"))
    return one_edit_pairs(
        unknown.table, unknown.prefilter(known_streets, ["block"]), "block", "street"
    )


def match_streets(written: Lookup, known_streets: DataFrame) -> DataFrame:
    """Union the ``match_fuzzy`` results with exact matches, whose ``neighbour`` is the street itself."""
    fuzzy_matches = match_fuzzy(written, known_streets)
    exact_matches = written.table.where("is_known").withColumn(
        "neighbour", col("street")
    )
    return fuzzy_matches.union(exact_matches.select(fuzzy_matches.columns))
