"""Suggest corrections for parsed addresses: misspelled streets, missing suffixes and wrong zips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    substring_index,
    when,
)

from curbline.analysis.addresses import flag_known
from curbline.functions.text import count_words, first_words
from curbline.geocoder.candidates import find_unmatched_in_zip
from curbline.geocoder.parse import house_number, house_side
from curbline.geocoder.sides import address_block_key, explode_blocks, number_bounds
from curbline.geocoder.street_names import (
    STREET_KEYS,
    match_fuzzy,
    build_input_street_lookup,
)
from curbline.geocoder.suffixes import SuffixLookup
from curbline.operators.intervals import interval_join
from curbline.operators.lookup import Lookup
from curbline.workspace import materialize


def suggest_streets(parsed: DataFrame, sides: DataFrame) -> DataFrame:
    """Suggest known streets at edit distance 1 for addresses whose street is not in their block."""
    known_streets = explode_blocks(sides).select(STREET_KEYS).distinct()
    inputs = build_input_street_lookup(parsed, known_streets)
    n_choices = count("*").over(Window.partitionBy(STREET_KEYS))
    suggestions = Lookup.of(
        match_fuzzy(inputs, known_streets).withColumn("n_choices", n_choices)
    )
    with_block_key = parsed.withColumn("block", address_block_key())
    return (
        suggestions.joined_to(with_block_key, STREET_KEYS, key_counts=inputs.table)
        .select("address", "street", "neighbour", "n_choices")
        .toDF("address", "parsed_street", "street", "n_choices")
    )


def suggest_suffixes(
    parsed: DataFrame, sides: DataFrame, suffixes: SuffixLookup
) -> DataFrame:
    """Suggest streets in the same zip for addresses with a missing street suffix.

    A street without a suffix is parsed as part of the city. The parsed city must exactly match a
    street name with its known suffix removed, optionally followed by that street's city. A value
    that equals a city name in the zip is never treated as a street.
    """
    known_suffixes = Lookup.of(suffixes.table.select("suffix").distinct())
    streets = materialize(
        sides.select("zip", "city", "street").dropna(subset="zip").distinct()
    )
    with_suffix = streets.withColumn("suffix", substring_index("street", " ", -1))
    base_name = first_words("street", count_words("street") - 1)
    variants = explode(array(base_name, concat_ws(" ", base_name, "city")))
    suggestions = (
        known_suffixes.joined_to(
            with_suffix.where(count_words("street") > 1), ["suffix"]
        )
        .select("zip", "street", variants.alias("city"))
        .distinct()
        .join(streets.select("zip", "city").distinct(), ["zip", "city"], "left_anti")
        .withColumn("n_choices", count("*").over(Window.partitionBy("zip", "city")))
    )
    missing_street = parsed.where(isnull("street")).select("address", "zip", "city")
    return (
        Lookup.of(suggestions)
        .joined_to(missing_street, ["zip", "city"])
        .drop("zip", "city")
    )


def suggest_zips(parsed: DataFrame, sides: DataFrame) -> DataFrame:
    """Suggest a zip for addresses unmatched in their own, if exactly one in their city matches."""
    complete = parsed.dropna(subset=["number", "street", "city", "state"])
    unmatched = find_unmatched_in_zip(complete, sides).withColumnRenamed(
        "zip", "given_zip"
    )
    addresses = unmatched.withColumn("side", house_side())
    keys = ["street", "city", "state", "side"]
    unambiguous = materialize(
        interval_join(
            addresses, sides.dropna(subset="zip"), keys, house_number(), number_bounds()
        )
        .groupBy("address", "given_zip")
        .agg(F.min("zip").alias("suggested_zip"), F.max("zip").alias("last_zip"))
        .where(col("suggested_zip") == col("last_zip"))
        .withColumn("zip", col("given_zip"))
    )
    reason = (
        when(isnull("zip"), "missing").when(col("known"), "wrong").otherwise("unknown")
    )
    return flag_known(unambiguous, sides, ["zip"], "known").select(
        "address", "given_zip", "suggested_zip", reason.alias("reason")
    )
