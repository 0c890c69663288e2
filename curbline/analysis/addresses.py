"""Profile address records before geocoding: spellings, duplicates, data quality and volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from curbline.functions.text import clean_text, is_blank, matches
from curbline.geocoder.parse import ADDRESS_PARTS, count_by_address, parse_addresses
from curbline.geocoder.suffixes import SuffixLookup
from curbline.operators.frequent import frequent_values
from curbline.operators.lookup import Lookup

# 2^14 registers per sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def count_address_spellings(records: DataFrame) -> DataFrame:
    """Return each distinct address string with its normalized form (``clean``) and record count."""
    address_counts = count_by_address(records.dropna(subset="address"))
    return address_counts.select(
        "address", clean_text("address").alias("clean"), "n_rows"
    )


def distinct_addresses(records: DataFrame, suffixes: SuffixLookup) -> DataFrame:
    """Count records, distinct ids and distinct spellings for each parsed address."""
    is_id = col("kind") == 0
    return (
        parse_addresses(records.where(~is_blank("address")), suffixes)
        .select(
            *ADDRESS_PARTS, posexplode(array("id", "address")).alias("kind", "value")
        )
        .groupBy(*ADDRESS_PARTS, "kind", "value")
        .count()
        .groupBy(*ADDRESS_PARTS)
        .agg(
            F.sum(when(is_id, col("count"))).alias("n_rows"),
            count_if(is_id).alias("n_ids"),
            count_if(~is_id).alias("n_spellings"),
        )
    )


def flag_known(
    df: DataFrame, sides: DataFrame, join_keys: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the row matches a street side on ``join_keys``."""
    known_keys = Lookup.of(
        sides.select(join_keys).distinct().withColumn(flag_col, lit(True))
    )
    return known_keys.joined_to(df, join_keys, "left").fillna({flag_col: False})


def flag_quality_issues(parsed: DataFrame, sides: DataFrame) -> DataFrame:
    """Flag each parsed address with the independent quality issues that may affect matching."""
    place_keys = ["zip", "state", "city"]
    flagged = flag_known(parsed.dropna(subset="address"), sides, ["zip"], "zip_known")
    has_city_state = isnotnull("city") & isnotnull("state")
    return flag_known(flagged, sides, place_keys, "place_known").select(
        "address",
        "n_rows",
        is_blank("address").alias("blank"),
        matches(clean_text("address"), "(?<![^ ])P ?O BOX(?![^ ])").alias("po_box"),
        *[isnull(part).alias(f"no_{part}") for part in ("number", "street", "zip")],
        (isnotnull("zip") & ~col("zip_known")).alias("unknown_zip"),
        (col("zip_known") & has_city_state & ~col("place_known")).alias(
            "town_conflict"
        ),
    )


def estimate_volume(records: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct address and id counts, by site and total."""

    def hll_sketch(text: Column) -> Column:
        # HLL sketches ignore empty strings, so prefix every value with a character.
        return hll_sketch_agg(concat(lit("="), text), _HLL_LG_CONFIG_K)

    per_site = records.groupBy("site").agg(
        count("*").alias("n_rows"),
        hll_sketch(clean_text("address")).alias("addresses"),
        hll_sketch(col("id")).alias("ids"),
    )
    total = per_site.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in ("addresses", "ids")],
    )
    combined = per_site.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    estimates = [
        hll_sketch_estimate(c).alias(f"approx_{c}") for c in ("addresses", "ids")
    ]
    return combined.select("is_total", "site", "n_rows", *estimates)


def frequent_addresses(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return normalized addresses that account for at least ``min_share`` of non-blank records."""
    cleaned = records.select(clean_text("address").alias("clean"))
    return frequent_values(cleaned, "clean", min_share, error=min_share / 4)
