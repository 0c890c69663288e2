"""Repair and retry addresses that the rule-based parser gets wrong.

Unit numbers get parsed as part of the city, care-of lines hide the house number, and trailing notes
hide the zip. The tagger identifies these words so that the address can be rebuilt without them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    instr,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from curbline.functions.text import clean_text
from curbline.geocoder.geocode import geocode_single
from curbline.geocoder.index import StreetIndex
from curbline.learning.tagger import TAGS, AddressTagger, tokenize_address
from curbline.schemas import LOCATION_COLUMNS
from curbline.workspace import materialize

# Each tag is encoded as one letter. Unit and other words are dropped and encoded as a dash.
_TAG_CODES = {"number": "N", "street": "S", "city": "C", "state": "T", "zip": "Z"}
# A valid tag sequence has at most one short contiguous span per component, in this order.
_VALID_TAG_PATTERN = r"\A-*+N{0,2}+-*+S{0,6}+-*+C{0,4}+-*+T?+-*+Z{0,2}+-*+\z"


def _encode_tags() -> Column:
    encoded = array_join("predicted_tags", "", "-")
    for tag in TAGS:
        encoded = replace(encoded, lit(tag), lit(_TAG_CODES.get(tag, "-")))
    return encoded


def _part(tag: str) -> Column:
    """Extract the words with ``tag``, assumed contiguous. Unlike filter, slice supports codegen."""
    tag_code = _TAG_CODES[tag]
    n_words = length("letters") - length(replace("letters", lit(tag_code)))
    start = greatest(instr("letters", tag_code), lit(1))
    return array_join(F.slice("words", start, n_words), " ")


def _normalize_zip(digits: Column) -> Column:
    """Restore a missing leading zero (4 or 8 digits) and strip the ZIP+4 extension (8 or 9 digits)."""
    padded = when(length(digits).isin(4, 8), concat(lit("0"), digits)).otherwise(digits)
    return when(length(padded).isin(5, 9), left(padded, lit(5)))


def rewrite_addresses(tagged: DataFrame) -> DataFrame:
    """Rebuild each tagged ``address`` as cleaned ``repaired`` text: number, street, city, state, zip.

    The result is null unless each component is one short contiguous span, in that order. This avoids
    mixing two addresses from one field or including a note mistagged as a component.

    A letter suffix on the house number is dropped. For zips, a leading zero lost in a spreadsheet
    is restored, and a ZIP+4 extension with no separator is stripped.
    """
    number = regexp_replace(_part("number"), r"(?<=[0-9])[A-Za-z]\b", "")
    components = [
        number,
        *map(_part, ("street", "city", "state")),
        _normalize_zip(col("digits")),
    ]
    repaired = when(col("letters").rlike(_VALID_TAG_PATTERN), clean_text("joined"))
    return (
        tagged.select(
            "address",
            tokenize_address().alias("words"),
            _encode_tags().alias("letters"),
        )
        .withColumn("digits", regexp_extract(_part("zip"), "[0-9]+", 0))
        .withColumn("joined", concat_ws(" ", *components))
        .select("address", repaired.alias("repaired"))
    )


def repair_addresses(
    df: DataFrame, tagger: AddressTagger, index: StreetIndex
) -> DataFrame:
    """Return the distinct addresses that score higher after rewriting, with their new location."""
    rewritten = rewrite_addresses(tagger.tag(df)).withColumnRenamed(
        "address", "original"
    )
    changed = materialize(rewritten).where(col("repaired") != clean_text("original"))
    variants = changed.withColumn("address", explode(array("original", "repaired")))

    def get_location(address_col: str) -> Column:
        return F.max(
            when(col("address") == col(address_col), struct(*LOCATION_COLUMNS))
        )

    return (
        geocode_single(variants, index)
        .groupBy("original", "repaired")
        .agg(
            get_location("original").alias("old"), get_location("repaired").alias("new")
        )
        .where(col("new.score") > coalesce("old.score", lit(0.0)))
        .select(
            col("original").alias("address"),
            "repaired",
            *[
                col(f"old.{name}").alias(f"old_{name}")
                for name in ("precision", "score")
            ],
            "new.*",
        )
    )
