"""Parsing of free-text addresses into their component parts."""

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    left,
    lit,
    ltrim,
    octet_length,
    pmod,
    regexp_extract,
    rtrim,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    unhex,
    when,
)

from curbline.functions.text import clean_text, null_if_empty
from curbline.geocoder.suffixes import SuffixLookup
from curbline.schemas import forbid_columns, own_columns

ADDRESS_PARTS = ("prenum", "number", "street", "city", "state", "zip")
ADDRESS_KEY = "address_key"
PACKED_ADDRESS = "_packed_parts"

# This determines the sort order of the join output. Putting the zip first improves file
# compression; putting the number second lets the sort distinguish most keys by their prefix.
_PACKING_ORDER = ("zip", "number", "prenum", "state", "city", "street")
_ZIP_PATTERN = r"(?<![^ ])[0-9]{5}(?: [0-9]{4})?$"
_HOUSE_NUMBER_PATTERN = r"^[A-Z]*+[0-9]{1,9}(?: [0-9]++/[0-9]++)?(?= |$)"


def _extract_trailing(pattern: str, n_words: int) -> Column:
    return regexp_extract(substring_index("_rest", " ", -n_words), pattern, 0)


def _extract_state() -> Column:
    last_word = substring_index("_rest", " ", -1)
    is_state = (octet_length(last_word) == 2) & (
        ltrim(last_word, lit(ascii_uppercase)) == ""
    )
    return when(is_state, last_word).otherwise("")


# Normalized text is ASCII, so octet_length gives its length without counting characters.
def _strip_leading(prefix_col: str) -> Column:
    return ltrim(substr("_rest", octet_length(prefix_col) + 1))


def _strip_trailing(suffix_col: str) -> Column:
    return rtrim(left("_rest", octet_length("_rest") - octet_length(suffix_col)))


def parse_addresses(
    df: DataFrame, suffixes: SuffixLookup, address_col: str = "address"
) -> DataFrame:
    """Add the six ``ADDRESS_PARTS`` columns for each address. Missing parts are null.

    Parts are extracted from the normalized text in order: the trailing zip (dropping a four-digit
    extension), the leading house number with its letter prefix (dropping a fraction),
    the street up to the first suffix word, and a two-letter state. The remainder is the city.
    """
    forbid_columns(df, *ADDRESS_PARTS)
    with_zip_and_house = (
        df.withColumn("_rest", clean_text(address_col))
        .withColumn("_zip", _extract_trailing(_ZIP_PATTERN, 2))
        .withColumn("_rest", _strip_trailing("_zip"))
        .withColumn("_house", regexp_extract("_rest", _HOUSE_NUMBER_PATTERN, 0))
        .withColumn("_rest", _strip_leading("_house"))
    )
    extracted = suffixes.standardize(
        suffixes.with_street(with_zip_and_house, "_rest")
        .withColumn("_rest", _strip_leading("street"))
        .withColumn("_state", _extract_state())
    ).withColumnRenamed("street", "_street")
    house_token = substring_index("_house", " ", 1)
    parts = {
        "prenum": rtrim(house_token, lit(digits)),
        "number": ltrim(house_token, lit(ascii_uppercase)),
        "street": col("_street"),
        "city": _strip_trailing("_state"),
        "state": col("_state"),
        "zip": substring_index("_zip", " ", 1),
    }
    parts_struct = struct(
        [null_if_empty(part).alias(name) for name, part in parts.items()]
    )
    # The generator blocks predicate pushdown, which would re-evaluate all the steps above.
    parsed = extracted.select("*", inline(array(parts_struct)))
    return parsed.drop("_rest", "_zip", "_house", "_street", "_state")


def count_by_address(df: DataFrame) -> DataFrame:
    """Count the rows per distinct ``address`` string, including null, as ``n_rows``."""
    return df.groupBy("address").agg(count("*").alias("n_rows"))


def parse_distinct(df: DataFrame, suffixes: SuffixLookup) -> DataFrame:
    """Parse each distinct ``address`` string once and return it with ``n_rows`` and its parts."""
    return parse_addresses(count_by_address(df), suffixes)


def pack_parts(prefix: str = "") -> Column:
    """Serialize the parts into a compact key, unique to a parsed address and shared by its spellings."""
    # The street goes last because its suffix is the only value that could contain the delimiter.
    return concat_ws(
        ",", *[coalesce(prefix + part, lit("")) for part in _PACKING_ORDER]
    )


def with_packed_parts(df: DataFrame, suffixes: SuffixLookup) -> DataFrame:
    """Parse each row's ``address`` and add its ``pack_parts`` key as ``PACKED_ADDRESS``."""
    # Nest the input columns in a struct so they can't collide with the parser's columns.
    wrapped = df.select("address", struct(*own_columns(df)).alias("row"))
    return parse_addresses(wrapped, suffixes).select(
        "row.*", pack_parts().alias(PACKED_ADDRESS)
    )


def unpack_parts() -> dict[str, Column]:
    """Split ``PACKED_ADDRESS`` back into the ``ADDRESS_PARTS`` columns, keyed by name."""
    fields = split(PACKED_ADDRESS, ",", len(ADDRESS_PARTS))
    return {
        part: null_if_empty(fields[_PACKING_ORDER.index(part)])
        for part in ADDRESS_PARTS
    }


def address_key() -> Column:
    """Return an address's storage key: a SHA-256 digest of the parts in ``PACKED_ADDRESS``."""
    # Stored keys persist across runs, so they must not depend on the packing order.
    parts = unpack_parts()
    order = sorted(ADDRESS_PARTS, key="street".__eq__)
    serialized = concat_ws(",", *[coalesce(parts[part], lit("")) for part in order])
    return unhex(sha2(serialized, 256))


def distinct_addresses(packed: DataFrame) -> DataFrame:
    """Deduplicate on ``PACKED_ADDRESS``, adding the parts and the row count as ``n_rows``."""
    counts = packed.groupBy(PACKED_ADDRESS).agg(count("*").alias("n_rows"))
    return counts.withColumns(unpack_parts()).select(
        PACKED_ADDRESS, *ADDRESS_PARTS, "n_rows"
    )


def house_number(number_col: str = "number") -> Column:
    """Return the parsed house number as an integer."""
    return col(number_col).cast("long")


def house_side(number_col: str = "number") -> Column:
    """Return the side of the street from the house number's parity: 0 for even, 1 for odd."""
    return pmod(house_number(number_col), lit(2)).cast("int")
