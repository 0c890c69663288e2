"""Look up street suffix spellings (AVENUE, AV) and their standard forms (AVE)."""

import json
import re
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    split,
    substring_index,
    try_element_at,
)

from curbline.functions.text import first_words
from curbline.operators.skew import salted_join

# Postal suffix lists have a few hundred entries. A larger table is joined instead of inlined.
MAX_INLINE_SPELLINGS = 1_000


class SuffixLookup(Protocol):
    """Applies a ``spelling`` to ``suffix`` lookup table to cleaned text columns."""

    table: DataFrame

    def with_street(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``street``: the shortest prefix of two or more words that ends in a suffix spelling.

        The value is an empty string if there is no such prefix.
        """

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the last word of ``street`` with its standard form, if it has one."""


def load_suffixes(
    table: DataFrame, max_inline: int = MAX_INLINE_SPELLINGS
) -> SuffixLookup:
    """Return a lookup that uses inline expressions for a small table and joins otherwise."""
    rows = table.select("spelling", "suffix").take(max_inline + 1)
    return (
        _JoinSuffixLookup(table)
        if len(rows) > max_inline
        else _InlineSuffixLookup(table, dict(rows))
    )


def _last_word() -> Column:
    return substring_index("street", " ", -1)


def _replace_suffix(suffix: Column) -> Column:
    base_name = left("street", length("street") - length(_last_word()))
    return coalesce(concat(base_name, suffix), "street")


class _InlineSuffixLookup:
    def __init__(self, table: DataFrame, suffix_map: dict[str, str]):
        self.table = table
        spellings = sorted(
            spelling for spelling in suffix_map if re.fullmatch("[A-Z0-9/]+", spelling)
        )
        self._street_pattern = f"^.+? (?:{'|'.join(spellings)})(?= |$)"
        self._forms = from_json(lit(json.dumps(suffix_map)), "map<string,string>")

    def with_street(self, df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn(
            "street", regexp_extract(text_col, self._street_pattern, 0)
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "street", _replace_suffix(try_element_at(self._forms, _last_word()))
        )


class _JoinSuffixLookup:
    def __init__(self, table: DataFrame):
        self.table = table
        self._forms = table.select("spelling", "suffix").toDF("_spelling", "_suffix")

    def with_street(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed = df.withColumn("_digest", sha2(text_col, 256))
        words = posexplode(split(text_col, " ")).alias("_place", "_spelling")
        street_word_counts = (
            keyed.select("_digest", text_col)
            .distinct()
            .select("_digest", words)
            .where(col("_place") > 0)
            .join(self._forms, "_spelling", "left_semi")
            .groupBy("_digest")
            .agg((F.min("_place") + 1).alias("_n_words"))
        )
        return (
            salted_join(keyed, street_word_counts, ["_digest"], "left")
            .withColumn("street", first_words(text_col, coalesce("_n_words", lit(0))))
            .drop("_digest", "_n_words")
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_spelling", _last_word())
        return (
            salted_join(keyed, self._forms, ["_spelling"], "left")
            .withColumn("street", _replace_suffix(col("_suffix")))
            .drop("_spelling", "_suffix")
        )
