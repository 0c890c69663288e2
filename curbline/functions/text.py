"""Helpers for normalizing and inspecting free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    trim,
    upper,
)

# Words consist of ASCII letters, digits and slashes, so that 1/2 stays a single token.
# The JVM matches the named character class four times as fast as the equivalent ranges.
_WORD_CHARACTER = r"[\p{Alnum}/]"
_SEPARATOR = r"[^\p{Alnum}/]"
# Any run of separators except a single space, which is the common case and needs no replacement.
_IRREGULAR_SEPARATOR = f"{_SEPARATOR}(?:{_SEPARATOR}++|(?<! ))"


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Normalize text to uppercase words separated by single spaces, or null if it has no words."""
    single_spaced = regexp_replace(text, _IRREGULAR_SEPARATOR, " ")
    return null_if_empty(upper(trim(single_spaced)))


def count_words(column: str) -> Column:
    """Count the words in a column of normalized text."""
    return array_size(split(column, " "))


def first_words(column: str, n_words: Column) -> Column:
    """Return the first ``n_words`` words from a column of normalized text."""
    return call_function("substring_index", col(column), lit(" "), n_words)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the text contains a match for the regex. Null input yields false."""
    return coalesce(regexp_like(text, lit(pattern)), lit(False))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null or contains no words."""
    return ~matches(text, _WORD_CHARACTER)


def is_five_digits(text: Column | str) -> Column:
    """Check whether the text is exactly five digits, the format of a zip or county code."""
    return matches(text, r"\A[0-9]{5}\z")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams in the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
