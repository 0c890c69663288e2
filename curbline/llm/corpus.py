"""Assign unique keys to documents so operators can process them in parts and join results back."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    translate,
)

from curbline.operators.skew import row_hash
from curbline.schemas import require_columns
from curbline.workspace import store


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


class Corpus:
    """Assigns each row a unique ``doc_no`` key that preserves document order.

    Unique, non-null integer IDs are used as is. Otherwise the rows are sorted, assigned a
    surrogate key and stored once. Input columns are renamed internally by position to avoid
    collisions with an operator's columns.
    """

    def __init__(self, docs_df: DataFrame):
        require_columns(docs_df, "doc_id", "text")
        self._names = {
            f"_{position}": name for position, name in enumerate(docs_df.columns)
        }
        aliases = {name.lower(): alias for alias, name in self._names.items()}
        self._id = aliases["doc_id"]
        self._text = aliases["text"]
        aliased_df = docs_df.toDF(*self._names)
        if self._has_proper_ids(aliased_df):
            self._rows = aliased_df.withColumn("doc_no", col(self._id).cast("long"))
        else:
            self._rows = self._numbered(aliased_df)

    def _has_proper_ids(self, df: DataFrame) -> bool:
        if dict(df.dtypes)[self._id] not in ("int", "bigint"):
            return False
        id_counts_df = df.groupBy(self._id).count()
        return id_counts_df.where(isnull(self._id) | (col("count") > 1)).isEmpty()

    def _numbered(self, df: DataFrame) -> DataFrame:
        # Break ties by input partition so that heavily duplicated rows spread across partitions.
        sort_keys = [asc_nulls_last(self._id), self._text, row_hash(df), "origin"]
        sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(*sort_keys)
        return store(
            sorted_df.select(
                *self._names, monotonically_increasing_id().alias("doc_no")
            )
        )

    @property
    def texts(self) -> DataFrame:
        """The ``doc_no`` and non-null ``text`` of each document."""
        return self._rows.select("doc_no", text_or_empty(self._text).alias("text"))

    @property
    def ids(self) -> DataFrame:
        """The mapping from ``doc_no`` to ``doc_id``."""
        return self._rows.select("doc_no", col(self._id).alias("doc_id"))

    def with_results(self, results_df: DataFrame) -> DataFrame:
        """Left join ``results_df`` to the input rows on ``doc_no``."""
        result_columns = [name for name in results_df.columns if name != "doc_no"]
        return self._joined(results_df, "left").select(
            *self._own_columns(result_columns), *result_columns
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the input rows whose ``doc_no`` is not in ``excluded_df``."""
        return self._joined(excluded_df, "left_anti").select(self._own_columns([]))

    def _joined(self, other_df: DataFrame, how: str) -> DataFrame:
        # Results grow with the corpus, so use a sort-merge join instead of broadcasting them.
        return self._rows.join(other_df.hint("merge"), "doc_no", how)

    def _own_columns(self, replaced_columns: list[str]) -> list[Column]:
        alias_pairs = self._names.items()
        return [
            col(alias).alias(name)
            for alias, name in alias_pairs
            if name.lower() not in replaced_columns
        ]
