"""Fuzzy join on names at edit distance one, without comparing all pairs in large groups.

Each name is split into narrow windows. A single edit falls in one window and leaves the text
before and after it unchanged, so both names share a signature built from everything outside
that window. Blocking on signatures has no false negatives and only pairs names that are already
nearly identical. It costs about fifteen shuffled rows per name, so in groups with few
candidates, each name is instead shuffled once and compared with them directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

from curbline.operators.lookup import Lookup
from curbline.operators.skew import salted_join

# Maximum number of direct comparisons per name; above this, signatures are cheaper.
MOST_COMPARED = 1_000

_MIN_WINDOW_WIDTH = 3
# Windows widen for long names, which keeps the work per name proportional to its length.
_MAX_WINDOWS = 32


def _with_signatures(
    names: DataFrame, scope: str, name: str, lengths: Column
) -> DataFrame:
    """Explode each name into one ``signature`` per window for each target length in ``lengths``."""
    length, start = col("_length"), col("_start")
    width = greatest(ceil(length / _MAX_WINDOWS).cast("int"), lit(_MIN_WINDOW_WIDTH))
    end = start + width
    signature = xxhash64(
        scope, length, start, left(name, start), right(name, length - end)
    )
    return (
        names.withColumn("_length", explode(lengths))
        .where(length >= 0)
        .withColumn("_start", explode(sequence(lit(0), length, width)))
        .select(*names.columns, signature.alias("signature"), end.alias("window_end"))
    )


def _is_one_edit(name: str) -> Column:
    return levenshtein(name, "neighbour", 1) == 1


def _join_by_comparison(
    names: DataFrame, others: DataFrame, scope: str, name: str
) -> DataFrame:
    neighbours = others.withColumnRenamed(name, "neighbour")
    # One edit leaves either the prefix or the suffix unchanged, which is far cheaper to check.
    half_length = (F.length(name) / 2).cast("int")
    with_affixes = names.select(
        scope, name, left(name, half_length), right(name, half_length)
    )
    neighbour = col("neighbour")
    shares_affix = neighbour.startswith(col("_start")) | neighbour.endswith(col("_end"))
    return salted_join(
        with_affixes.toDF(scope, name, "_start", "_end"),
        neighbours.hint("merge"),
        [scope],
        condition=shares_affix & _is_one_edit(name),
    ).select(scope, name, "neighbour", *others.drop(scope, name).columns)


def _join_by_signature(
    names: DataFrame, others: DataFrame, scope: str, name: str
) -> DataFrame:
    extra_cols = others.drop(scope, name).columns
    length = F.length(name)
    target_lengths = array(length - 1, length, length + 1)
    probes = _with_signatures(names.select(scope, name), scope, name, target_lengths)
    neighbours = others.withColumnsRenamed({scope: "_scope", name: "neighbour"})
    targets = _with_signatures(
        neighbours, "_scope", "neighbour", array(F.length("neighbour"))
    )
    # A pair may share several signatures; deduplicate on the window of its first difference.
    is_first_difference = left(name, "window_end") != left("neighbour", "window_end")
    same_scope = col(scope).between(col("_scope"), col("_scope"))
    # Size estimates ignore the exploded rows, so hint a sort-merge join to prevent a broadcast.
    return (
        probes.drop("window_end")
        .join(targets.hint("merge"), "signature")
        .where(same_scope & is_first_difference & _is_one_edit(name))
        .select(scope, name, "neighbour", *extra_cols)
    )


def one_edit_pairs(
    names: DataFrame, others: DataFrame, scope: str, name: str
) -> DataFrame:
    """Match ``names`` to ``others`` at Levenshtein distance one within the same scope.

    Both inputs must be unique on ``(scope, name)`` and should be cheap to read. The result has
    these two columns, the matched name as ``neighbour``, and any remaining columns of ``others``.
    """
    scope_counts = others.groupBy(scope).agg(count("*").alias("_n_others"))
    large_scopes = Lookup.of(
        scope_counts.where(col("_n_others") > MOST_COMPARED).select(scope)
    )
    if not large_scopes.n_rows:
        return _join_by_comparison(names, others, scope, name)
    small_scope_dfs, large_scope_dfs = (
        [large_scopes.joined_to(df, [scope], how) for df in (names, others)]
        for how in ("left_anti", "left_semi")
    )
    return _join_by_comparison(*small_scope_dfs, scope, name).union(
        _join_by_signature(*large_scope_dfs, scope, name)
    )
