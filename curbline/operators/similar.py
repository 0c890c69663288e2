"""Trigram similarity join on names, without comparing all pairs in a group.

Uses prefix filtering: with each name's trigrams sorted by ascending frequency, two sufficiently
similar names must share one of their first few. Only those are joined, which excludes trigrams
of suffixes such as AVE that half of all streets have. A 64-bit trigram mask then prunes nearly
all false positives. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    least,
    row_number,
)

from curbline.functions.text import trigrams
from curbline.operators.lookup import Lookup
from curbline.operators.skew import salted_join
from curbline.workspace import materialize

# Prevents floating-point error from making the candidate filters drop valid pairs.
_EPSILON = 1e-9
_FILTER_COLUMNS = ("size", "left", "mask")


def _tokens(names: DataFrame, scope: str, name: str) -> DataFrame:
    return names.select(scope, name, "size", explode(trigrams(name)).alias("trigram"))


def _prefix_trigrams(
    tokens: DataFrame, counts: Lookup, scope: str, name: str, threshold: float
) -> DataFrame:
    """Return each name's prefix trigrams; ``left`` counts the trigrams from that position on."""
    by_frequency = Window.partitionBy(name, scope).orderBy("count", "trigram")
    full_window = by_frequency.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trigram_bit = expr("shiftleft(1L, hash(trigram) & 63)")
    filter_cols = {
        "left": col("size") + 1 - row_number().over(by_frequency),
        "mask": bit_or(trigram_bit).over(full_window),
    }
    return (
        counts.joined_to(tokens, ["trigram"], "left")
        .withColumns(filter_cols)
        .where(col("left") >= threshold * col("size"))
        .select(scope, "trigram", name, *_FILTER_COLUMNS)
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's trigram overlap, valid at its first matching trigram.

    Each bit that differs between the masks implies a trigram that only one of the names has.
    """
    hamming_dist = bit_count(col("mask").bitwiseXOR(col("other_mask")))
    return least(
        "left", "other_left", (col("size") + col("other_size") - hamming_dist) / 2
    )


def _join_candidates(
    probes: DataFrame, targets: DataFrame, keys: list[str]
) -> DataFrame:
    """Join probes to targets, salting the keys that produce a very large number of pairs."""
    probes = materialize(probes)
    targets = materialize(targets)
    probe_counts = probes.groupBy(*keys).agg(count("*").alias("n_probes"))
    target_counts = targets.groupBy(*keys).agg(count("*").alias("n_targets"))
    joined_counts = probe_counts.join(target_counts.hint("merge"), keys)
    pair_counts = joined_counts.withColumn("n_rows", col("n_probes") * col("n_targets"))
    return salted_join(probes, targets.hint("merge"), keys, key_counts=pair_counts)


def find_similar_names(
    names: DataFrame, others: DataFrame, scope: str, name: str, min_similarity: float
) -> DataFrame:
    """Match ``names`` to ``others`` in the same scope where the Jaccard similarity of their
    trigram sets is at least ``min_similarity``.

    Both inputs must be unique on ``(scope, name)``; the result adds ``neighbour`` and
    ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = min_similarity - _EPSILON
    size = F.size(trigrams(name)).alias("size")
    others = materialize(others.select(scope, name, size))
    max_size = others.agg(F.max("size")).scalar()
    size_filtered = names.select(scope, name, size).where(
        threshold * col("size") <= max_size
    )

    other_tokens = _tokens(others, scope, name)
    counts = Lookup.of(other_tokens.groupBy("trigram").count())
    probes = _prefix_trigrams(
        _tokens(size_filtered, scope, name), counts, scope, name, threshold
    )
    targets = _prefix_trigrams(
        other_tokens, counts, scope, name, threshold
    ).withColumnsRenamed(
        {name: "neighbour"} | {column: f"other_{column}" for column in _FILTER_COLUMNS}
    )
    overlap = F.size(array_intersect(trigrams(name), trigrams("neighbour")))
    return (
        _join_candidates(probes, targets, ["trigram", scope])
        .where(_jaccard_similarity(_overlap_upper_bound()) >= threshold)
        .select(
            scope, name, "neighbour", _jaccard_similarity(overlap).alias("similarity")
        )
        .where(col("similarity") >= min_similarity)
        .distinct()
    )
