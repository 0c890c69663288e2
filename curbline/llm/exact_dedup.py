"""Exact deduplication using deterministic block IDs.

Texts are split into fixed-size blocks, which are sorted and assigned integer IDs. Adjacent IDs are
then paired and the pairs are assigned IDs in the same way, level by level, until each document has
a single ID. Equal IDs represent equal values at every level, so two documents share a content ID
if and only if their texts are equal: hashes are only used to partition the values for sorting.

Text is shuffled once, and each subsequent level has at most half as many rows as the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from curbline.llm.corpus import Corpus, text_or_empty
from curbline.operators.skew import salted_join
from curbline.session import shuffle_partition_count
from curbline.workspace import materialize, materialize_with_metrics

BLOCK_CHARS = 2048
# Sample 1 in N documents to detect hot values that would cause partition skew.
_SAMPLED_ONE_IN = 64
# Pads the last pair when a document has an odd number of IDs. Never assigned to a real value.
_NO_VALUE_ID = 0


def normalize_whitespace(column: str = "text") -> Column:
    """Collapse each run of ASCII whitespace into a single space, treating null as empty."""
    return regexp_replace(
        text_or_empty(column), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _split_into_blocks(texts_df: DataFrame, block_chars: int) -> DataFrame:
    """Return each block's ``value``, its index (``place``) and the document's ``last`` index.

    An empty text yields one block.
    """
    pattern = lit(rf"(?s).{{1,{block_chars}}}|\A\z")
    blocks_df = texts_df.select(
        "doc_no", regexp_extract_all(normalize_whitespace(), pattern, 0).alias("all")
    )
    with_last_idx_df = blocks_df.withColumn("last", size("all") - 1)
    return with_last_idx_df.select(
        "doc_no", "last", posexplode_outer("all").alias("place", "value")
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair the adjacent IDs of one level to form the values of the next."""
    pair_ids = [
        coalesce(
            F.max(when(col("place") % 2 == parity, col("name"))), lit(_NO_VALUE_ID)
        )
        for parity in (0, 1)
    ]
    parent_positions = [
        shiftright(column, 1).alias(column) for column in ("last", "place")
    ]
    return ids_df.groupBy("doc_no", *parent_positions).agg(
        array(*pair_ids).alias("value")
    )


def _assign_hot_value_ids(values_df: DataFrame) -> DataFrame:
    """Assign negative IDs to hot values: those exceeding one shuffle partition's share of a sample.

    There are fewer hot values than shuffle partitions, so the result is safe to broadcast.
    """
    sample_df = values_df.where(pmod(xxhash64("doc_no"), lit(_SAMPLED_ONE_IN)) == 0)
    counts_df, metrics = materialize_with_metrics(
        sample_df.groupBy("value").count(), n_rows=F.sum("count")
    )
    rows_per_partition = (metrics["n_rows"] or 0) / shuffle_partition_count(
        values_df.sparkSession
    )
    hot_values_df = counts_df.where(col("count") > max(rows_per_partition, 1))
    sorted_values_df = hot_values_df.agg(sort_array(collect_list("value")).alias("all"))
    ranked_df = sorted_values_df.select(posexplode("all").alias("rank", "value"))
    return ranked_df.select("value", (-1 - col("rank")).cast("long").alias("given"))


def _bucket_of(value: str) -> Column:
    return F.hash(value)


def _assign_value_ids(values_df: DataFrame) -> DataFrame:
    """Replace each ``value`` with an ID (``name``) built from its bucket and its rank within it.

    Hot values have preassigned IDs, so their rows are spread across buckets without their content.
    """
    is_unassigned = isnull("given")
    bucketed_df = values_df.join(
        broadcast(_assign_hot_value_ids(values_df)), "value", "left"
    ).withColumns(
        {
            "bucket": when(is_unassigned, _bucket_of("value")).otherwise(
                F.hash("doc_no", "place")
            ),
            "value": when(is_unassigned, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    value_id = coalesce("given", shiftleft(rank, 32) + col("bucket"))
    return materialize(
        bucketed_df.select("doc_no", "last", "place", value_id.alias("name"))
    )


def assign_content_ids(
    texts_df: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Map each ``doc_no`` to the ``identity`` of its normalized text: a level and an ID within it."""
    if block_chars < 1:
        raise ValueError(f"A block needs at least one character, not {block_chars}")
    level_dfs = [_assign_value_ids(_split_into_blocks(texts_df, block_chars))]
    max_block_idx = level_dfs[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_block_idx.bit_length()):
        level_dfs.append(
            _assign_value_ids(_pair_adjacent_ids(level_dfs[-1].where(col("last") > 0)))
        )
    content_id_dfs = [
        ids_df.where(col("last") == 0).select(
            "doc_no", struct(lit(level).alias("level"), "name").alias("identity")
        )
        for level, ids_df in enumerate(level_dfs)
    ]
    return reduce(DataFrame.union, content_id_dfs)


def _flag_duplicates(corpus: Corpus, block_chars: int) -> DataFrame:
    content_ids_df = materialize(
        assign_content_ids(corpus.texts, block_chars).join(corpus.ids, "doc_no")
    )
    groups_df = content_ids_df.groupBy("identity").agg(
        F.min("doc_no").alias("first"),
        min_by("doc_id", "doc_no").alias("keep_id"),
        count("*").alias("group_size"),
    )
    return salted_join(
        content_ids_df.drop("doc_id"), groups_df.hint("merge"), ["identity"]
    ).select(
        "doc_no", "keep_id", "group_size", (col("doc_no") == col("first")).alias("kept")
    )


def mark_exact_copies(docs_df: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Adds ``keep_id``, the ID of the group's first document; ``group_size``; and ``kept``, which is
    true only for that first row, even among identical rows. Null and empty texts form one group,
    and null IDs sort last. Existing columns with these three names are replaced. Results do not
    depend on ``block_chars``, and empty input produces empty output.
    """
    corpus = Corpus(docs_df)
    return corpus.with_results(_flag_duplicates(corpus, block_chars))


def drop_exact_copies(docs_df: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Drop the duplicates identified by ``mark_exact_copies``, leaving the input columns unchanged."""
    corpus = Corpus(docs_df)
    return corpus.without(_flag_duplicates(corpus, block_chars).where(~col("kept")))
