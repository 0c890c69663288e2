"""Predefined jobs that run the text operators on a data directory and produce auditable results.

Each job processes its whole table and returns counts and digests instead of long texts.
"""

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from curbline.llm.bpe import Tokenizer
from curbline.llm.chat import TURNS_PER_PART, format_chats, parse_chats
from curbline.llm.corpus import text_or_empty
from curbline.llm.decontamination import find_contamination
from curbline.llm.exact_dedup import mark_exact_copies, normalize_whitespace
from curbline.llm.jaccard import jaccard_join
from curbline.llm.quality import fit_quality, score_quality
from curbline.llm.sharding import assign_shards, write_shards
from curbline.llm.suffix_dedup import remove_repeats
from curbline.llm.tables import read_documents, read_table
from curbline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from curbline.llm.url_filter import UrlRule, fit_url_model, judge_urls
from curbline.session import register_module_by_value
from curbline.workspace import Workspace

register_module_by_value(__name__)

N_SHARDS = 64
# Holdout splits excluded from classifier training, as (number of folds, held-out fold).
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)


def _is_in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalized text."""
    digest = sha2(normalize_whitespace(), 256)
    marked = mark_exact_copies(
        read_documents(spark, data_dir).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, and the digest of the remainder."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    joined = jaccard_join(read_documents(spark, data_dir))
    return joined.select("doc_id", "class_id", "class_size", "n_links", "kept")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and read back each document's shard and slot."""
    assigned = assign_shards(read_table(spark, data_dir, "documents"), range(N_SHARDS))
    written = write_shards(assigned, Workspace(spark, "sharding").path("shards"))
    n_bytes = octet_length(text_or_empty()).cast("long")
    return written.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    held_out = _is_in_fold(*QUALITY_HOLDOUT)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality(read_table(spark, data_dir, "documents"), labels)
    scored = score_quality(read_documents(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a data directory, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(
        ~_is_in_fold(*TOXICITY_HOLDOUT)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    held_out = _is_in_fold(*TOXICITY_HOLDOUT)
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load(spark)
    codec = tokenizer.codec

    def audit_tokens(id_lists: pa.Array) -> pa.Array:
        packed = [ids.values.to_numpy().astype("<u4") for ids in id_lists]
        digests = [
            pa.array([sha256(data).hexdigest() for data in column], pa.string())
            for column in (packed, codec().decode(id_lists).to_pylist())
        ]
        columns = [id_lists.value_lengths().cast(pa.int64()), *digests]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    # Spark chains this UDF with the encoder in one Python worker, so the ids never reach the JVM.
    audit_udf = arrow_udf(
        audit_tokens, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    encoded = tokenizer.encode(read_documents(spark, data_dir))
    return encoded.select("doc_id", audit_udf("token_ids").alias("audit")).select(
        "doc_id", "audit.*"
    )


def fit_and_classify_urls(
    pages: DataFrame, labelled: DataFrame, rules: Iterable[UrlRule]
) -> DataFrame:
    """Classify each page by the rules, falling back to a model fitted on the labelled URLs."""
    classified = judge_urls(pages, fit_url_model(labelled), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def _round_trip_chats(turns: DataFrame, turns_per_part: int) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parse_chats(format_chats(turns, turns_per_part)).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").alias("n_turns"),
        concat_ws("", lines).alias("transcript"),
        "loss_text",
        length("formatted").alias("formatted_chars"),
    )


def chat_audit(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format conversations, parse them back, and return digests of their turns and loss masks.

    A digest needs the whole conversation in one row, so multi-part conversations are reassembled.
    """
    samples = _round_trip_chats(turns, turns_per_part)
    single_part = samples.where(col("n_parts") == 1)
    multi_part = samples.where(col("n_parts") > 1)
    sorted_parts = sort_array(collect_list(struct("part", "transcript", "loss_text")))
    reassembled = multi_part.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
        *[
            concat_ws("", sorted_parts[name]).alias(name)
            for name in ("transcript", "loss_text")
        ],
    )
    return reassembled.unionByName(single_part.drop("part", "n_parts")).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
