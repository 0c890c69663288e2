"""Shared text classifier utilities: bounded sampling of labelled texts, and the optimizer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    octet_length,
    xxhash64,
)

from curbline.llm.batches import limit_arrow_batches
from curbline.llm.corpus import valid_utf8_text
from curbline.operators.skew import estimate_counts, salted_join
from curbline.schemas import literal_frame, require_columns
from curbline.session import register_module_by_value

register_module_by_value(__name__)

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the document count and total text bytes of a training sample."""

    max_documents: int = 10_000
    max_bytes: int = 24 * 2**20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[list[str], np.ndarray]:
    """Collect full texts and their labels, sampled and ordered by text hash.

    Texts are deduplicated and labelled by majority vote, with ties resolved to 1. Labels other
    than 0 and 1 (including null) and labels with no matching document are ignored. The empty
    string is always included with label 0, so the sample is never empty.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(labels, "doc_id", label_col)
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).where(
        col("text") != ""
    )
    texts = texts.withColumn("draw", xxhash64("text"))
    votes = (
        labels.select("doc_id", col(label_col).try_cast("double").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.sum(2 * col("label") - 1).alias("margin"))
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("n_bytes"))
    id_counts = estimate_counts(docs.select("doc_id"), ["doc_id"])
    candidates = (
        salted_join(sizes, votes.hint("merge"), ["doc_id"], key_counts=id_counts)
        .groupBy("draw", "n_bytes")
        .agg(F.sum("margin") >= 0)
        .orderBy("draw")
        .limit(limits.max_documents)
        .toArrow()
    )
    label_by_hash = {}
    remaining_bytes = limits.max_bytes
    for text_hash, n_bytes, is_positive in zip(*candidates.to_pydict().values()):
        if n_bytes <= remaining_bytes:
            label_by_hash[text_hash], remaining_bytes = (
                is_positive,
                remaining_bytes - n_bytes,
            )
    hashes = literal_frame(
        docs.sparkSession, [[list(label_by_hash)]], "all array<long>"
    )
    sample = texts.join(broadcast(hashes.select(explode("all").alias("draw"))), "draw")
    rows = (
        sample.select("draw", "text").distinct().toArrow().sort_by("draw").to_pydict()
    )
    return ["", *rows["text"]], np.array(
        [False, *map(label_by_hash.get, rows["draw"])], np.float32
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    weights: Weights,
    gradient_fn: Callable[[np.ndarray], Weights],
    n_examples: int,
    *,
    n_steps: int,
    batch_size: int,
    rate: float,
) -> None:
    """Run Adam on ``weights`` in place. ``gradient_fn`` receives each batch's example indices."""
    rng = np.random.default_rng(0)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        batch = rng.choice(n_examples, min(batch_size, n_examples), replace=False)
        step_size = (
            rate
            * (1 - step / (n_steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(batch).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def score_column(
    docs: DataFrame, score_fn: Callable[[Sequence[str]], np.ndarray]
) -> Column:
    """Return a column that scores each document's full text, one Arrow batch at a time."""
    require_columns(docs, "text")
    limit_arrow_batches(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(score_fn(texts.to_pylist()), pa.float64())

    return arrow_udf(score_batch, "double")(valid_utf8_text())


def with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise."""
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
