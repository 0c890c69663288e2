"""Train a tagger that labels each word of an address, even where rule-based parsing fails.

Each word is classified by a logistic regression on its ``word_features``. The number of
weights is independent of the data size, so they can be shipped in the task closure.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    forall,
    inline,
    lit,
    regexp_extract_all,
)

from curbline.learning.word_features import N_BUCKETS, hash_word_features
from curbline.schemas import INT, build_schema
from curbline.session import register_module_by_value
from curbline.sources.hadoop import replacing
from curbline.workspace import materialize

register_module_by_value(__name__)

TAGS = ("number", "street", "unit", "city", "state", "zip", "other")


def tokenize_address() -> Column:
    """Split ``address`` on whitespace, keeping punctuation."""
    return regexp_extract_all("address", lit(r"[^ \t\r\n]+"), 0)


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep samples that have exactly one valid tag per word."""
    has_valid_tags = forall("word_tags", lambda tag: tag.isin(*TAGS))
    return samples.where(
        has_valid_tags & (array_size("word_tags") == F.size(tokenize_address()))
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)


def _to_sparse_vectors(buckets: np.ndarray) -> pa.StructArray:
    """Convert each row of bucket indices to a multi-hot MLlib sparse vector."""
    lengths = np.full(len(buckets), buckets.shape[1])
    is_dense = np.zeros_like(lengths, np.int8)
    size = np.full_like(lengths, N_BUCKETS, np.int32)
    indices = _to_list_array(buckets.ravel(), lengths)
    values = _to_list_array(np.ones(buckets.size), lengths)
    return pa.StructArray.from_arrays(
        [is_dense, size, indices, values], VectorUDT.sqlType().names
    )


def _build_word_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = pc.index_in(batch["word_tags"].flatten(), pa.array(TAGS))
        features = _to_sparse_vectors(hash_word_features(batch["words"]))
        yield pa.record_batch({"label": labels, "features": features})


@dataclass(frozen=True)
class AddressTagger:
    """Labels each word of an address with one of ``TAGS``."""

    regression: LogisticRegressionModel

    @classmethod
    def train(cls, samples: DataFrame) -> "AddressTagger":
        """Fit the tagger on the valid samples outside the holdout set."""
        train_samples = filter_valid_samples(samples.where(~col("holdout")))
        train_samples = train_samples.select(
            tokenize_address().alias("words"), "word_tags"
        )
        # One empty word per tag acts as a prior and keeps the fit defined if a tag is absent.
        prior = samples.sparkSession.range(1, numPartitions=1).select(
            array_repeat(lit(""), len(TAGS)), lit(list(TAGS))
        )
        examples = (
            train_samples.union(prior)
            .hint("rebalance", "words")
            .mapInArrow(
                _build_word_examples, build_schema(label=INT, features=VectorUDT())
            )
        )
        estimator = LogisticRegression(regParam=1e-3, maxIter=15)
        return cls(estimator.fit(materialize(examples)))

    @classmethod
    def load(cls, path: str) -> "AddressTagger":
        """Load a saved tagger."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the tagger for later batches, replacing any existing tagger at ``path``."""
        with replacing(SparkSession.active(), path) as staging_path:
            self.regression.save(staging_path)

    def _predicted_tags(self) -> Column:
        weights = np.ascontiguousarray(
            self.regression.coefficientMatrix.toArray().T, np.float32
        )
        intercepts = self.regression.interceptVector.toArray()

        @arrow_udf("array<string>")
        def predict(word_lists: pa.Array) -> pa.Array:
            margins = (
                sum(weights[buckets] for buckets in hash_word_features(word_lists).T)
                + intercepts
            )
            tags = pa.array(TAGS).take(margins.argmax(axis=1))
            return _to_list_array(tags, word_lists.value_lengths().to_numpy())

        # Mark the UDF nondeterministic, or Spark may re-evaluate it for each filter on its result.
        return predict.asNondeterministic()(tokenize_address()).alias("predicted_tags")

    def tag(self, df: DataFrame) -> DataFrame:
        """Return each distinct non-null ``address`` with ``n_words`` and ``predicted_tags``."""
        addresses = df.select("address").dropna().distinct()
        tagged = addresses.select("address", self._predicted_tags())
        return tagged.select(
            "address", F.size("predicted_tags").alias("n_words"), "predicted_tags"
        )

    def assess(self, samples: DataFrame) -> dict[str, float]:
        """Return the word count and word-level accuracy on the valid holdout samples."""
        holdout = filter_valid_samples(samples.where("holdout"))
        tagged = holdout.select("word_tags", self._predicted_tags())
        tag_pairs = tagged.select(inline(arrays_zip(*tagged.columns)))
        is_correct = (col("predicted_tags") == col("word_tags")).cast("double")
        metrics = tag_pairs.agg(
            count("*").alias("n_words"), avg(is_correct).alias("accuracy")
        )
        return metrics.first().asDict()
