"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, then tokenize.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
the shared directory, so losing an executor recomputes at most part of one stage. All stages but
the last preserve the input columns. Edge cases follow the underlying operators: null text is
treated as empty, every row is a document, and empty input produces empty output.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from curbline.llm import (
    Tokenizer,
    drop_contaminated,
    drop_exact_copies,
    drop_near_copies,
    drop_toxic,
)
from curbline.llm.batches import limit_arrow_batches
from curbline.llm.corpus import valid_utf8_text
from curbline.llm.runs import train_toxicity_model
from curbline.llm.tables import read_documents, read_table
from curbline.schemas import require_columns
from curbline.workspace import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, ``n_tokens`` and a round-trip checksum.

    ``decoded_sha256`` is the hash of the decoded bytes, and matches the hash of the text if the
    encoding was lossless. Existing columns with these three names are overwritten.
    """
    require_columns(docs, "text")
    limit_arrow_batches(spark)
    codec = Tokenizer.load(spark).codec
    output_columns = ["token_ids", "n_tokens", "decoded_sha256"]

    # Encode and decode in one UDF to avoid transferring the token ids back from the JVM.
    @arrow_udf("token_ids array<int>, n_tokens long, decoded_sha256 string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec().encode(texts)
        digests = [sha256(data).hexdigest() for data in codec().decode(ids).to_pylist()]
        arrays = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pa.array(digests, pa.string()),
        ]
        return pa.StructArray.from_arrays(arrays, output_columns)

    result = round_trip(valid_utf8_text())
    return docs.withColumns({name: result[name] for name in output_columns})


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
