"""Split texts into overlapping segments so that equal substrings can be shuffled to the same task.

A string's anchor (its minimizer) is the minimum hash of its ``GRAM_BYTES``-byte n-grams, so equal
strings have equal anchors regardless of position. Adjacent strings usually share an anchor and are
grouped into one segment.

A line repeated throughout the corpus would anchor many different segments and cause skew. Frequent
n-grams therefore rank last, and only anchor strings that contain no other n-grams. These anchors
are non-negative; all others are negative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, octet_length, pmod, xxhash64

from curbline.llm.batches import batch_by_length
from curbline.session import register_module_by_value
from curbline.workspace import materialize

register_module_by_value(__name__)

GRAM_BYTES = 20
# Caps the frequent n-gram filter at 32 MiB. The filter only affects load balancing, not results.
MAX_FREQUENT_GRAMS = 2**21

_FILTER_SLOTS_PER_GRAM = 16
_SAMPLED_ONE_IN = 256
_SAMPLED_BYTES = 1024
_MIN_FREQUENT_COUNT = 4
_CHUNK_BYTES = 2**16
# Odd multipliers with well-mixed bits.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)
_SIGN_BIT = np.int64(-(2**63))
_SEGMENT_SCHEMA = (
    "doc_no long, start long, n_starts long, anchor long, is_periodic boolean"
)


def _hash_grams(data: bytes) -> np.ndarray:
    """Return a non-negative hash of the ``GRAM_BYTES``-byte n-gram at each offset."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIERS[0]
    words ^= words >> 29
    mixed = (
        words[:-12] * _HASH_MULTIPLIERS[1]
        + words[8:-4] * _HASH_MULTIPLIERS[2]
        + words[12:] * _HASH_MULTIPLIERS[3]
    )
    return (mixed >> 1).view(np.int64)


def _sample_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in evenly spaced chunks of each text, starting at its ``phase`` offset."""
    for batch in batches:
        gram_hashes = [
            _hash_grams(data[start : start + _SAMPLED_BYTES + GRAM_BYTES - 1])
            for data, phase in zip(*batch.to_pydict().values())
            for start in range(
                phase, len(data) - GRAM_BYTES + 1, _SAMPLED_BYTES * _SAMPLED_ONE_IN
            )
        ]
        gram_counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *gram_hashes]), return_counts=True
        )
        yield pa.record_batch(list(gram_counts), ["gram", "n"])


def _select_frequent_grams(counts_df: DataFrame) -> np.ndarray:
    """Return up to ``MAX_FREQUENT_GRAMS`` top n-grams, using a histogram to avoid a sort."""
    bucketed_df = materialize(counts_df.select("gram", floor(log2("n")).alias("grade")))
    selected_buckets, n_grams = [], 0
    for bucket, bucket_size in sorted(
        bucketed_df.groupBy("grade").count().collect(), reverse=True
    ):
        n_grams += bucket_size
        if n_grams <= MAX_FREQUENT_GRAMS:
            selected_buckets.append(bucket)
    return (
        bucketed_df.where(col("grade").isin(selected_buckets))
        .select("gram")
        .toArrow()["gram"]
        .to_numpy()
    )


def build_frequent_gram_filter(texts_df: DataFrame) -> np.ndarray:
    """Build a boolean array, indexed by low hash bits, that flags n-grams frequent in a sample."""
    phase = pmod(xxhash64("doc_no"), lit(_SAMPLED_ONE_IN)) * _SAMPLED_BYTES
    eligible_df = texts_df.where(octet_length("data") > phase).select(
        "data", phase.alias("phase")
    )
    sample_df = eligible_df.mapInArrow(_sample_grams, "gram long, n long")
    counts_df = (
        sample_df.groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= _MIN_FREQUENT_COUNT)
    )
    frequent_grams = _select_frequent_grams(counts_df)
    is_frequent = np.zeros(
        _FILTER_SLOTS_PER_GRAM << (len(frequent_grams) - 1).bit_length(), bool
    )
    is_frequent[frequent_grams & len(is_frequent) - 1] = True
    return is_frequent


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _split_by_anchor(
    chunks: list[bytes], length: int, is_frequent: np.ndarray
) -> list[np.ndarray]:
    """Split chunks of at least ``length`` bytes into segments, each tagged with its chunk index."""
    hashes = _hash_grams(b"".join(chunks))
    hashes |= _SIGN_BIT * ~is_frequent[hashes & len(is_frequent) - 1]
    n_grams = length - GRAM_BYTES + 1
    anchors = _sliding_min(hashes, n_grams)

    chunk_ends = np.cumsum([len(chunk) for chunk in chunks])
    chunk_starts = np.append(0, chunk_ends[:-1])
    start_limits = chunk_ends - length + 1
    is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
    is_boundary[chunk_starts] = is_boundary[start_limits] = True
    # A segment whose anchor recurs may be periodic, and must be split to bound its length.
    repeat_offsets = np.flatnonzero(
        (hashes[n_grams - 1 :] == anchors) & ~is_boundary[:-1]
    )
    boundaries = np.flatnonzero(is_boundary)
    for oversized_idx in np.flatnonzero(np.diff(boundaries) > n_grams):
        is_boundary[
            boundaries[oversized_idx] : boundaries[oversized_idx + 1] : n_grams
        ] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    is_periodic = np.diff(np.searchsorted(repeat_offsets, boundaries)) > 0
    chunk_idx = np.searchsorted(chunk_ends, starts, "right")
    columns = (
        chunk_idx,
        starts - chunk_starts[chunk_idx],
        np.diff(boundaries),
        anchors[starts],
        is_periodic,
    )
    is_within_chunk = starts < start_limits[chunk_idx]
    return [column[is_within_chunk] for column in columns]


def build_anchored_segments(texts_df: DataFrame, length: int) -> DataFrame:
    """Group the start offsets of all ``length``-byte substrings of ``data`` into segments by anchor.

    A segment covers ``n_starts`` consecutive offsets beginning at ``start``. It can contain
    duplicate substrings only if ``is_periodic`` is true.
    """
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(
        build_frequent_gram_filter(texts_df)
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_origins, chunks = [], []
            for doc_no, data in zip(*batch.to_pydict().values()):
                for offset in range(0, len(data) - length + 1, _CHUNK_BYTES):
                    chunk_origins.append((doc_no, offset))
                    chunks.append(data[offset : offset + _CHUNK_BYTES + length - 1])
            chunk_origins, segments = np.array(chunk_origins, np.int64), []
            for chunk_batch in batch_by_length(chunks, _CHUNK_BYTES):
                chunk_idx, start, *other_columns = _split_by_anchor(
                    chunk_batch, length, broadcast_filter.value
                )
                segments.append(
                    [
                        chunk_origins[chunk_idx, 0],
                        chunk_origins[chunk_idx, 1] + start,
                        *other_columns,
                    ]
                )
                chunk_origins = chunk_origins[len(chunk_batch) :]
            if segments:
                column_names = ["doc_no", "start", "n_starts", "anchor", "is_periodic"]
                yield pa.record_batch(
                    [np.concatenate(arrays) for arrays in zip(*segments)], column_names
                )

    return texts_df.select("doc_no", "data").mapInArrow(
        extract_segments, _SEGMENT_SCHEMA
    )
