"""Exact substring deduplication using a blockwise suffix array.

Suffixes are partitioned by anchor (see ``anchors``), so all that start with the same substring go
to the same task. A segment whose anchor occurs once in the corpus needs no sorting, and its text
is never sent to that task. The remaining segments are sorted with a difference cover (see
``suffix_array``), which makes equal substrings adjacent.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from curbline.llm.anchors import build_anchored_segments
from curbline.llm.batches import limit_arrow_batches
from curbline.llm.corpus import Corpus, text_or_empty
from curbline.llm.suffix_array import PERIOD, SuffixSorter
from curbline.session import register_module_by_value, shuffle_partition_count
from curbline.workspace import store

register_module_by_value(__name__)

MIN_LENGTH = 100
# Approximate number of segments whose suffixes a task sorts at a time.
BLOCK_PIECES = 4096

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"
_SEGMENT_TEXT_SCHEMA = "anchor long, doc_no long, start long, data binary"


def _is_frequent_anchor() -> Column:
    return col("anchor") >= 0


def _filter_candidate_segments(segments: DataFrame) -> DataFrame:
    """Keep segments that may contain a repeat. Frequent anchors are salted to avoid skew."""
    salt = F.abs(shiftright(xxhash64("doc_no", "start"), 1))
    salted = segments.withColumns(
        {
            "frequent_anchor": when(_is_frequent_anchor(), col("anchor")),
            "anchor": when(_is_frequent_anchor(), salt).otherwise(col("anchor")),
        }
    )
    counted = salted.withColumn(
        "n_pieces", count("*").over(Window.partitionBy("anchor"))
    )
    return counted.where(
        (col("n_pieces") > 1) | col("is_periodic") | _is_frequent_anchor()
    ).select(
        "doc_no",
        "start",
        "n_starts",
        coalesce("frequent_anchor", "anchor").alias("anchor"),
    )


def _slice_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, segment_lists = batch["data"].to_pylist(), batch["pieces"]
        rows = segment_lists.value_parent_indices()
        anchors, starts, sizes = segment_lists.flatten().flatten()
        bounds = zip(*(column.to_numpy().tolist() for column in (rows, starts, sizes)))
        slices = (
            texts[row][start : start + size + length - 1] for row, start, size in bounds
        )
        segments = pa.record_batch(
            {"anchor": anchors, "doc_no": batch["doc_no"].take(rows), "start": starts}
        )
        for block_start in range(0, len(segments), BLOCK_PIECES):
            data = pa.array(list(islice(slices, BLOCK_PIECES)), pa.binary())
            yield segments.slice(block_start, BLOCK_PIECES).append_column("data", data)


def _with_text(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Return the segments with their bytes in a ``data`` column."""
    segment = struct("anchor", "start", "n_starts")
    segments_by_doc = segments.groupBy("doc_no").agg(
        collect_list(segment).alias("pieces")
    )
    joined = texts.join(segments_by_doc.hint("merge"), "doc_no")
    return joined.mapInArrow(partial(_slice_segments, length), _SEGMENT_TEXT_SCHEMA)


def _find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in segments sorted by anchor, document and start offset.

    Segments with a block's last anchor are carried over to the next block, unless they consist
    entirely of repeats. This keeps memory use independent of the number of duplicates.
    """
    carryover: list[bytes] = []
    for batch in batches:
        for block_start in range(0, len(batch), BLOCK_PIECES):
            block = batch.slice(block_start, BLOCK_PIECES)
            anchors, doc_nos, starts = (
                column.to_numpy() for column in block.columns[:3]
            )
            strings = carryover + block["data"].to_pylist()
            sorter = SuffixSorter(strings)
            is_repeat = sorter.repeated_starts(length)

            is_boundary = np.diff(is_repeat[len(carryover) :].ravel(), prepend=False)
            rows, offsets = np.divmod(np.flatnonzero(is_boundary), sorter.width)
            doc_offsets = starts[rows] + offsets
            spans = [
                doc_nos[rows[::2]],
                doc_offsets[::2],
                doc_offsets[1::2] + length - 1,
            ]
            yield pa.record_batch(spans, ["doc_no", "start", "end"])

            is_last_anchor = (
                np.append(np.full(len(carryover), anchors[0]), anchors) == anchors[-1]
            )
            has_original = (
                is_repeat[is_last_anchor].sum(axis=1)
                <= sorter.lengths[is_last_anchor] - length
            )
            carryover = [
                strings[row] for row in np.flatnonzero(is_last_anchor)[has_original]
            ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Assumes a later span never ends earlier."""
    span = struct("start", "end")
    spans_by_doc = spans.groupBy("doc_no").agg(
        sort_array(collect_list(span)).alias("all")
    )

    def has_gap_before(index: Column) -> Column:
        has_gap = get("all", index)["start"] > get("all", index - 1)["end"]
        return coalesce(has_gap, lit(True))

    starts = F.filter("all", lambda _, index: has_gap_before(index))["start"].alias(
        "start"
    )
    ends = F.filter("all", lambda _, index: has_gap_before(index + 1))["end"].alias(
        "end"
    )
    return spans_by_doc.select("doc_no", arrays_zip(starts, ends).alias("removed"))


def find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each ``doc_no`` whose ``data`` has repeats, with their byte ranges as ``removed``."""
    segments = store(_filter_candidate_segments(build_anchored_segments(texts, length)))
    frequent = segments.where(_is_frequent_anchor())
    # Deduplicate frequent segments before the shuffle, keeping the first occurrence. Frequent and
    # infrequent segments get their bytes in the same query, so Spark shuffles the texts only once.
    originals = (
        _with_text(frequent, texts, length)
        .groupBy("anchor", "data")
        .agg(F.min(struct("doc_no", "start")).alias("first"))
        .select("anchor", "first.*", "data")
    )
    duplicate_spans = frequent.join(
        originals.hint("merge"), ["doc_no", "start"], "left_anti"
    ).select(
        "doc_no", "start", (col("start") + col("n_starts") + length - 1).alias("end")
    )
    repeated_spans = (
        _with_text(segments.where(~_is_frequent_anchor()), texts, length)
        .union(originals)
        .repartition(shuffle_partition_count(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor", "doc_no", "start")
        .mapInArrow(partial(_find_repeats, length), "doc_no long, start long, end long")
    )
    return store(_merge_spans(repeated_spans.union(duplicate_spans)))


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    remainders = []
    for data, spans in zip(texts.to_pylist(), removed.to_pylist()):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(data)]
        remainders.append(b"".join(data[start:end] for start, end in zip(starts, ends)))
    return pa.array(remainders, pa.binary())


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that has an earlier occurrence.

    An earlier occurrence starts in an earlier document, or at a lower offset in the same one.
    Substrings may overlap, but never cross documents. Adds ``removed``, the maximal ``[start, end)``
    byte ranges removed from the UTF-8 text, and the remainder as ``kept_bytes`` and ``kept_text``.
    In ``kept_text``, a partially removed character becomes U+FFFD.

    Nothing is removed from null or short texts, null ids sort last, and one row in each set of
    duplicates keeps its text. Existing columns with the three output names are overwritten, and
    empty input produces empty output.
    """
    if min_length < PERIOD:
        raise ValueError(f"Repeats must have at least {PERIOD} bytes, not {min_length}")
    limit_arrow_batches(docs.sparkSession)
    corpus = Corpus(docs)
    data = text_or_empty().cast("binary")
    spans = find_repeated_spans(
        corpus.texts.select("doc_no", data.alias("data")), min_length
    )
    return (
        corpus.with_results(spans)
        .withColumn("removed", coalesce("removed", expr(_EMPTY_SPANS_SQL)))
        .withColumn("kept_bytes", arrow_udf(_remove_spans, "binary")(data, "removed"))
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )
