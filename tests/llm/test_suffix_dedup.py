"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import anchors, remove_repeats, runs, suffix_array, suffix_dedup
from curbline.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import bag
from tests.llm.texts import (
    sort_in_corpus_order,
    edge_case_documents,
    random_prose,
    read_sample_rows,
)

CHUNKS = st.sampled_from([b"a" * 17, b"ab" * 9, b"\0" * 20, b"\xff", b"b"])
STRINGS = st.lists(CHUNKS, max_size=14).map(lambda chunks: b"a" * 45 + b"".join(chunks))


def brute_force(rows, min_length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    seen = set()
    for doc_id, text in sort_in_corpus_order(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def assert_matches_brute_force(docs_df, rows, min_length):
    actual = remove_repeats(docs_df, min_length).collect()
    assert Counter(
        (
            row.doc_id,
            len((row.text or "").encode()),
            tuple(map(tuple, row.removed)),
            row.kept_bytes,
        )
        for row in actual
    ) == Counter(brute_force(rows, min_length))
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace") for row in actual
    )
    assert all(row.data == "own" for row in actual)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(STRINGS, min_size=1, max_size=8), st.integers(PERIOD, 45))
def test_sorted_buckets_form_suffix_array(strings, min_length):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "BUCKET_SUFFIXES", 16)
        sorter = SuffixSorter(strings)
        buckets = list(sorter.sorted_buckets(min_length))
    positions = np.divmod(
        np.concatenate([bucket.positions for bucket in buckets]), sorter.width
    )
    actual = [
        strings[row][offset:].ljust(sorter.width, b"\0")
        for row, offset in zip(*positions)
    ]
    assert actual == sorted(
        string[offset:].ljust(sorter.width, b"\0")
        for string in strings
        for offset in range(len(string) - min_length + 1)
    )
    prefix_differs = [
        prev[:min_length] != curr[:min_length] for prev, curr in pairwise(actual)
    ]
    assert np.concatenate([bucket.opens for bucket in buckets]).tolist() == [
        True,
        *prefix_differs,
    ]


def test_dedup_handles_edge_cases_and_length_boundaries(documents, draw):
    passage = "".join(draw.choices("abcdefgh ", k=300))
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"<{passage[100:200]}>",
        passage[:100] + passage[150:250],
        "x" * 100,
        "y" * 101,
        "z" * 200_000,
        "no more " * 14,
        f"é{passage[::-1]}é and è{passage[::-1]}è",
    ]
    uppercase = passage.upper()
    cross_document_rows = [
        (20, uppercase[:60]),
        (21, uppercase[60:120]),
        (22, uppercase[:120]),
    ]
    rows = [*edge_case_documents(draw), *enumerate(texts), *cross_document_rows]
    assert_matches_brute_force(documents(rows), rows, 100)


@pytest.mark.parametrize("sampled_one_in", [1, 10**6], ids=["foreseen", "unforeseen"])
def test_frequent_passages_match_brute_force(
    documents, draw, monkeypatch, sampled_one_in
):
    monkeypatch.setattr(anchors, "_SAMPLED_ONE_IN", sampled_one_in)
    monkeypatch.setattr(suffix_dedup, "BLOCK_PIECES", 50)
    passages = [random_prose(draw, n_words) for n_words in (4, 5, 6, 8, 12, 30)] + [
        "ab" * 15
    ]
    texts = [
        "".join(
            draw.choice([*passages, random_prose(draw, 2)])
            for _ in range(draw.randrange(7))
        )
        for _ in range(400)
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(rows), rows, 40)


def test_frequent_line_does_not_skew_anchors(frame, draw, monkeypatch):
    monkeypatch.setattr(anchors, "_SAMPLED_ONE_IN", 4)
    line = "All rights are reserved by whoever made up this very frequent line."
    rows = [
        (n, f"{random_prose(draw, 30)}{line}{random_prose(draw, 30)}".encode())
        for n in range(600)
    ]
    segments_df = anchors.build_anchored_segments(
        frame(rows, "doc_no long, data binary"), 100
    )
    assert max(bag(segments_df, "anchor").values()) < 60


def test_empty_input_returns_no_rows(documents):
    assert_matches_brute_force(documents([]), [], 100)


def test_suffix_dedup_job_matches_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert bag(runs.suffix_dedup(spark, small_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 100)
    )
