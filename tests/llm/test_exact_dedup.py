"""Test block-based exact deduplication against grouping directly by normalized text."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from curbline.llm import (
    drop_exact_copies,
    exact_dedup,
    mark_exact_copies,
    runs,
    runs_sql,
)
from tests.compare import assert_same_table, bag
from tests.llm.texts import sort_in_corpus_order, edge_case_documents, run_sql

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for row in sort_in_corpus_order(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return Counter(
        (*row, group[0][0], len(group), i == 0)
        for group in groups.values()
        for i, row in enumerate(group)
    )


def test_groups_edge_case_documents_by_normalized_text(documents, draw):
    whitespace_variants = [
        "a b",
        "a\t\r\n b",
        "a b ",
        " a b",
        "a\u00a0b",
        "A b",
        "a\x0b\x0cb",
        "a b\n",
    ]
    rows = [*edge_case_documents(draw), *enumerate(whitespace_variants)]
    marked_df = mark_exact_copies(documents(rows), block_chars=2**15)
    assert bag(marked_df, *RESULT_COLUMNS) == brute_force(rows)
    assert bag(marked_df, "doc_no", "name", "_salt") == {("own",) * 3: len(rows)}


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_do_not_merge_distinct_texts(documents, draw, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_bucket_of", lambda value: lit(7))
    monkeypatch.setattr(exact_dedup, "_SAMPLED_ONE_IN", 4)
    texts = [
        "".join(draw.choices(["ab", "ba", "a"], k=draw.randrange(8)))
        for _ in range(600)
    ]
    rows = list(enumerate(texts + ["abbaabba"] * 300))
    assert bag(
        mark_exact_copies(documents(rows), block_chars=2), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_removes_duplicates_and_preserves_schema(documents):
    docs_df = documents([(2, "x"), (2, "x"), (3, "x"), (None, "y"), (4, None), (5, "")])
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert bag(deduped_df, "doc_id", "text") == Counter(
        [(2, "x"), (None, "y"), (4, None)]
    )


def test_empty_input_returns_no_rows(documents):
    assert not bag(mark_exact_copies(documents([])), *RESULT_COLUMNS)


def test_run_matches_reference_sql(spark, medium_dir):
    expected = run_sql(runs_sql.EXACT_DEDUP_SQL, medium_dir)
    assert_same_table(runs.exact_dedup(spark, medium_dir).toArrow(), expected)
