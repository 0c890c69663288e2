"""Test the prefix-filtered join against a brute-force sliding-window search."""

from collections import Counter, defaultdict

import pytest

from curbline.llm import (
    decontamination,
    drop_contaminated,
    find_contamination,
    runs,
    runs_sql,
)
from tests.compare import assert_same_table, bag, physical_plan
from tests.llm.texts import edge_case_documents, random_prose, run_sql, extract_words

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(rows, items, size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[tuple(words[start : start + size])] |= {item_id}
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = extract_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids))
        ), is_contaminated


def assert_matches_brute_force(docs_df, benchmark_df, rows, items, size=13):
    actual = find_contamination(docs_df, benchmark_df, size).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    ) == Counter(brute_force(rows, items, size))
    assert all(row.words == "own" for row in actual)


def test_matches_brute_force_on_edge_cases_and_threshold_boundaries(
    documents, frame, draw
):
    item_words = random_prose(draw, 20).split()
    edge_cases = edge_case_documents(draw)
    ngram = " ".join(item_words[:13])
    texts = [
        " ".join(item_words[:12]),
        ngram,
        "_".join(item_words).replace("a", "A"),
        ngram.replace("é", "É"),
        f"{ngram} {random_prose(draw, 247)}",
        f"{random_prose(draw, 248)} {ngram}",
        "Yes; one two, yes",
        "two",
    ]
    items = [
        (2, " ".join(item_words)),
        (2, " ".join(item_words)),
        (10, ngram),
        (3, "YES"),
        (4, "one two"),
    ]
    items += [
        (5, None),
        (6, "?"),
        (None, edge_cases[5][1]),
        (7, edge_cases[-1][1][-300:]),
    ]
    rows = [*edge_cases, *enumerate(texts)]
    assert_matches_brute_force(
        documents(rows), frame(items, BENCHMARK_SCHEMA), rows, items
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_frequent_shingles_and_saturated_filter(
    documents, frame, draw, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_SLOTS", 3)

    def generate_text(min_words, max_words):
        return " ".join(draw.choices("abcd", k=draw.randint(min_words, max_words)))

    rows = [(n, generate_text(0, 40)) for n in range(200)]
    items = [(n, generate_text(2, 9)) for n in range(15)]
    assert_matches_brute_force(
        documents(rows), frame(items, BENCHMARK_SCHEMA), rows, items, size=5
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_documents_or_benchmark(documents, frame, rows, items):
    assert_matches_brute_force(
        documents(rows), frame(items, BENCHMARK_SCHEMA), rows, items
    )


def test_drops_only_contaminated_documents(documents, frame, draw):
    docs_df = documents(
        [(1, "the key"), (2, f"the key {random_prose(draw, 39)}"), (3, None)]
    )
    filtered_df = drop_contaminated(docs_df, frame([(1, "The key!")], BENCHMARK_SCHEMA))
    assert filtered_df.dtypes == docs_df.dtypes
    assert bag(filtered_df, "doc_id", "contaminated") == Counter(
        [(2, "own"), (3, "own")]
    )


def test_run_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result_df = runs.decontamination(spark, medium_dir)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    assert_same_table(
        result_df.toArrow(), run_sql(runs_sql.DECONTAMINATION_SQL, medium_dir)
    )


def test_word_boundaries_match_reference_pattern(documents):
    texts = [
        f"{char}A{char}{char}z{char}"
        for char in map(chr, [*range(600), 0x2028, 0x1F600])
    ]
    tokenized_df = documents(enumerate([*texts, "", None])).select(
        "text", decontamination.tokenize_words()
    )
    assert all(words == extract_words(text) for text, words in tokenized_df.collect())
