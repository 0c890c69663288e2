"""Test the MinHash similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from curbline.llm import drop_near_copies, jaccard, jaccard_join, minhash, runs
from curbline.llm.minhash import Banding, intersection_sizes, shingle_set
from tests.compare import bag
from tests.llm.texts import (
    sort_in_corpus_order,
    edge_case_documents,
    random_prose,
    read_sample_rows,
    extract_words,
)

RESULT_COLUMNS = ("doc_id", "class_id", "class_size", "n_links", "kept")


def extract_shingles(text):
    words = extract_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    rows = sort_in_corpus_order(rows)
    shingle_sets = [extract_shingles(text) for _, text in rows]
    roots, n_links = list(range(len(rows))), Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links.update([i, j])
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return Counter(
        (rows[i][0], rows[root][0], roots.count(root), n_links[i], i == root)
        for i, root in enumerate(roots)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = str(rng.random())[2:]
    return " ".join(words)


def test_banding_meets_theoretical_and_empirical_recall():
    assert Banding.for_recall(0.8, 0.9999) == Banding(n_bands=40, n_rows=7)
    banding = Banding.for_recall(0.8, 0.9)
    rng = np.random.default_rng(1)
    shingle_pools = rng.integers(0, 2**64, (3000, 50), np.uint64)
    is_candidate = [
        (banding.bands(pool[:45]) == banding.bands(pool[5:])).any()
        for pool in shingle_pools
    ]
    assert banding.recall_at(0.8) >= 0.9
    assert np.mean(is_candidate) == pytest.approx(banding.recall_at(0.8), abs=0.02)


def test_shingles_span_chunk_boundaries(draw, monkeypatch):
    text = random_prose(draw, 500)
    unchunked_shingles = shingle_set(text.encode(), 5)
    monkeypatch.setattr(minhash, "_SPLIT_BYTES", 9)
    assert shingle_set(text.encode(), 5).tolist() == unchunked_shingles.tolist()
    assert len(unchunked_shingles) == len(extract_shingles(text))


def test_intersection_sizes_count_rare_and_common_shingles(draw, monkeypatch):
    monkeypatch.setattr(minhash, "_COLUMNS_AT_ONCE", 7)
    shingle_sets = [
        {*draw.sample(range(30), 20), *draw.sample(range(400), 20)} for _ in range(50)
    ]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
    expected = [
        [len(left & right) for right in shingle_sets[20:]] for left in shingle_sets[:20]
    ]
    assert intersection_sizes(arrays, slice(0, 20), slice(20, 50)).tolist() == expected


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(documents, draw):
    words = random_prose(draw, 200).split()
    chain_words = random_prose(draw, 200).split()
    texts = [" ".join(words[:n_words]) for n_words in (104, 84, 67)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 64, 8)]
    texts += ["Two words", "two, WORDS!", "words two"]
    rows = [*edge_case_documents(draw), *enumerate(texts)]
    joined_df = jaccard_join(documents(rows))
    assert bag(joined_df, *RESULT_COLUMNS) == brute_force(rows)
    assert bag(joined_df, "node", "first") == {("own", "own"): len(rows)}


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_when_large_groups_are_split(documents, draw, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 15)
    monkeypatch.setattr(jaccard, "CROWD", 20)
    original = random_prose(draw, 150)
    footer = random_prose(draw, 80)
    texts = [apply_random_edits(draw, original, draw.randrange(5)) for _ in range(200)]
    texts += [f"{random_prose(draw, draw.randrange(30))} {footer}" for _ in range(100)]
    rows = list(enumerate(draw.sample(texts, len(texts))))
    assert bag(jaccard_join(documents(rows)), *RESULT_COLUMNS) == brute_force(rows)


def test_empty_blocks_and_bridged_groups_do_not_double_count_links(
    documents, draw, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 150)
    # Each pair is assigned two blocks, and some pairs leave one block empty.
    originals = [random_prose(draw, 100) for _ in range(20)]
    texts = [*originals, *(f"{text} more" for text in originals)]
    # Add two multi-block groups and a bridge document that is linked to both.
    words = random_prose(draw, 120).split()
    left, bridge, right = (" ".join(words[start : start + 100]) for start in (0, 9, 18))
    texts += [bridge, *(f"{text} {n}" for text in (left, right) for n in range(20))]
    rows = list(enumerate(texts))
    assert bag(jaccard_join(documents(rows)), *RESULT_COLUMNS) == brute_force(rows)


def test_pruning_skips_most_tiles_and_preserves_connectivity(
    documents, draw, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 10)
    monkeypatch.setattr(jaccard, "CROWD", 20)
    assignment_counts = []
    original_tile_links = jaccard._tile_links

    def tile_links_spy(assigned_df, threshold):
        assignment_counts.append(assigned_df.selectExpr("sum(size(tiles))").first()[0])
        return original_tile_links(assigned_df, threshold)

    monkeypatch.setattr(jaccard, "_tile_links", tile_links_spy)
    original = random_prose(draw, 200)
    texts = [original, *(apply_random_edits(draw, original, 3) for _ in range(600))]
    # Add texts linked to only one variant, and others just below the similarity threshold.
    texts += [apply_random_edits(draw, variant, 3) for variant in texts[1:6]]
    texts += [apply_random_edits(draw, original, 7) for _ in range(5)]
    rows = list(enumerate(draw.sample(texts, len(texts))))
    expected = Counter(
        (doc_id,) for doc_id, *_, is_kept in brute_force(rows) if is_kept
    )
    assert bag(drop_near_copies(documents(rows)), "doc_id") == expected
    assert sum(assignment_counts) < len(rows) ** 2 / jaccard.BLOCK_NODES / 2


def test_keeps_one_document_per_cluster(documents, draw):
    text = random_prose(draw, 100)
    docs_df = documents(
        [
            (3, text),
            (2, f"{text} more"),
            (4, random_prose(draw, 100)),
            (5, None),
            (6, None),
        ]
    )
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(bag(deduped_df, "doc_id").elements()) == [(2,), (4,), (5,), (6,)]


def test_empty_input_returns_no_rows(documents):
    assert not bag(jaccard_join(documents([])), *RESULT_COLUMNS)


def test_run_matches_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert bag(
        runs.near_duplicate_clusters(spark, small_dir), *RESULT_COLUMNS
    ) == brute_force(rows)
