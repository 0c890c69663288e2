"""Test lookup table balance and stability, shard assignment and sharded writes."""

from collections import Counter

import pytest

from curbline.llm import assign_shards, runs, write_shards
from curbline.llm.sharding import TABLE_SIZE, build_lookup_table
from tests.compare import bag, physical_plan
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_documents, read_sample_rows


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(range(64)))
    assert set(slot_counts.values()) == {TABLE_SIZE // 64, TABLE_SIZE // 64 + 1}
    assert build_lookup_table([3, 1, 2], 7) == build_lookup_table([1, 2, 3, 3], 7)


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("n_shards", "table_size"), [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(n_shards, table_size):
    with pytest.raises(ValueError, match="table size"):
        build_lookup_table(range(n_shards), table_size)


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_shards_edge_case_documents_by_key_without_shuffle(documents, draw, key):
    rows = edge_case_documents(draw)
    lookup_table = build_lookup_table(range(5), 101)
    assigned_df = assign_shards(documents(rows), range(5), key, 101)
    assignments = bag(assigned_df, key, "slot", "shard")
    assert bag(assigned_df, "doc_id", "text") == Counter(rows)
    assert len(assignments) == len({value for value, _, _ in assignments})
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)
    assert not any(
        operator in physical_plan(assigned_df)
        for operator in ("hashpartitioning", "Python")
    )


def test_hot_key_is_written_by_multiple_tasks(frame, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assigned_df = assign_shards(
        frame([(n, "hot") for n in range(400)], DOCUMENTS_SCHEMA), range(4), "text"
    )
    assert bag(write_shards(assigned_df, f"{tmp_path}/out")) == bag(assigned_df)
    (shard_dir,) = (tmp_path / "out").glob("shard=*")
    assert len(list(shard_dir.glob("*.parquet"))) > 4


def test_empty_input_returns_no_rows(frame, tmp_path):
    written_df = write_shards(
        assign_shards(frame([], DOCUMENTS_SCHEMA), range(4)), f"{tmp_path}/out"
    )
    assert not bag(written_df, "doc_id", "slot", "shard")


def test_run_writes_each_document_exactly_once(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = Counter((doc_id, len(text.encode())) for doc_id, text in rows)
    assert bag(runs.sharding(spark, small_dir), "doc_id", "n_bytes") == expected
