"""Test reruns, restarts and replays of stateful jobs on synthetic records."""

from collections import Counter
from datetime import date

import pytest

from curbline import geocode
from curbline.jobs import match_cache
from curbline.jobs.match_cache import MonthlyGeocoder, summarize_cache_usage
from curbline.jobs.reply_cache import ReplyCache
from curbline.jobs.resume import ResumableRun
from curbline.schemas import (
    ADDRESS_CHANGES,
    ADDRESSES,
    GEOCODER_REPLIES,
    STREET_SEGMENTS,
)
from curbline.sources.keyed import KeyedTable
from tests.compare import assert_same_rows, bag
from tests.odd_rows import SEGMENTS, TEXTS, day

ELM, OAK = "7 Elm Rd 04501", "50 Oak Ave 04501"

CHANGE_FEED = [
    (1, "0", "upsert", "moved", day(2)),
    (2, "0", "upsert", "late and overtaken", day(1)),
    (3, "1", "upsert", "deleted at the same instant", day(1)),
    (4, "1", "delete", None, day(1)),
    (5, "new", "upsert", None, day(1)),
    (6, "unknown", "delete", None, day(1)),
    (7, "2", "Delete", None, day(1)),
    (8, "2", None, "no operation", day(1)),
]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_restart_processes_only_pending_units(addresses, index, tmp_path):
    df = addresses(*TEXTS)
    (first_unit,) = ResumableRun(df, str(tmp_path), n_units=2).run(index, max_units=1)
    completed_mtimes = get_file_mtimes(tmp_path)
    # Simulate the partial output left by a crash while writing the other unit.
    partial_dir = tmp_path / "output" / f"_part={1 - first_unit}"
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_text("cut off")

    restarted = ResumableRun(df, str(tmp_path), n_units=2)
    assert 0 < len(bag(restarted.result(), "id")) < len(TEXTS)
    assert restarted.run(index) == [1 - first_unit]
    assert restarted.run(index) == []
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(restarted.result(), geocode(df, index).drop("error"))


def test_cache_persists_across_runs(spark, frame, index, tmp_path):
    def run(texts, timestamp):
        records = frame([("id", text, "site", timestamp) for text in texts], ADDRESSES)
        return MonthlyGeocoder(spark, str(tmp_path), index).run(records)

    run([OAK, "50 oak avenue, 04501", "n/a", None], day(30.99))
    cache_mtimes = get_file_mtimes(tmp_path / "cache")
    run([OAK, "N/A"], day(31))
    assert get_file_mtimes(tmp_path / "cache") == cache_mtimes
    result = run([ELM], day(31))
    expected = [(date(2024, 1, 1), 3, 2, 2, 2), (date(2024, 2, 1), 3, 3, 1, 2)]
    assert bag(summarize_cache_usage(result)) == Counter(expected)


def test_late_rows_are_appended_and_replays_are_idempotent(
    spark, frame, index, tmp_path
):
    on_time = frame([(str(n), ELM, "site", day(n % 30)) for n in range(100)], ADDRESSES)
    late = frame([("late", ELM, "site", day(3))], ADDRESSES)
    geocoder = MonthlyGeocoder(spark, str(tmp_path), index)
    row_counts = [
        geocoder.run(records).count() for records in (on_time, late, late, on_time)
    ]
    assert row_counts == [100, 101, 101, 101]
    assert [geocoder.run(late, delivery=7).count() for _ in range(2)] == [102, 102]


def test_each_month_geocodes_only_cache_misses(
    spark, frame, index, tmp_path, monkeypatch
):
    original_find = match_cache.find_candidates
    lookups = []

    def find_candidates_spy(parsed, street_index):
        lookups.append(
            sorted(street for (street,) in parsed.select("street").collect())
        )
        return original_find(parsed, street_index)

    monkeypatch.setattr(match_cache, "find_candidates", find_candidates_spy)
    events = [
        (OAK, day(70)),
        (ELM, day(70)),
        (OAK, day(40)),
        (ELM, day(40)),
        (ELM.lower(), None),
    ]
    records = frame(
        [("id", text, "site", timestamp) for text, timestamp in events], ADDRESSES
    )
    cache_usage = summarize_cache_usage(
        MonthlyGeocoder(spark, str(tmp_path), index).run(records)
    )
    assert lookups == [["ELM RD"], ["OAK AVE"]]
    expected = {None: 1, date(2024, 2, 1): 1, date(2024, 3, 1): 0}
    assert dict(cache_usage.select("batch_month", "n_new_keys").collect()) == expected


def test_failures_do_not_overwrite_cached_replies(spark, frame, tmp_path):
    newer = [(3, "ELM RD", '[{"error": "down"}]', day(3)), (4, "Oak Ave", "[]", day(4))]
    older = [
        (1, "Elm Rd.", '[{"lat": 1}]', day(1)),
        (2, "oak ave", '[{"lat": 2}]', day(2)),
    ]
    cache = ReplyCache(spark, str(tmp_path))
    for batch in (newer, older, newer):
        cache.merge(frame(batch, GEOCODER_REPLIES))
    assert bag(cache.read(), "clean", "call_id") == Counter(
        [("ELM RD", 1), ("OAK AVE", 4)]
    )
    assert cache.stored.edition == 2


def test_snapshot_compaction_preserves_all_table_versions(spark, frame, tmp_path):
    updates = [[("a", 1), (None, 1)], [("a", 2)], [(None, 3), ("b", 3)]]
    update_dfs = [frame(update, "key string, version int") for update in updates]
    table = KeyedTable(
        spark,
        str(tmp_path),
        update_dfs[0].schema,
        ["key"],
        ["version"],
        updates_per_snapshot=2,
    )
    for update in update_dfs:
        table.merge(update)
    assert any((tmp_path / "snapshots").iterdir())
    for version in (1, 2, 3):
        assert bag(table.read(version)) == Counter(
            dict(sum(updates[:version], [])).items()
        )


def test_merge_reads_and_rewrites_only_affected_bucket(spark, frame, tmp_path):
    schema = "key long, version int"
    df = frame([(key, 0) for key in range(200)], schema)
    table = KeyedTable(
        spark,
        str(tmp_path),
        df.schema,
        ["key"],
        ["version"],
        updates_per_snapshot=2,
        n_buckets=5,
    )
    table.start(df)
    table.merge(frame([(7, 1)], schema))
    (bucket_dir,) = tmp_path.glob("updates/*/_bucket=*")
    other_files = [
        path for path in tmp_path.rglob("part-*") if path.parent.name != bucket_dir.name
    ]
    backups = {path: path.read_bytes() for path in other_files}
    for path in other_files:
        path.write_text("damaged on purpose, so that reading it would fail")

    reopened = KeyedTable(spark, str(tmp_path), df.schema, ["key"], ["version"], 2)
    reopened.merge(frame([(7, 2)], "key int, version int"))
    assert [path.name for path in tmp_path.glob("snapshots/_part=2/_bucket=*")] == [
        bucket_dir.name
    ]
    for path, content in backups.items():
        path.write_bytes(content)
    assert bag(reopened.read()) == Counter((key, 2 * (key == 7)) for key in range(200))


def test_addresses_on_same_street_share_work_unit(addresses, tmp_path):
    df = addresses(
        *[f"{n} {street} 04501" for n in range(20) for street in ("Elm Rd", "ELM")]
    )
    assert len(ResumableRun(df, str(tmp_path), n_units=3).pending()) == 1
