"""Tests for streaming job crash recovery and late-arriving data, using synthetic input."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from curbline import geocode_single, schemas
from curbline.streaming import monitors
from curbline.streaming.geocoding import CurrentLocations, FileGeocoder
from curbline.streaming.monitors import MatchRateMonitor, ReplyHealthMonitor
from curbline.streaming.queue import AddressQueue
from tests.compare import bag
from tests.odd_rows import HEADER, day

ELM, OAK = "7 Elm Rd 04501", "50 Oak Ave 04501"


@pytest.fixture
def run_with_crash(spark, frame, tmp_path):
    """Run a job on two batches, crashing after the first is written but before it is committed."""

    def run(job_class, job_args, schema, first_batch, second_batch):
        def create_job():
            return job_class(spark, str(tmp_path / "job"), *job_args)

        def store_and_crash(batch, batch_id):
            create_job().store(batch, batch_id)
            raise OSError("a made-up crash")

        input_dir = str(tmp_path / "inbox")
        frame(first_batch, schema).coalesce(1).write.parquet(input_dir)
        stream = spark.readStream.schema(schema).parquet(input_dir)
        crashing_job = create_job()
        crashing_job.store = store_and_crash
        with pytest.raises(StreamingQueryException, match="a made-up crash"):
            crashing_job.start(stream).awaitTermination()
        frame(second_batch, schema).coalesce(1).write.parquet(input_dir, mode="append")
        restarted_job = create_job()
        restarted_job.start(stream).awaitTermination()
        return restarted_job

    return run


def test_each_file_is_geocoded_once(run_with_crash, index):
    text = f"{HEADER}\na,{ELM},north\nshort\n"
    first = [(1, day(0), text), (2, day(0), '"cut')]
    second = [(3, day(1), text)]
    job = run_with_crash(FileGeocoder, [index], schemas.ADDRESS_FILES, first, second)
    assert bag(job.read(), "file_id", "street") == Counter(
        [(1, "ELM RD"), (3, "ELM RD")]
    )
    assert bag(job.quarantine.read(), "file_id", "problem") == Counter(
        [(1, "malformed_record"), (2, "bad_quoting"), (3, "malformed_record")]
    )


def test_late_upsert_does_not_restore_deleted_record(run_with_crash, index):
    first = [(1, "a", "delete", None, day(5)), (2, "b", "upsert", ELM, day(5))]
    second = [(3, "a", "upsert", ELM, day(4)), (4, "b", "upsert", OAK, day(5)), *first]
    job = run_with_crash(
        CurrentLocations, [index], schemas.ADDRESS_CHANGES, first, second
    )
    assert bag(job.read(), "id", "change_id", "precision") == {("b", 4, "range"): 1}


def test_late_record_is_counted_once_on_its_event_date(run_with_crash, index):
    first = [
        ("a", OAK, None, day(0)),
        ("b", "", None, day(0.9)),
        ("c", ELM, "x", day(366)),
    ]
    second = [("d", "04501", None, day(0.5)), ("e", ELM, None, None), first[0]]
    job = run_with_crash(MatchRateMonitor, [index], schemas.ADDRESSES, first, second)
    assert bag(job.read()) == Counter(
        [(date(2024, 1, 1), None, 4, 1, 2, 0.5), (date(2025, 1, 1), "x", 1, 0, 1, 1.0)]
    )


def test_address_is_queued_in_batch_where_first_seen(run_with_crash, frame):
    log = frame(
        [(1, "done", "[]", day(0)), (2, "failed", "", day(0))], schemas.GEOCODER_REPLIES
    )
    first, second = (
        [("id", text, "site", None) for text in texts]
        for texts in (
            ["Done", "failed", "elm rd", "ELM RD", None],
            ["Elm, Rd.", "new", "?"],
        )
    )
    job = run_with_crash(AddressQueue, [log], schemas.ADDRESSES, first, second)
    assert bag(job.queue.read_parts([0, 1])) == Counter(
        [("FAILED", 0), ("ELM RD", 0), ("NEW", 1)]
    )


def test_duplicate_call_record_is_counted_once(run_with_crash):
    first = [(1, "a", "[]", day(0)), (2, None, "[{}]", day(300))]
    second = [first[0], (3, "a", "oops", day(0.25))]
    job = run_with_crash(
        ReplyHealthMonitor, [], schemas.GEOCODER_REPLIES, first, second
    )
    periods = job.read().orderBy("period_start").drop("period_start").collect()
    early_periods = [(1, 1, 0, 0.0), *[(2, 1, 1, 0.5)] * 3, (1, 0, 1, 1.0)]
    assert list(map(tuple, periods)) == early_periods + [(1, 0, 0, 0.0)] * 4


def test_batch_is_counted_without_pre_aggregation(
    spark, frame, index, tmp_path, monkeypatch
):
    geocode_inputs = []

    def spy_geocode(df, street_index):
        geocode_inputs.append(bag(df))
        return geocode_single(df, street_index)

    monkeypatch.setattr(monitors, "geocode_single", spy_geocode)
    job = MatchRateMonitor(spark, str(tmp_path), index)
    records = [("id", text, "site", day(1)) for text in (ELM, ELM, OAK, None)]
    batch = job.prepare(frame(records, schemas.ADDRESSES))
    job.store(batch, 0)
    assert geocode_inputs == [bag(batch)]
    assert bag(job.read(), "n_rows", "n_blank", "n_matched") == {(4, 1, 3): 1}
