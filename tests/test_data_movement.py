"""Tests for the geocoder's shuffles and storage layout, using synthetic streets and addresses."""

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from curbline import StreetIndex, geocode, geocode_single, parse_addresses
from curbline.analysis import exposure
from curbline.analysis.matches import match_rates
from curbline.geocoder.candidates import find_candidates
from curbline.geocoder.centroids import block_centroids
from curbline.geocoder.parse import address_key, with_packed_parts
from curbline.operators.lookup import Lookup
from curbline.schemas import STREET_SEGMENTS
from curbline.workspace import materialize
from tests.compare import assert_same_rows, bag, physical_plan
from tests.odd_rows import TEXTS, make_segment

EXACT = "150 Main St Easton OH 04501"


def test_only_edge_case_addresses_use_street_lookup(addresses, index, monkeypatch):
    original_join = Lookup.joined_to
    joined_addresses = set()

    def join_spy(lookup, df, *args, **kwargs):
        if "address" in df.columns:
            joined_addresses.update(text for (text,) in bag(df, "address"))
        return original_join(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "joined_to", join_spy)
    common_cases = {
        EXACT: "range",
        "250 Main St 04501": "street",
        "Main St 04501": "street",
    }
    edge_cases = {
        "150 Maix St 00002": "range",
        "20000 Main St 04501": "street",
        "70 Long Rd 04501": "range",
    }
    expected = common_cases | edge_cases | {"04501": "zip"}
    candidates_df = find_candidates(
        parse_addresses(addresses(*expected), index.suffixes), index
    )
    assert set(bag(candidates_df, "address", "precision")) >= set(expected.items())
    assert joined_addresses == set(edge_cases)


def test_candidates_match_with_and_without_centroid_broadcast(
    addresses, index, monkeypatch
):
    parsed_df = materialize(
        parse_addresses(addresses(*TEXTS, "16384 Main St 04501"), index.suffixes)
    )
    broadcast_result_df = find_candidates(parsed_df, index)
    monkeypatch.setattr(Lookup, "is_small", False)
    assert_same_rows(find_candidates(parsed_df, index), broadcast_result_df)


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    plan = physical_plan(df, "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_candidate_shuffle_omits_columns_derivable_from_key(addresses, index):
    shuffles = shuffled_columns(geocode(addresses(EXACT), index))
    (candidate_columns,) = [columns for columns in shuffles if "lat" in columns]
    assert not candidate_columns & {
        "street",
        "zip",
        "city",
        "state",
        "prenum",
        "number",
        "score",
    }


def test_results_are_sorted_by_zip_within_partition(addresses, index, configure):
    configure("spark.sql.shuffle.partitions", "1")
    texts = [
        f"{number} Main St {zip_code}"
        for number in (110, 120)
        for zip_code in ("04501", "00002")
    ]
    geocoded_rows = geocode_single(addresses(*texts), index).collect()
    assert [row.zip for row in geocoded_rows] == ["00002", "00002", "04501", "04501"]


def test_stored_keys_are_independent_of_packing_order(addresses, suffixes):
    keys_df = with_packed_parts(addresses(f"N{EXACT}"), suffixes).select(address_key())
    assert keys_df.first()[0] == sha256(b"N,150,EASTON,OH,04501,MAIN ST").digest()


def test_records_without_coordinates_skip_highway_join(addresses, index, monkeypatch):
    original_join = exposure.salted_join
    joined_ids = []

    def join_spy(df, *args):
        joined_ids.extend(bag(df, "id"))
        return original_join(df, *args)

    def line_proximity_stub(points_df, *_):
        metrics = {"nearest_m": lit(5.0), "length_m": lit(7.0)}
        return points_df.select("lat", "lon").dropna().withColumns(metrics)

    monkeypatch.setattr(exposure, "salted_join", join_spy)
    monkeypatch.setattr(exposure, "line_proximity", line_proximity_stub)
    result_df = exposure.highway_exposure(addresses(EXACT, "04501", None), index)
    unmatched = {(record_id, None, None, None): 1 for record_id in "12"}
    assert bag(result_df) == {("0", "range", 5.0, 7.0): 1} | unmatched
    assert joined_ids == [("0",)]


def test_only_zip_house_number_and_street_use_regexp_extract(addresses, suffixes):
    addresses_df = materialize(
        addresses("NW007 1/2 Elm Rd Easton OH", "7 Elm Rd \u00c9 O2")
    )
    parsed_df = parse_addresses(addresses_df, suffixes)
    assert physical_plan(parsed_df).count("regexp_extract(") == 3
    expected = {("NW", "007", "EASTON", "OH"): 1, (None, "7", "O2", None): 1}
    assert bag(parsed_df, "prenum", "number", "city", "state") == expected


def test_block_centroids_do_not_shuffle_street_value_counts(index):
    shuffles = shuffled_columns(block_centroids(index.sides))
    assert any("street" in columns for columns in shuffles)
    assert not any({"street", "value"} <= columns for columns in shuffles)


def test_match_rates_do_not_shuffle_address_text(addresses, index):
    records_df = addresses(EXACT, " ", "nowhere").withColumn("site", lit("north"))
    rates_df = match_rates(records_df, index)
    assert not any("address" in columns for columns in shuffled_columns(rates_df))
    assert set(bag(rates_df, "outcome")) == {("range",), ("no_address",), ("no_match",)}


def test_street_sides_are_colocated_and_sorted(frame, suffixes, configure, draw):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_segment(n, "Main St", (100 * n, 100 * n + 98))
        for n in draw.sample(range(30), 30)
    ]
    sides_df = StreetIndex.build(frame(rows * 2, STREET_SEGMENTS), suffixes).sides
    assert len(bag(sides_df.select(spark_partition_id()))) == 1
    assert [side.segment_id for side in sides_df.collect()] == list(range(30))


def test_large_lookup_is_pruned_to_join_keys_of_small_input(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    pruned_lookup = Lookup.of(spark.range(5000)).thinned_for(spark.range(7, 9), ["id"])
    assert bag(pruned_lookup.table) == {(7,): 1, (8,): 1}
