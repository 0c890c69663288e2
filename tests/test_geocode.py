"""Test the geocoder on a synthetic town against hand-computed results."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import format_string, lit, spark_partition_id

from curbline import StreetIndex, geocode, geocode_single, parse_addresses
from curbline.geocoder import geocode as geocoding
from curbline.geocoder import street_names
from curbline.geocoder.candidates import find_candidates
from curbline.schemas import MATCH_COLUMNS
from tests.compare import assert_same_rows, bag, physical_plan
from tests.odd_rows import TEXTS

EXACT = "150 Main St Easton OH 04501"
TIED = "50 Oak Ave Easton OH 04501"
WEAKLY_TIED = "Maix St Easton OH"

# Case name -> (address, expected matches as (precision, segment, street, score)).
CASES = {
    "every part agrees": (EXACT, [("range", -1, "MAIN ST", 1.0)]),
    "a town stands in for the zip": (
        "150 Main St Easton KY",
        [("range", -10, "MAIN ST", 0.8)],
    ),
    "overlapping sides tie": (
        TIED,
        [("range", -5, "OAK AVE", 1.0), ("range", -4, "OAK AVE", 1.0)],
    ),
    "a typo costs points": (
        "150 Maix St Easton OH 04501",
        [("range", -1, "MAIN ST", 0.9428)],
    ),
    "a known street is never corrected": (
        "950 Main St 04501",
        [("street", None, "MAIN ST", 0.6)],
    ),
    "a zip bounds the search": (
        "350 Main St Easton OH 04501",
        [("street", None, "MAIN ST", 0.7)],
    ),
    "odd numbers need an odd side": (
        "51 Oak Ave 04501",
        [("street", None, "OAK AVE", 0.6)],
    ),
    "a typo may fit two streets": (
        WEAKLY_TIED,
        [("street", None, "MAIN ST", 0.4428), ("street", None, "MAIR ST", 0.4428)],
    ),
    "swapped letters are two edits": (
        "150 Mian St Easton OH 04501",
        [("zip", None, None, 0.3)],
    ),
    "an unknown zip leaves the town": (
        "150 Main St Easton OH 99999",
        [("city", None, None, 0.1)],
    ),
    "a side needs no zip": ("4 Pine Rd Easton OH", [("range", -11, "PINE RD", 0.8)]),
    "unusable segments don't count": ("4 Lost Rd 04501", [("zip", None, None, 0.2)]),
    "nothing fits": ("1 Main St Weston OH", [(None, None, None, None)]),
}

LONGITUDES = {
    "100 Main St 04501": -80.0,
    "W201 1/2 Main St 04501": -79.0,
    "320 Main St 04502": -79.2,
    "7 Elm Rd 04501": -79.5,
    "200000000 Long Rd 04501": -79.75,
}


@pytest.fixture(scope="module")
def matches(addresses, index):
    texts = [text for text, _ in CASES.values()] + list(LONGITUDES)
    matches_by_address = defaultdict(list)
    for row in geocode(addresses(*texts), index, details=True).collect():
        matches_by_address[row.address].append(row)
    return matches_by_address


@pytest.mark.parametrize("case", CASES)
def test_best_matches(matches, case):
    text, expected = CASES[case]
    actual = [
        (row.precision, row.segment_id, row.street, row.score) for row in matches[text]
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("text", LONGITUDES)
def test_interpolates_coordinates_along_street_side(matches, text):
    (match,) = matches[text]
    assert (match.lat, match.lon) == pytest.approx((40.0, LONGITUDES[text]))


def test_preserves_leading_zeros_and_house_number_prefix(matches):
    (match,) = matches["W201 1/2 Main St 04501"]
    assert (match.zip, match.fips_county) == ("04501", "09001")
    assert (match.prenum, match.number) == ("W", "201")


def test_unmatched_rows_appear_once_with_match_status(addresses, index):
    df = addresses(TIED, WEAKLY_TIED, "n/a", "?", None, "150 Main St Easton OH")
    result = geocode(df, index, min_score=0.8)
    assert bag(result, "id", "match_status", "score") == {
        ("0", "matched", 1.0): 2,
        ("1", "below_threshold", None): 1,
        ("2", "no_match", None): 1,
        ("3", "no_address", None): 1,
        ("4", "no_address", None): 1,
        ("5", "matched", 0.8): 1,
    }


def test_unmatched_rows_can_be_dropped(addresses, index):
    df = addresses(EXACT, WEAKLY_TIED, "n/a", None)
    assert bag(geocode(df, index, min_score=0.5, keep_unmatched=False), "id") == {
        ("0",): 1
    }


def test_geocode_single_returns_first_tied_match(addresses, index):
    result = geocode_single(addresses(TIED, WEAKLY_TIED, None), index)
    assert bag(result, "segment_id", "street", "n_ties") == Counter(
        [(-5, "OAK AVE", 2), (None, "MAIN ST", 2), (None, None, 0)]
    )


def test_preserves_input_columns_and_avoids_python_udfs(frame, index):
    schema = "`visit.no` int, Address string, n_ties string, is_first int, n_rows int, block int"
    df = frame([(1, EXACT, "mine", 2, 3, 4)], schema)
    result = geocode(df, index)
    assert result.columns == [*df.columns, *MATCH_COLUMNS, "error", "match_status"]
    assert "Python" not in physical_plan(result)
    assert result.first()[:7] == (1, EXACT, "mine", 2, 3, 4, "MAIN ST")


@pytest.mark.parametrize(
    ("schema", "min_score", "complaint"),
    [
        ("id string", 0, "lacks the columns: address"),
        ("address string, ZIP string, score int", 0, "result columns: ZIP, score"),
        ("address string", 1.5, "between 0 and 1"),
        ("address string", float("nan"), "between 0 and 1"),
    ],
)
def test_rejects_invalid_input_before_accessing_index(
    frame, schema, min_score, complaint
):
    with pytest.raises(ValueError, match=complaint):
        geocode(frame([], schema), None, min_score=min_score)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("text", [TIED, None])
def test_duplicate_addresses_are_spread_across_partitions(spark, index, text):
    df = spark.range(800, numPartitions=1).select(
        lit(text).cast("string").alias("address")
    )
    partition_sizes = bag(geocode(df, index).select(spark_partition_id()))
    assert partition_sizes.total() == (1600 if text else 800)
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("street", ["Main St", "Unheard Of Ave"])
def test_address_variants_are_spread_across_partitions(spark, index, configure, street):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    text = format_string(f"150 {street} Flat %d Easton OH 04501", "id").alias("address")
    parsed = parse_addresses(
        spark.range(800, numPartitions=8).select(text), index.suffixes
    )
    partition_sizes = bag(find_candidates(parsed, index).select(spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_task_retries_do_not_change_results(addresses, index):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise OSError("a made-up loss of the executor")

    df = addresses(*TEXTS)
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert_same_rows(geocode(flaky_df, index), geocode(df, index))


def test_index_save_load_round_trip(spark, index, tmp_path):
    index.save(str(tmp_path))
    loaded = StreetIndex.load(spark, str(tmp_path))
    assert_same_rows(loaded.sides, index.sides)
    assert_same_rows(loaded.centroids, index.centroids)
    assert_same_rows(loaded.suffixes.table, index.suffixes.table)


def test_single_state_batch_prunes_index_partitions(spark, addresses, index, tmp_path):
    index.save(str(tmp_path))
    all_addresses = addresses(*TEXTS)
    loaded = StreetIndex.load(spark, str(tmp_path))
    assert_same_rows(geocode(all_addresses, loaded), geocode(all_addresses, index))

    for path in tmp_path.glob("*/state_key=OH/part-*"):
        path.write_text("damaged on purpose, so that reading it would fail")
    batch = addresses("150 Main St Easton KY", "150 Maix St 00002")
    result = geocode(batch, StreetIndex.load(spark, str(tmp_path)))
    assert re.search(
        r"PartitionFilters: \[[^]]*state_key#\d+ = KY", physical_plan(result)
    )
    assert_same_rows(result, geocode(batch, index))


def test_deduplicates_parsed_addresses_before_matching(addresses, index, monkeypatch):
    lookups = []

    def find_candidates_spy(parsed, street_index):
        lookups.extend(bag(parsed, "number", "street").elements())
        return find_candidates(parsed, street_index)

    monkeypatch.setattr(geocoding, "find_candidates", find_candidates_spy)
    variants = addresses("7 Elm Rd 04501", "7 ELM ROAD, 04501", " 7 elm rd. 04501-1234")
    assert bag(geocode(variants, index), "street") == {("ELM RD",): 3}
    assert lookups == [("7", "ELM RD")]


def test_fuzzy_matching_searches_only_blocks_with_typos(addresses, index, monkeypatch):
    original_pairs = street_names.one_edit_pairs
    searched_blocks = set()

    def one_edit_pairs_spy(names, candidates, *columns):
        searched_blocks.update(bag(candidates, "block"))
        return original_pairs(names, candidates, *columns)

    monkeypatch.setattr(street_names, "one_edit_pairs", one_edit_pairs_spy)
    geocode(addresses("350 Maix St 04502", EXACT, "00003"), index)
    assert searched_blocks == {("04502",)}


def test_match_join_reuses_ranking_shuffle(addresses, index):
    plan = physical_plan(geocode(addresses(EXACT, TIED), index))
    # One shuffle each for the searches, places, candidates and input rows.
    assert plan.count("Exchange hashpartitioning") == 4


def test_input_columns_do_not_collide_with_parser_internals(addresses, index):
    df = addresses(EXACT).withColumns(
        {"_rest": lit(1), "row": lit(2), "n_rows": lit(3)}
    )
    assert bag(geocode(df, index), "_rest", "row", "n_rows", "score") == {
        (1, 2, 3, 1.0): 1
    }


def test_nearby_house_numbers_are_matched_in_one_partition(addresses, index, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [f"{number} Main St Easton OH 04501" for number in range(100, 1000, 75)]
    candidates = find_candidates(
        parse_addresses(addresses(*texts), index.suffixes), index
    )
    assert len(bag(candidates.select(spark_partition_id()))) == 1
