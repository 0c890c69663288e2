"""Test reports and corrections against hand-computed results for a synthetic equatorial town."""

from collections import Counter
from hashlib import sha256
from math import pi

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbline.analysis.corrections import suggest_suffixes
from curbline.dataset import TABLES
from curbline.geocoder.parse import parse_addresses
from curbline.geocoder.sides import street_sides
from curbline.plans import addresses as address_runs
from curbline.plans import reports, streets, updates
from curbline.schemas import STREET_SEGMENTS
from tests.compare import bag
from tests.conftest import as_records
from tests.odd_rows import SUFFIXES, day, make_segment

METRES_PER_DEGREE = 6_371_000 * pi / 180


def make_equator_segment(segment_id, street, even, lons, **overrides):
    """Build a segment on the equator, where distance is proportional to longitude difference."""
    endpoints = {"lat_from": 0.0, "lat_to": 0.0, "lon_from": lons[0], "lon_to": lons[1]}
    return make_segment(segment_id, street, even, **endpoints, **overrides)


# The midpoints in 04501 are 0.5, 3.5, 5.5 and 6.5, so the ZIP centroid is at 4 and Main St's at 2.
SEGMENTS = [
    make_equator_segment(1, "Main St", (0, 100), (0.0, 1.0)),
    make_equator_segment(2, "Main St", (300, 200), (3.0, 4.0)),
    make_equator_segment(3, "Oak Ave", (0, 100), (5.0, 6.0)),
    make_equator_segment(4, "Oak Ave", (0, 100), (6.0, 7.0), fips_county="09003"),
    make_equator_segment(5, "Elm Rd", (0, 98), (10.0, 11.0), zip="04502"),
    make_equator_segment(6, "Elm Rd", (100, 198), (11.0, 12.0), zip="04502"),
    make_equator_segment(
        7,
        "Coast Hwy",
        (0, 100),
        (20.0, 21.0),
        zip="00002",
        state="KY",
        fips_county=None,
    ),
]
HOUSE = "50 Main St Easton OH 04501"  # range at 0.5, score 1
NO_ZIP = "0 Main St Easton OH"  # range at 0, score 0.8
IN_GAP = "150 Main St Easton OH 04501"  # street at 2, score 0.7
TIED = "50 Oak Ave 04501"  # ranges at 5.5 and 6.5, score 0.9
WRONG_ZIP = "0 Elm Rd Easton OH 04501"  # zip at 4, score 0.3
UNKNOWN_ZIP = "0 Elm Rd Easton OH 99999"  # city at 38 / 6, score 0.1
COAST = "50 Coast Hwy Easton KY 00002"  # range at 20.5, score 1
RECORDS = [
    *[("a", HOUSE, "north")] * 2,
    ("b", TIED, "north"),
    ("c", WRONG_ZIP, "north"),
    ("d", None, "north"),
    *[("e", IN_GAP, None)] * 2,
    ("f", NO_ZIP, None),
    ("g", "nowhere", None),
    ("a", COAST, "south"),
    ("h", UNKNOWN_ZIP, "south"),
]
ADDRESS_CHANGES = [
    (5, "a", "upsert", HOUSE, day(1)),
    (1, "a", "upsert", HOUSE.lower(), day(2)),
    (2, "a", "upsert", "overtaken at the same instant", day(3)),
    (3, "a", "upsert", TIED, day(3)),
    (4, "a", "delete", None, day(4)),
    (6, "a", "upsert", TIED, day(5)),
    (7, "a", "move", COAST, day(6)),
    (8, "b", "upsert", None, day(1)),
    (9, "b", "upsert", "?", day(2)),
]
SEGMENT_CHANGES = [
    {"op": "upsert", **make_equator_segment(8, "Main St", (102, 198), (1.0, 2.0))},
    {
        "op": "upsert",
        **make_equator_segment(3, "Oak Ave", (0, 100), (5.0, 6.0), fips_county="09005"),
    },
    {"op": "delete", "segment_id": 7},
    {"op": "DELETE", "segment_id": 1},
]
ROWS = {
    "addresses": [(*record, day(0)) for record in RECORDS],
    "address_changes": ADDRESS_CHANGES * 2,
    "street_segments": SEGMENTS,
    "segment_changes": [
        change | {"change_id": n, "changed_at": day(9)}
        for n, change in enumerate(SEGMENT_CHANGES)
    ],
    "street_suffixes": [*SUFFIXES.items(), ("HWY", "HWY")],
}


@pytest.fixture(scope="module")
def check(spark, small_dir, tmp_path_factory):
    """Return a helper that runs a job on the test town and checks its output rows."""
    data_dir = tmp_path_factory.mktemp("town")
    for name, rows in ROWS.items():
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        table = pa.Table.from_pylist(as_records(rows, TABLES[name]), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")

    def format_floats(row):
        return tuple(
            f"{value:.9g}" if isinstance(value, float) else value for value in row
        )

    def assert_job_output(job, expected, *columns):
        actual = bag(job(spark, str(data_dir)), *columns).elements()
        assert Counter(map(format_floats, actual)) == Counter(
            map(format_floats, expected)
        )

    return assert_job_output


def test_match_rates(check):
    expected = [
        ("north", "range", 3, 1, 3 / 5, 2.9 / 3),
        ("north", "below_threshold", 1, 0, 1 / 5, 0.3),
        ("north", "no_address", 1, 0, 1 / 5, None),
        (None, "street", 2, 0, 2 / 4, 0.7),
        (None, "range", 1, 0, 1 / 4, 0.8),
        (None, "no_match", 1, 0, 1 / 4, None),
        ("south", "range", 1, 0, 1 / 2, 1.0),
        ("south", "below_threshold", 1, 0, 1 / 2, 0.1),
    ]
    check(reports.match_rate_report, expected)


def test_county_rollup_counts_distinct_ids(check):
    expected = [
        ("county", "OH", "09001", 6, 4, 4),
        ("county", "KY", None, 1, 1, 1),
        ("state", "OH", None, 6, 4, 4),
        ("state", "KY", None, 1, 1, 1),
        ("all", None, None, 7, 4, 5),
    ]
    check(reports.county_rollup, expected)


def test_score_threshold_is_inclusive(check):
    by_cutoff = {
        10: (9, 10),
        30: (8, 9),
        70: (7, 8),
        80: (5, 6),
        90: (4, 5),
        100: (3, 3),
    }
    counts = {
        pct: by_cutoff[min(n for n in by_cutoff if n >= pct)]
        for pct in range(0, 101, 5)
    }
    check(
        reports.score_threshold_sweep,
        [(pct, *n, n[0] / 11) for pct, n in counts.items()],
    )


def test_tie_spread(check):
    check(reports.tie_spread, [(TIED, "range", 2, 1, 1, 2, METRES_PER_DEGREE, 1)])


def test_fallback_errors(check):
    # The houses at 0.5, 0 and 5.5 are 1.5, 2 and 0.5 degrees from their street centroids,
    # and 3.5, 4 and 1.5 degrees from the ZIP centroid.
    errors = [degrees * METRES_PER_DEGREE for degrees in (4 / 3, 2, 3, 4)]
    check(
        reports.fallback_error_profile,
        [("04501", 3, *errors), ("00002", 1, *[0.0] * 4)],
    )


def test_small_strata_are_fully_sampled_in_hash_order(check):
    houses = [(HOUSE, 0.5, 1.0), (NO_ZIP, 0.0, 0.8), (TIED, 5.5, 0.9)]
    houses.sort(key=lambda house: sha256(house[0].encode()).hexdigest())
    expected = [
        *[
            (text, "OH", "range", n, 0.0, *rest, 1.0)
            for n, (text, *rest) in enumerate(houses, 1)
        ],
        (IN_GAP, "OH", "street", 1, 0.0, 2.0, 0.7, 1.0),
        (WRONG_ZIP, "OH", "zip", 1, 0.0, 4.0, 0.3, 1.0),
        (UNKNOWN_ZIP, "OH", "city", 1, 0.0, 38 / 6, 0.1, 1.0),
        (COAST, "KY", "range", 1, 0.0, 20.5, 1.0, 1.0),
    ]
    check(reports.review_sample, expected)


def test_highway_exposure(check):
    def make_distant_row(record_id, precision, degrees):
        return record_id, precision, degrees * 111_195.0, 0.0

    expected = [
        *[make_distant_row("a", "range", 19.5), make_distant_row("e", "street", 18)]
        * 2,
        ("a", "range", 0.0, 800.0),
    ]
    expected += [
        make_distant_row("b", "range", 14.5),
        make_distant_row("f", "range", 20),
    ]
    expected += [(record_id, None, None, None) for record_id in "cdgh"]
    check(
        reports.geocode_highway_exposure,
        expected,
        "id",
        "precision",
        "nearest_m",
        "length_m",
    )


def test_zip_corrections(check):
    expected = [
        (NO_ZIP, None, "04501", "missing"),
        (WRONG_ZIP, "04501", "04502", "wrong"),
        (UNKNOWN_ZIP, "99999", "04502", "unknown"),
    ]
    check(address_runs.zip_corrections, expected)


def test_range_gap_requires_house_number_with_matching_parity(check):
    check(streets.segment_range_gaps, [("04501", "MAIN ST", 0, 101, 199, 2)])


def test_street_update_moves_range_and_centroid_matches(check):
    expected = [
        (
            IN_GAP,
            "precision",
            "street",
            0.0,
            2.0,
            "range",
            0.0,
            1.5,
            0.5 * METRES_PER_DEGREE,
        ),
        (TIED, "county", "range", 0.0, 5.5, "range", 0.0, 5.5, 0.0),
        (
            WRONG_ZIP,
            "moved",
            "zip",
            0.0,
            4.0,
            "zip",
            0.0,
            17.5 / 5,
            0.5 * METRES_PER_DEGREE,
        ),
        (
            UNKNOWN_ZIP,
            "moved",
            "city",
            0.0,
            38 / 6,
            "city",
            0.0,
            39.5 / 7,
            29 / 42 * METRES_PER_DEGREE,
        ),
        (COAST, "lost", "range", 0.0, 20.5, None, None, None, None),
    ]
    check(updates.regeocode_street_update, expected)


def test_history_period_continues_on_respelling_and_closes_on_delete(check):
    def local_time(days):
        return day(days).astimezone().replace(tzinfo=None)

    oak_match = (TIED, 0.0, 5.5, "09001", 0.9, "range")
    expected = [
        ("a", local_time(1), local_time(3), HOUSE, 0.0, 0.5, "09001", 1.0, "range"),
        ("a", local_time(3), local_time(4), *oak_match),
        ("a", local_time(5), None, *oak_match),
        ("b", local_time(1), *[None] * 7),
    ]
    check(updates.geocoded_address_history, expected)


def test_suggests_suffix_only_for_matching_street_name(frame, addresses, suffixes):
    names = [
        "S 4th",
        "S St",
        "Easton Rd",
        "Oak Rd",
        "Oak Hill Rd",
        "Oak Hill Street",
        "Broadway",
    ]
    segments_df = frame(
        [make_segment(n, name, (2, 8)) for n, name in enumerate(names)], STREET_SEGMENTS
    )
    expected = {
        "3126 s fruano, easton, oh 04501": [],
        "4 S 4th Easton OH 04501": [],
        "Easton OH 04501": [],
        "4 Easton OH 04501": [],
        "4 Broadway Easton OH 04501": [],
        "4 Oak Easton OH 04502": [],
        "4 Easton, Easton OH 04501": ["EASTON RD"],
        "4 Oak 04501": ["OAK RD"],
        "4 Oak Hill, Easton 04501": ["OAK HILL RD", "OAK HILL ST"],
    }
    parsed_df = parse_addresses(addresses(*expected), suffixes)
    assert bag(
        suggest_suffixes(parsed_df, street_sides(segments_df, suffixes), suffixes)
    ) == Counter(
        (text, street, len(matches))
        for text, matches in expected.items()
        for street in matches
    )
