"""A small street network and edge-case rows for every table.

All places, records and deliberately malformed strings are synthetic test data.
"""

import json
from datetime import datetime, timedelta, timezone


def day(number: float) -> datetime:
    """Return the UTC timestamp `number` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=number)


def make_segment(
    number, street, even=(None, None), odd=(None, None), **overrides
) -> dict:
    """Build a raw segment, by default running one degree west to east in Easton, OH 04501."""
    return {
        "segment_id": number,
        "street": street,
        "city": "Easton",
        "state": "oh",
        "zip": "04501",
        "fips_county": "09001",
        **dict(zip(("even_from", "even_to", "odd_from", "odd_to"), (*even, *odd))),
        "lat_from": 40.0,
        "lon_from": -80.0,
        "lat_to": 40.0,
        "lon_to": -79.0,
    } | overrides


SUFFIXES = {
    "ST": "ST",
    "STREET": "ST",
    "AVE": "AVE",
    "AVENUE": "AVE",
    "RD": "RD",
    "ROAD": "RD",
}

SEGMENTS = [
    make_segment(-1, "Main Street", (100, 200), (101, 201), from_node=-1, to_node=-2),
    make_segment(-1, "Main Street", (100, 200), (101, 201), from_node=-1, to_node=-2),
    make_segment(
        -2, "MAIN  st.", (400, 300), zip="04502", fips_county="09003", from_node=-2
    ),
    make_segment(-3, "Mair St", (900, 1000), from_node=-2, to_node=-2),
    make_segment(-4, "Oak Avenue", (0, 100), lat_from=41.0, lat_to=41.0),
    make_segment(-5, "Oak Ave", (0, 100)),
    make_segment(-6, "Oak Ave", (100, 120), fips_county=None),
    make_segment(-7, "Oak Ave", (500, 600)),
    make_segment(-8, "Elm Rd", odd=(7, 7)),
    make_segment(-9, "Long Rd", (0, 800_000_000), (1, 9)),
    make_segment(
        -10, "Main St", (100, 200), state="KY", zip="00002", fips_county="21001"
    ),
    make_segment(-11, "Pine Rd", (2, 10), zip="451"),
    make_segment(
        -12, "Lone Rd", (3, 11), (2, None), city=" - ", state=None, zip="00003"
    ),
    make_segment(-13, "Wide Rd", (-(2**62), 2**62), (-9, -1), zip="00003"),
    make_segment(-14, "Lost Rd", (2, 10), lat_from=float("nan")),
    make_segment(-15, "Lost Rd", (2, 10), lon_to=-79_000_000.0),
    make_segment(-16, " ", (2, 10)),
    make_segment(-17, "Bare Rd", (2, None), (None, 9), zip="04501\n"),
    {"segment_id": -18},
    make_segment(-19, "Oak Hill Rd", (2, 10)),
    make_segment(-20, "Oak Hill St", (2, 10)),
    make_segment(-21, "Broadway", (2, 10)),
]

TEXTS = [
    *[
        None,
        "",
        " \t",
        "?!",
        "n/a",
        "NULL",
        "/",
        "東京都",
        "\\N",
        "#5",
        "04501",
        "04501-1234",
    ],
    *["150 Main St Easton OH 04501", " 150 main street, EASTON, oh 04501 "],
    *["150 Main St Easton OH", "150 Main St Easton KY", "350 Main St Easton OH 04501"],
    *[
        "150 Main St Easton OH 99999",
        "W151 1/2 Main St Easton OH 04501 0001",
        "0150 Main St 04501",
    ],
    *[
        "950 Main St Easton OH 04501",
        "150 Maix St Easton OH 04501",
        "Maix St Easton OH",
    ],
    *[
        "50 Oak Ave Easton OH 04501",
        "100 Oak Ave 04501",
        "300 Oak Ave 04501",
        "7 Elm Rd 04501",
    ],
    *[
        "400000000 Long Rd 04501",
        "5 Long Rd 04501",
        "4 Pine Rd Easton OH",
        "4 Lone Rd 00003",
    ],
    *[
        "8 Wide Rd 00003",
        "12345678901234567890 Main St 04501",
        "P.O. Box 7, Easton OH 04501",
    ],
    *[
        "1 Aaa Rd 04501",
        "1 Aab Rd 04501",
        "1 Abb Rd 04501",
        "2 Abb Rd 04501",
        "Easton OH",
    ],
    *[
        "12-16 Main St; ; 7 Elm Rd 04501",
        '150 "Main" St,\r\nEaston\\ OH\r04501\n',
        "150 Maïn St",
    ],
    *[
        "150 Main Easton OH 04501",
        "4 Oak Hill Easton 04501",
        "4 Oak 04501",
        "4 Oaken 04501",
    ],
    "150 " + "a long note " * 800 + "St Easton OH 04501",
]

_SITES = ["north", None, "", "../up", "North", "a/b"]
_TIMES = [day(0), None, day(31) - timedelta(microseconds=1), day(31), day(-400)]

ADDRESSES = [
    (f"odd{i % 30}", text, _SITES[i % 6], _TIMES[i % 5])
    for i, text in enumerate(TEXTS * 2)
] * 2

HEADER = "id,address,site"
CSV_TEXTS = [
    *[
        None,
        "",
        "\ufeff\r\n\n",
        HEADER,
        f'\ufeff\n"id","address",site\r\n1,{TEXTS[12]},a\r\n',
    ],
    f'{HEADER}\n007,"Maix St, Easton\r\n\nOH",\n\n,"", x \n8,"say ""hi""",\\\n',
    *[f"{HEADER}\n1,2\n1,2,3,4\n \n,,\nNULL,null,\\N\n{HEADER}"] * 3,
    *[f'{HEADER}\n1,"cut', f'{HEADER}\n1,a"b",c\n', f'{HEADER}\n1,"a"b,c\n'],
    *[
        f'{HEADER}\n1, "a",c\n',
        "ID,address,site\n1,2,3\n",
        "1,2,3\n",
        f"{HEADER},\n1,2,3,\n",
    ],
]

_MATCH = {
    "street": "Main St",
    "lat": 40.5,
    "lon": -79.5,
    "score": 0.5,
    "precision": "range",
}
REPLIES = [
    *[
        None,
        "",
        "[]",
        " [ ]\n",
        "null",
        "[null]",
        "[1]",
        "[[]]",
        "[{}]",
        "[{}, 1]",
        "[] []",
    ],
    *[
        json.dumps(_MATCH),
        json.dumps([_MATCH])[:-5],
        "warning\n[]",
        '[{"error":"a"b"}]',
        "[]]",
    ],
    json.dumps([{"error": None}, {"error": 'a "quoted"\nword'}, {"error": "later"}]),
    json.dumps([{"Street": "x", "": "", "zip": 4501, "city": None, "number": True}]),
    json.dumps(
        [
            _MATCH | {"lat": "NA", "score": "0,75"},
            _MATCH | {"lon": "-79", "score": None},
        ]
    ),
    json.dumps([_MATCH | {"score": 0.49}, _MATCH, _MATCH | {"lat": 1.5}]),
]

_CHANGES = [
    (-1, "odd1", "upsert", "50 Oak Ave 04501", day(400)),
    (-2, "odd1", "upsert", "50 OAK AVE, 04501", day(401)),
    (-3, "odd1", "delete", None, day(402)),
    (-4, "odd1", "upsert", "50 Oak Ave 04501", day(403)),
    (-5, "odd2", "delete", None, day(400)),
    (-6, "odd2", "upsert", "7 Elm Rd 04501", day(400)),
    (-7, "odd3", "upsert", None, day(-900)),
    (-8, "odd3", "upsert", "?", day(-899)),
    (-9, "odd4", "UPSERT", "7 Elm Rd 04501", day(400)),
    (-10, "odd5", None, None, day(400)),
    (-11, "never seen", "delete", None, day(400)),
    (-12, "", "upsert", "Easton OH", day(400)),
]

_SEGMENT_CHANGES = [
    {"change_id": -1, "op": "delete", "segment_id": -10},
    {"change_id": -2, "op": "upsert", **make_segment(-10, "Main St", (2, 4))},
    {
        "change_id": -3,
        "op": "upsert",
        **make_segment(-8, "Elm Rd", odd=(7, 7), lat_from=40.1),
    },
    {
        "change_id": -4,
        "op": "upsert",
        **make_segment(-30, "Main St", (100, 200), zip="99999"),
    },
    {"change_id": -5, "op": "upsert", "segment_id": -12},
    {"change_id": -6, "op": "move", "segment_id": -1},
    {"change_id": -7, "op": None, "segment_id": -1},
]

ROWS = {
    "addresses": ADDRESSES,
    "address_files": [(-n, day(0), text) for n, text in enumerate(CSV_TEXTS, 1)],
    "address_changes": _CHANGES * 2,
    "street_segments": SEGMENTS,
    "segment_changes": [
        change | {"changed_at": day(400)} for change in _SEGMENT_CHANGES
    ]
    * 2,
    "geocoder_replies": [
        (-n, TEXTS[n % 23], reply, day(n % 3 / 4))
        for n, reply in enumerate(REPLIES * 4, 1)
    ]
    * 2,
    "match_reviews": [
        (-n, -(n % 21), n % 4, (True, False, None)[n % 3], n % 5 == 0)
        for n in range(1, 200)
    ],
    "tagged_addresses": [
        (-1, "", [], False),
        (-2, "7 Elm Rd", None, False),
        (-3, "7 Elm Rd", ["number"], False),
        (-4, "7 Elm", ["number", None], False),
        (-5, "7\tElm", ["number", "road"], True),
    ],
}
