"""Tests for parsing external geocoder replies. All replies, valid or malformed, are synthetic."""

import json
import random

from curbline.functions.json_text import parse_json_objects
from curbline.geocoder.replies import (
    explode_replies,
    fall_back_to_replies,
    parse_replies,
)
from curbline.operators.lookup import Lookup
from curbline.schemas import GEOCODER_REPLIES, LOCATION, TEXT, build_schema
from tests.compare import bag
from tests.odd_rows import REPLIES, day


def make_reply_log(frame, replies):
    return frame(
        [(n, "x", reply, day(0)) for n, reply in enumerate(replies)], GEOCODER_REPLIES
    )


def reference_json_keys(text):
    """Return each object's keys if the text is a strictly valid JSON array of objects, else None."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    is_object_array = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return [set(item) for item in value] if is_object_array else None


def corrupted_replies(n_replies):
    rng = random.Random(11)
    valid_json = json.dumps(
        [{"a": 'x"y', "b": [1, {"c": None}], "d": -1.5e-3}, {}, {"e": True}]
    )
    tokens = [*"[]{}\",:\\' \n0.ex", "", "", "", "NaN", "null", "/**/", "\ufeff", "\0"]
    for _ in range(n_replies):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(tokens)
                + text[pos + rng.choice([0, 0, 1, 9, 99]) :]
            )
        yield text


def test_parse_json_objects_matches_strict_parser(frame):
    texts = [
        *REPLIES,
        '[{"a": NaN}]',
        "[{'a': 1}]",
        "[{},]",
        "[],[]",
        *corrupted_replies(5000),
    ]
    df = frame([(text,) for text in texts], "reply string").select(
        "reply", parse_json_objects("reply")
    )
    for text, objects in df.collect():
        assert (objects and [set(item) for item in objects]) == reference_json_keys(
            text
        ), text


def test_parse_replies_classifies_outcomes(frame):
    expected = {
        '[{"lat": 1}, {"error": null}]': ("matched", None),
        '[{"Error": "x"}]': ("matched", None),
        " [] ": ("no_match", None),
        r'[{}, {"error": "a \"b\"\né"}, {"error": "c"}]': ("error", 'a "b"\né'),
        '[{"error": ""}]': ("error", ""),
        '{"error": "bare"}': ("unreadable", None),
        None: ("unreadable", None),
    }
    log = make_reply_log(frame, expected)
    calls = parse_replies(log.union(log)).orderBy("call_id").collect()
    assert [(call.outcome, call.error) for call in calls] == list(expected.values())


def test_only_finite_decimals_parse_as_numbers(frame):
    expected = {"1": 1.0, "-1.5e2": -150.0, '"0.75"': 0.75, '"+.5"': 0.5, '"1E-1"': 0.1}
    expected |= dict.fromkeys(
        ['""', '"NA"', '"0,75"', '"NaN"', '"Infinity"', '"1d"', '"0x1p3"']
    )
    expected |= dict.fromkeys(["1e999", '"1e999"', "true", "null", "[1]"])
    replies = [f'[{{"score": {value}, "zip": "00501"}}]' for value in expected]
    matches = (
        explode_replies(parse_replies(make_reply_log(frame, replies)))
        .orderBy("call_id")
        .collect()
    )
    assert [match.score for match in matches] == list(expected.values())
    assert {match.zip for match in matches} == {"00501"}


def test_non_string_values_are_serialized_as_json(frame):
    item = {"zip": 4501, "city": {"a": [1, "b"]}, "state": False, "number": 1.5}
    match = explode_replies(
        parse_replies(make_reply_log(frame, [json.dumps([item])]))
    ).first()
    assert {key: json.loads(match[key]) for key in item} == item


def test_fallback_looks_up_only_unmatched_addresses(frame, addresses, monkeypatch):
    original_join, looked_up = Lookup.joined_to, []

    def spy_join(lookup, df, *args):
        looked_up.extend(bag(df, "address"))
        return original_join(lookup, df, *args)

    monkeypatch.setattr(Lookup, "joined_to", spy_join)
    street_rows = [
        (1.0, 2.0, "39001", score, "range", text)
        for text, score in (("x", 0.1), ("y", 0.9))
    ]
    log = make_reply_log(frame, ['[{"lat": 3, "lon": 4, "score": 0.8}]'])
    matches = frame(street_rows, build_schema(LOCATION, address=TEXT))
    geocoded = fall_back_to_replies(addresses("x", "y"), matches, log)
    assert bag(geocoded, "origin", "lat") == {("outside", 3.0): 1, ("streets", 1.0): 1}
    assert looked_up == [("x",)]
