"""Cleaning and splitting address texts. The addresses are made up for the tests."""

import random
import re

import pytest

from curbline import load_suffixes, parse_addresses
from curbline.functions.text import clean_text
from curbline.geocoder.parse import ADDRESS_PARTS
from tests.odd_rows import SUFFIXES, TEXTS

EXAMPLES = {
    "150 Main Street, Easton, OH 04501": (
        None,
        "150",
        "MAIN ST",
        "EASTON",
        "OH",
        "04501",
    ),
    "w007 1/2 old oak avenue new hope ky": (
        "W",
        "007",
        "OLD OAK AVE",
        "NEW HOPE",
        "KY",
        None,
    ),
    "1 St Johns Road St Marys 04501-1234": (
        None,
        "1",
        "ST JOHNS RD",
        "ST MARYS",
        None,
        "04501",
    ),
    "1234567890 Main St": (None, None, "1234567890 MAIN ST", None, None, None),
    "PO Box 12 Easton OH": (None, None, None, "PO BOX 12 EASTON", "OH", None),
    "12345": (None, None, None, None, None, "12345"),
    "1234": (None, "1234", None, None, None, None),
    "5 St": (None, "5", None, None, "ST", None),
    " ,": (None,) * 6,
    None: (None,) * 6,
}


def extract_words(text):
    return [word.upper() for word in re.findall("[A-Za-z0-9/]+", text or "")]


def reference_parse(text):
    """The parsing rules, applied to a list of words."""
    words = extract_words(text)

    def take(place, pattern):
        return (
            words.pop(place) if words and re.fullmatch(pattern, words[place]) else None
        )

    if re.fullmatch(r"\d{5} \d{4}", " ".join(words[-2:])):
        words.pop()
    zip_code = take(-1, r"\d{5}")
    prenum = number = street = None
    if house := take(0, r"[A-Z]*\d{1,9}"):
        prenum, number = re.match(r"(\D*)(\d+)", house).groups()
        take(0, r"\d+/\d+")
    if end := next((n for n, word in enumerate(words) if n and word in SUFFIXES), None):
        street = " ".join([*words[:end], SUFFIXES[words[end]]])
        del words[: end + 1]
    state = take(-1, "[A-Z]{2}")
    return prenum or None, number, street, " ".join(words) or None, state, zip_code


def random_texts(n_texts):
    draw = random.Random(1)
    words = "12 W12 12B 1234 04501 1234567890 1/2 1/2/3 / st Street Stx AVE oh a Elm é ß ſt".split()
    gaps = [" ", " ", "  ", ", ", "-", "\n", "\t", "\u00a0", ""]
    return [
        "".join(
            draw.choice(gaps) + draw.choice(words) for _ in range(draw.randrange(8))
        )
        + draw.choice(gaps)
        for _ in range(n_texts)
    ]


def parts_by_text(rows, suffixes):
    parsed = parse_addresses(rows, suffixes).collect()
    return {row.address: tuple(row[part] for part in ADDRESS_PARTS) for row in parsed}


def test_examples(addresses, suffixes):
    assert parts_by_text(addresses(*EXAMPLES), suffixes) == EXAMPLES


@pytest.mark.parametrize(
    "max_inline", [1000, 2], ids=["inlined suffixes", "joined suffixes"]
)
def test_parts_follow_the_rules_word_by_word(addresses, suffixes, max_inline):
    texts = TEXTS + random_texts(5000)
    parsed = parts_by_text(addresses(*texts), load_suffixes(suffixes.table, max_inline))
    assert parsed == {text: reference_parse(text) for text in texts}


def test_clean_text_is_the_words_and_cleans_to_itself(addresses):
    once = clean_text("address")
    rows = addresses(*TEXTS, *random_texts(1000)).select(
        "address", once, clean_text(once)
    )
    for text, clean, cleaned_again in rows.collect():
        assert clean == cleaned_again == (" ".join(extract_words(text)) or None)


def test_input_columns_are_kept_and_clashing_ones_refused(frame, addresses, suffixes):
    assert parse_addresses(addresses("x"), suffixes).columns == [
        "id",
        "address",
        *ADDRESS_PARTS,
    ]
    with pytest.raises(ValueError, match="City"):
        parse_addresses(frame([], "address string, City string"), suffixes)
