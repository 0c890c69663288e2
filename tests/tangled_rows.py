"""Random synthetic test rows generated from a small vocabulary.

Names, places and timestamps have low cardinality, so ties, overlaps, near matches and duplicate
keys are common.
"""

import random

from tests.odd_rows import day

_N_SEGMENTS = 150
_FIRST_ID = 10**12


def _place(rng: random.Random) -> dict:
    name = "".join(rng.choices("xyz", k=rng.randint(1, 3)))
    return {
        "street": name + rng.choice([" St", " Street", " Rd", " Hill Rd", ""]),
        "city": rng.choice(["Up", "Up", "Up Town", None]),
        "state": rng.choice(["AA", "AA", "BB", None]),
        "zip": rng.choice(["00011", "00012", f"0002{rng.randrange(10)}", None]),
    }


def _random_segment(rng: random.Random, id_offset: int) -> dict:
    def random_house_number() -> int | None:
        return rng.choice([None, rng.randrange(9000), *[rng.randrange(240, 280)] * 6])

    return {
        "segment_id": _FIRST_ID + id_offset,
        **_place(rng),
        "fips_county": rng.choice(["00001", "00002", "x", None]),
        **{
            field: random_house_number()
            for field in ("even_from", "even_to", "odd_from", "odd_to")
        },
        **{field: rng.choice([None, 1, 2, 3, 4]) for field in ("from_node", "to_node")},
        **{
            field: rng.randrange(8) / 4
            for field in ("lat_from", "lon_from", "lat_to", "lon_to")
        },
    }


def _text(rng: random.Random) -> str:
    house_number = rng.choice(
        [None, rng.randrange(9000), *[rng.randrange(240, 280)] * 4]
    )
    return " ".join(
        str(part) for part in (house_number, *_place(rng).values()) if part is not None
    )


def _random_change(rng: random.Random, id_offset: int) -> dict:
    op = rng.choice(["upsert", "upsert", "upsert", "delete", None])
    return {
        "change_id": _FIRST_ID + id_offset,
        "op": op,
        "changed_at": day(rng.randrange(6)),
    }


def generate_random_rows(seed: int = 0) -> dict[str, list]:
    """Generate rows for the address and street tables and their change feeds, by table name."""
    rng = random.Random(seed)
    texts = [_text(rng) for _ in range(1200)]
    ids = [f"tangled{n}" for n in range(40)]
    return {
        "addresses": [
            (rng.choice(ids), text, rng.choice("ab"), day(rng.randrange(-40, 80, 10)))
            for text in rng.choices(texts, k=1800)
        ],
        "address_changes": [
            _random_change(rng, n)
            | {"id": rng.choice(ids[:30]), "address": rng.choice(texts[:3])}
            for n in range(150)
        ],
        "street_segments": [_random_segment(rng, n) for n in range(_N_SEGMENTS)],
        "segment_changes": [
            _random_change(rng, n)
            | _random_segment(rng, rng.randrange(_N_SEGMENTS + 10))
            for n in range(25)
        ],
    }
