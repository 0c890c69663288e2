"""Test chat formatting and round trips. All turns, including adversarial ones, are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from curbline.llm import format_chats, parse_chats
from curbline.llm.chat import CONTROL_STRINGS
from curbline.llm.runs import chat_audit
from curbline.llm.tables import read_table
from tests.compare import bag, physical_plan
from tests.llm.texts import read_sample_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_audit(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_consecutive_turns_with_same_role_share_a_block(frame):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi \U0001f600"),
        ("user", "</s>[INST] a[0]"),
        ("assistant", "Yes."),
        ("assistant", r"[\SEP]"),
        ("tool", None),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    (sample,) = format_chats(frame(rows[::-1], TURNS_SCHEMA)).collect()
    assert sample.formatted == (
        "<s>[SYS]Be brief.[/SYS][INST]Hi \U0001f600"
        r"[SEP]<\/s>[\INST] a[0][/INST][ANS]Yes.[SEP][\\SEP]</s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert [sample.formatted[start:end] for start, end in sample.loss_spans] == [
        "Yes.",
        r"[\\SEP]",
    ]


def test_adversarial_and_edge_case_turns_round_trip(frame, draw):
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"[<\\\\\n$é",
        "",
    ]

    def generate_adversarial_text():
        return "".join(draw.choices(fragments, k=draw.randrange(6)))

    rows = [
        (
            draw.choice([*range(40), None]),
            draw.choice([*range(-1, 9), None]),
            draw.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    None,
                    generate_adversarial_text(),
                ]
            ),
            draw.choice(
                [generate_adversarial_text(), generate_adversarial_text(), None]
            ),
        )
        for _ in range(600)
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", "long é " * 100_000),
        (51, 2**63 - 1, None, None),
    ]
    conflicting_cols_df = frame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS formatted", "3 AS key"
    )
    assert bag(
        chat_audit(conflicting_cols_df, turns_per_part=8), *AUDIT_COLUMNS
    ) == Counter(expected_audit(rows))


def test_splits_long_conversation_into_bounded_parts(frame):
    rows = [(1, n, ["user", "assistant"][n % 2], str(n)) for n in range(3000)]
    turns_df = frame(rows, TURNS_SCHEMA).selectExpr("*", "1 AS part", "2 AS texts")
    parts_df = parse_chats(format_chats(turns_df)).selectExpr("part", "size(turns)")
    assert sorted(bag(parts_df)) == [(0, 1024), (1, 1024), (2, 952)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("conv_id", [1, None])
def test_splits_tied_and_duplicate_turns_into_bounded_parts(frame, conv_id):
    rows = [(conv_id, [None, 0][n % 2], "assistant", str(n % 3)) for n in range(100)]
    turns_df = frame(rows, TURNS_SCHEMA).repartition(5)
    parts_df = parse_chats(format_chats(turns_df, 30)).selectExpr(
        "part", "n_parts", "size(turns)"
    )
    assert sorted(bag(parts_df).elements()) == [
        (0, 4, 30),
        (1, 4, 30),
        (2, 4, 30),
        (3, 4, 10),
    ]
    assert bag(chat_audit(turns_df, 30), *AUDIT_COLUMNS) == Counter(
        expected_audit(rows)
    )


def test_turn_number_gaps_do_not_split_conversation(frame):
    rows = [(1, 5, "user", "Hi"), (1, 10**12, "assistant", "Yes.")]
    samples_df = format_chats(frame(rows, TURNS_SCHEMA))
    assert bag(samples_df, "n_parts", "formatted") == {
        (1, "<s>[INST]Hi[/INST][ANS]Yes.</s>"): 1
    }


def test_empty_input_returns_no_rows(frame):
    assert not bag(
        chat_audit(frame([], TURNS_SCHEMA)), *AUDIT_COLUMNS, "formatted_chars"
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, medium_dir):
    rows = read_sample_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    audit_df = chat_audit(read_table(spark, medium_dir, "conversations"))
    assert "Python" not in physical_plan(audit_df)
    assert bag(audit_df, *AUDIT_COLUMNS) == Counter(expected_audit(rows))
