"""Test the backtracking BPE encoder against tiktoken and check encode/decode round trips."""

import os
import time
from collections import Counter
from hashlib import sha256
from pathlib import Path
from struct import pack

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import Tokenizer, bpe, runs
from curbline.llm.bpe import RANK_FILE, SPLIT_PATTERN, Codec, read_ranks
from tests.compare import bag, physical_plan
from tests.llm.texts import edge_case_documents, read_sample_rows

BYTES = [bytes([code]) for code in range(256)]
SNIPPETS = ["'s", "'LL", " ", "  ", "\n", "\x1c", "\x85", "\u3000", "the", "ing", "12"]
SNIPPETS += ["<|endoftext|>"]


def tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **encoding_kwargs).encode_ordinary


def encode(codec, text):
    return codec.encode(pa.array([text]))[0].as_py()


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def codec(tokens):
    return Codec(tokens)


@pytest.fixture(scope="module")
def expected(tokens):
    return tiktoken_encoder(tokens)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=6)).map("".join))
def test_encoding_matches_tiktoken_regardless_of_chunk_size(codec, expected, text):
    assert encode(codec, text) == expected(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "_STRETCH_CHARS", 1)
        assert encode(codec, text) == expected(text)


def test_pretokenization_matches_tiktoken_across_unicode():
    # These merges reveal whether a character is grouped with a preceding letter, digit or symbol.
    tokens = BYTES + [prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTES]
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    codec = Codec(tokens)
    reference_encode = tiktoken_encoder(tokens)
    for prefix in "a1!":
        pairs = [prefix + character for character in characters]
        encoded = codec.encode(pa.array(pairs)).to_pylist()
        assert not [
            pair for pair, ids in zip(pairs, encoded) if ids != reference_encode(pair)
        ]


def test_encoding_matches_tiktoken_with_unreachable_tokens(draw):
    for _ in range(60):
        merges = {
            "".join(draw.choices("abc", k=draw.randint(2, 5))).encode()
            for _ in range(40)
        }
        tokens = BYTES + draw.sample(sorted(merges), len(merges))
        codec = Codec(tokens)
        reference_encode = tiktoken_encoder(tokens)
        for text in (
            "".join(draw.choices("abc", k=draw.randint(1, 40))) for _ in range(60)
        ):
            assert encode(codec, text) == reference_encode(text)


def test_encodes_long_word_in_linear_time(codec, expected):
    def time_encoding(text):
        start_time = time.process_time()
        encode(codec, text)
        return time.process_time() - start_time

    assert encode(codec, "thethe" * 2_000) == expected("thethe" * 2_000)
    assert time_encoding("thethe" * 100_000) < 40 * time_encoding("thethe" * 10_000)


def test_edge_case_documents_round_trip(spark, documents, draw, expected):
    rows = edge_case_documents(draw)
    tokenizer = Tokenizer.load(spark)
    decoded_rows = tokenizer.decode(tokenizer.encode(documents(rows))).collect()
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(rows)
    for row in decoded_rows:
        assert (row.token_ids, row.decoded) == (
            expected(row.text or ""),
            (row.text or "").encode(),
        )
    assert not bag(tokenizer.decode(tokenizer.encode(documents([]))), "decoded")


def test_unknown_ids_decode_to_null(codec, tokens):
    token_ids = pa.array([[5, 300], None, [], [5, None], [-1], [len(tokens)], [7]])
    expected_bytes = [tokens[5] + tokens[300], None, b"", None, None, None, tokens[7]]
    assert codec.decode(token_ids).to_pylist() == expected_bytes


def test_run_matches_tiktoken_with_single_python_eval(spark, medium_dir, expected):
    def build_expected_row(doc_id, text):
        ids = expected(text)
        packed = pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = runs.bpe_round_trip(spark, medium_dir)
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    assert physical_plan(result_df).count("ArrowEvalPython") == 1
    assert bag(result_df) == Counter(build_expected_row(*row) for row in rows)
