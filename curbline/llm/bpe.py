"""Linear-time byte-level BPE using greedy longest-match with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. The encoder therefore picks the longest token compatible
with the previous one and backtracks at a dead end. Only one such sequence reaches any offset, so
no offset is visited twice. An Aho-Corasick automaton finds the matches in bytes decoded as Latin-1.
"""

import os
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from curbline.llm.batches import limit_arrow_batches
from curbline.llm.corpus import valid_utf8_text
from curbline.schemas import require_columns
from curbline.session import register_module_by_value

register_module_by_value(__name__)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern: each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken classifies as neither.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CHARACTERS}]"
)
_COMPAT_SPLIT_PATTERN = regex.sub(
    r"\\p\{.\}", rf"[\g<0>--{_NEWER_CHARACTER_CLASS}]", f"(?V1){SPLIT_PATTERN}"
)
# No piece spans a transition from non-whitespace to whitespace, so long texts can be chunked there.
_CHUNK_BOUNDARY_PATTERN = r"(?<=\S)\s|\Z"
_STRETCH_CHARS = 2**18
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHE_KEY_LENGTH = 32


class _BoundedCache(dict):
    """Memoization cache that is cleared when full and does not store long string keys."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: int | str):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if isinstance(key, int) or len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Codec:
    """In-process BPE encoder and decoder. A token's ID is its index in ``tokens``."""

    def __init__(self, tokens: Sequence[bytes]):
        self._bytes = pa.array(tokens, pa.binary())
        self._tokens = [token.decode("latin-1") for token in tokens]
        self._ranks = {token: rank for rank, token in enumerate(self._tokens)}
        self._sizes = [len(token) for token in tokens]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._shorter = [self._longest_proper_prefix(token) for token in self._tokens]
        self._safe_cut = regex.compile(_CHUNK_BOUNDARY_PATTERN)
        # The compatibility pattern is correct for all input, but slower.
        self._splitters = regex.compile(SPLIT_PATTERN), regex.compile(
            _COMPAT_SPLIT_PATTERN
        )
        self._survives = _BoundedCache(self._merges_back)
        self._packed_ids = _BoundedCache(self._encode_piece)

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _merges_back(self, packed_pair: int) -> bool:
        """Check whether applying BPE merges to the bytes of two tokens yields the same tokens.

        The pair is packed as ``left_id * vocab_size + right_id``, with -1 for a missing left token.
        """
        no_merge_rank = len(self._tokens)
        tokens = [
            self._tokens[rank]
            for rank in divmod(packed_pair, len(self._tokens))
            if rank >= 0
        ]
        parts = list("".join(tokens))
        get_rank = self._ranks.get
        merge_ranks = [
            get_rank(left + right, no_merge_rank)
            for left, right in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < no_merge_rank:
            idx = merge_ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del merge_ranks[idx]
            if idx:
                merge_ranks[idx - 1] = get_rank(
                    parts[idx - 1] + parts[idx], no_merge_rank
                )
            if idx < len(merge_ranks):
                merge_ranks[idx] = get_rank(parts[idx] + parts[idx + 1], no_merge_rank)
        return parts == tokens

    def _backtrack(self, data: str) -> list[int]:
        sizes = self._sizes
        is_valid_pair = self._survives
        vocab_size = len(self._tokens)
        longest_match = [None] * (len(data) + 1)
        for end_idx, token_id in self._automaton.iter(data):
            longest_match[end_idx + 1 - sizes[token_id]] = token_id
        ids = [-1]
        dead_ends = set()
        offset = 0
        token_id = longest_match[0]
        while offset < len(data):
            if token_id is None:
                dead_ends.add(offset)
                offset -= sizes[ids[-1]]
                token_id = self._shorter[ids.pop()]
            elif (
                offset + sizes[token_id] not in dead_ends
                and is_valid_pair[ids[-1] * vocab_size + token_id]
            ):
                ids.append(token_id)
                offset += sizes[token_id]
                token_id = longest_match[offset]
            else:
                token_id = self._shorter[token_id]
        return ids[1:]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        ids = [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        return pack(f"<{len(ids)}i", *ids)

    def _encode_stretches(self, text: str, has_newer_chars: bool) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            end = self._safe_cut.search(
                text, min(start + _STRETCH_CHARS, len(text))
            ).start()
            pieces = self._splitters[has_newer_chars].findall(
                text, start, end, concurrent=False
            )
            yield b"".join(map(self._packed_ids.__getitem__, pieces))
            start = end

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. Texts must not be null."""
        has_newer_chars = pc.match_substring_regex(
            texts, _NEWER_CHARACTER_CLASS
        ).to_pylist()
        packed_ids = list(
            map(
                b"".join,
                map(self._encode_stretches, texts.to_pylist(), has_newer_chars),
            )
        )
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), "<i4")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it is null or has an unknown ID."""
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._bytes)))
        tokens = self._bytes.take(pc.if_else(is_known, ids, None))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")


def read_ranks(path: str | Path) -> list[bytes]:
    """Read tokens in rank order from a file with one Base64 token and its rank per line."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    tokens_by_rank = {int(rank): b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(lines))):
        raise ValueError(
            f"The ranks in {path} must count from 0 without gaps or repeats"
        )
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) != 256:
        raise ValueError(f"{path} must have a token for each of the 256 bytes")
    return [tokens_by_rank[rank] for rank in range(len(lines))]


def _get_codec(shared: Broadcast) -> Codec:
    """Return this process's codec, stored on the broadcast value so its caches outlive a task."""
    state = shared.value
    if "codec" not in state:
        state["codec"] = Codec(state["tokens"])
    return state["codec"]


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer for DataFrames. The vocabulary is broadcast, so executors don't need the file.

    ``codec`` returns the calling process's codec and is safe to use inside tasks.
    """

    codec: Callable[[], Codec]

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path | None = None) -> "Tokenizer":
        """Load a tokenizer from a rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a rank file, or set TOKENIZER_DIR to the folder of {RANK_FILE}"
            )
        tokens = read_ranks(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        return cls(
            partial(_get_codec, spark.sparkContext.broadcast({"tokens": tokens}))
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

        Null and empty texts yield empty arrays, and equal texts yield equal IDs. An existing
        ``token_ids`` column is replaced. Empty input produces empty output. No shuffle is needed.
        """
        require_columns(docs_df, "text")
        limit_arrow_batches(docs_df.sparkSession)
        get_codec = self.codec

        def encode(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        return docs_df.withColumn(
            "token_ids", arrow_udf(encode, "array<int>")(valid_utf8_text())
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

        The result is null if the array is null or contains a null or unknown ID.
        """
        require_columns(df, "token_ids")
        limit_arrow_batches(df.sparkSession)
        get_codec = self.codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))
