"""Shingling, MinHash LSH banding, and exact set intersection sizes within a single task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log

import numpy as np
from xxhash import xxh3_64_intdigest

from curbline.session import register_module_by_value

register_module_by_value(__name__)

MAX_HASHES = 320

# Lowercase A-Z and map non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPLIT_BYTES = 2**20
_HASH_BATCH_SIZE = 512
# Shingles that occur in more sets than this are counted by matrix multiplication, not pairwise.
_RARE_SHINGLE_THRESHOLD = 16
_COLUMNS_AT_ONCE = 2048


def _hash_words(normalized: bytes) -> Iterator[np.ndarray]:
    start = 0
    while start <= len(normalized):
        end = normalized.find(b" ", start + _SPLIT_BYTES) % (len(normalized) + 1)
        words = normalized[start:end].split()
        yield np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        start = end + 1


def shingle_set(data: bytes, n_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a UTF-8 text's word n-grams, in ascending order.

    A text with fewer than ``n_words`` words yields one shingle, or none if it has no words.
    """
    word_hashes = np.concatenate(
        list(_hash_words(data.translate(_NORMALIZATION_TABLE)))
    )
    if not len(word_hashes):
        return word_hashes
    width = min(n_words, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


@dataclass(frozen=True)
class Banding:
    """LSH banding of a MinHash signature into ``n_bands`` bands of ``n_rows`` hashes each."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        best = None
        for n_rows in range(1, max_hashes + 1):
            miss_prob = 1 - threshold**n_rows
            n_bands = ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1
            if n_bands * n_rows > max_hashes:
                break
            best = cls(n_bands, n_rows)
        if best is None:
            raise ValueError(
                f"A recall of {recall} at {threshold} takes over {max_hashes} hashes"
            )
        return best

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Two odd multipliers per hash: one permutes the shingles, one weights the minimum."""
        seeds = [xxh3_64_intdigest(str(n)) for n in range(self.n_bands * self.n_rows)]
        seed_array = np.array(seeds, np.uint64)
        return (seed_array >> 32).astype(np.uint32) | 1, seed_array | 1

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Hash each band of a non-empty set's signature. Each band uses its own hash functions."""
        permutations, weights = self._multipliers
        values = (shingles >> 32).astype(np.uint32) | 1
        signature = np.full(len(permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _HASH_BATCH_SIZE):
            permuted = values[start : start + _HASH_BATCH_SIZE, None] * permutations
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return (
            (signature * weights).reshape(self.n_bands, -1).sum(axis=1).view(np.int64)
        )


def intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Count the shingles each ``left`` set shares with each ``right`` set other than itself."""
    n_sets = len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(n_sets), [len(hashes) for hashes in sets])[order]
    col_ids = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))
    doc_freq = np.bincount(col_ids)[col_ids]

    counts = np.zeros((n_sets, n_sets), np.int32)
    positions = np.flatnonzero((doc_freq > 1) & (doc_freq <= _RARE_SHINGLE_THRESHOLD))
    padded = np.append(col_ids, -1)
    for offset in range(1, min(_RARE_SHINGLE_THRESHOLD, n_sets)):
        positions = positions[padded[positions + offset] == padded[positions]]
        np.add.at(counts, (set_ids[positions], set_ids[positions + offset]), 1)
    n_shared = counts[left, right] + counts[right, left].T

    is_common = doc_freq > _RARE_SHINGLE_THRESHOLD
    set_ids = set_ids[is_common]
    col_ids = np.cumsum(np.diff(col_ids[is_common], prepend=-1) > 0) - 1
    for start in range(0, col_ids[-1] + 1 if len(col_ids) else 0, _COLUMNS_AT_ONCE):
        batch = slice(*np.searchsorted(col_ids, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros((n_sets, col_ids[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], col_ids[batch] - start] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int32)
    return n_shared
