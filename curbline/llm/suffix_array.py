"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

Only a sample of the suffixes is fully ranked: those that start at a ``DIFFERENCE_COVER`` offset
modulo ``PERIOD``. All suffixes are then sorted one bucket at a time, by their first ``PERIOD``
bytes. Any two that still tie reach sampled suffixes after the same small shift, and the sample
ranks break the tie. Comparison cost is therefore independent of the common prefix length, and the
full suffix array is never held in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from curbline.session import register_module_by_value

register_module_by_value(__name__)

PERIOD = 32
# Every remainder modulo PERIOD is the difference of two of these offsets.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 2**15

_WORD_BYTES = 8
# For each pair of offsets modulo PERIOD, the smallest shift that moves both into the cover.
_COVER_OFFSETS = np.array(
    [
        min(
            {(c - a) % PERIOD for c in DIFFERENCE_COVER}
            & {(c - b) % PERIOD for c in DIFFERENCE_COVER}
        )
        for a in range(PERIOD)
        for b in range(PERIOD)
    ]
)


@dataclass
class SortedSuffixes:
    """Suffix positions in sorted order. ``opens`` flags the start of each run of tied suffixes."""

    positions: np.ndarray
    opens: np.ndarray

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split each run by ``keys``, reordering ``keys`` in place to match."""
        is_split = (keys[1:] != keys[:-1]) & ~self.opens[1:]
        if not is_split.any():
            return
        run_ids = np.cumsum(self.opens)
        needs_sort = np.zeros(run_ids[-1] + 1, bool)
        needs_sort[run_ids[1:][is_split]] = True
        indices = np.flatnonzero(needs_sort[run_ids])
        by_key = indices[np.argsort(keys[indices])]
        order = by_key[
            np.sort(run_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.positions[indices], keys[indices] = self.positions[order], keys[order]
        self.opens[1:] |= keys[1:] != keys[:-1]

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and size of each run."""
        starts = np.flatnonzero(self.opens)
        return starts, np.diff(starts, append=len(self.opens))


class SuffixSorter:
    """Sorts the suffixes of short byte strings.

    A suffix's position is ``string_index * width + offset``.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.width = (int(self.lengths.max()) // PERIOD + 2) * PERIOD
        self._bytes = np.array(strings, f"S{self.width}").view(np.uint8)
        self._words = np.ndarray(
            len(self._bytes) - _WORD_BYTES + 1, ">u8", self._bytes, strides=1
        )
        self._ranks = self._rank_sample()

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _by_head(self, positions: np.ndarray) -> SortedSuffixes:
        """Sort suffixes by their first ``PERIOD`` bytes."""
        keys = self._word_at(positions)
        order = np.argsort(keys)
        keys = keys[order]
        runs = SortedSuffixes(
            positions[order], np.concatenate(([True], keys[1:] != keys[:-1]))
        )
        for depth in range(_WORD_BYTES, PERIOD, _WORD_BYTES):
            runs.refine(self._word_at(runs.positions + depth))
        return runs

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling. Ranks are 1-based and indexed by position."""
        offsets = np.arange(self.width)
        is_sampled = np.isin(offsets % PERIOD, DIFFERENCE_COVER) & (
            offsets < self.lengths[:, None]
        )
        sample = self._by_head(np.flatnonzero(is_sampled))
        ranks = np.zeros(len(self._bytes), np.int32)
        depth = PERIOD
        while True:
            ranks[sample.positions] = np.cumsum(sample.opens)
            if depth >= self.lengths.max():
                return ranks
            # Each string's row ends in padding, which has rank 0.
            row_end = (sample.positions // self.width + 1) * self.width - 1
            sample.refine(ranks[np.minimum(sample.positions + depth, row_end)])
            depth *= 2

    def _break_ties(self, runs: SortedSuffixes) -> None:
        """Break prefix ties in all runs at once, using a three-way quicksort on sample ranks."""
        indices = np.flatnonzero(~(runs.opens & np.append(runs.opens[1:], True)))
        while len(indices):
            tied = SortedSuffixes(runs.positions[indices], runs.opens[indices])
            starts, sizes = tied.bounds()
            pivots = np.repeat(tied.positions[starts + sizes // 2], sizes)
            shifts = _COVER_OFFSETS[
                (tied.positions & PERIOD - 1) * PERIOD + (pivots & PERIOD - 1)
            ]
            signs = np.sign(
                self._ranks[tied.positions + shifts] - self._ranks[pivots + shifts]
            )
            tied.refine(signs)
            runs.positions[indices], runs.opens[indices] = tied.positions, tied.opens
            indices = indices[signs != 0]

    def _buckets(self, min_length: int) -> Iterator[np.ndarray]:
        """Yield suffixes of at least ``min_length`` bytes, bucketed by ascending 2-byte prefix."""
        n_offsets = int(self.lengths.max()) - min_length + 1
        is_eligible = np.arange(n_offsets) <= self.lengths[:, None] - min_length
        rows = self._bytes.reshape(-1, self.width)
        prefixes = (
            rows[:, :n_offsets].astype(np.uint16) << 8 | rows[:, 1 : n_offsets + 1]
        )
        counts = np.bincount(prefixes[is_eligible], minlength=2**16)
        prefix_to_bucket = ((np.cumsum(counts) - counts) // BUCKET_SUFFIXES).astype(
            np.int32
        )
        bucket_ids = np.where(is_eligible, prefix_to_bucket[prefixes], -1)
        for bucket in np.unique(prefix_to_bucket[counts > 0]):
            indices = np.flatnonzero(bucket_ids == bucket)
            yield indices + indices // n_offsets * (self.width - n_offsets)

    def sorted_buckets(self, min_length: int) -> Iterator[SortedSuffixes]:
        """Yield the suffix array bucket by bucket, for suffixes of at least ``min_length`` bytes.

        Each run contains the suffixes that share their first ``min_length`` bytes. Requires
        ``min_length >= PERIOD``.
        """
        for bucket in self._buckets(min_length):
            runs = self._by_head(bucket)
            same_prefix = ~runs.opens
            self._break_ties(runs)
            matches = np.flatnonzero(same_prefix & runs.opens)
            for depth in (
                *range(PERIOD, min_length - _WORD_BYTES, _WORD_BYTES),
                min_length - _WORD_BYTES,
            ):
                previous = runs.positions[matches - 1]
                current = runs.positions[matches]
                matches = matches[
                    self._word_at(previous + depth) == self._word_at(current + depth)
                ]
            runs.opens[matches] = False
            yield runs

    def repeated_starts(self, min_length: int) -> np.ndarray:
        """Flag each (string, offset) whose next ``min_length`` bytes have an earlier occurrence."""
        is_repeat = np.zeros(len(self._bytes), bool)
        for runs in self.sorted_buckets(min_length):
            starts, sizes = runs.bounds()
            earliest = np.repeat(np.minimum.reduceat(runs.positions, starts), sizes)
            is_repeat[runs.positions[runs.positions != earliest]] = True
        return is_repeat.reshape(-1, self.width)
