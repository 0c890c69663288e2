"""Vectorized feature hashing for the words in a batch of texts.

A word's features are its normalized form, shape, suffix and position, plus the forms and shapes
of the words in its context window. Each text stays in one row, so its words need no shuffle.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from curbline.session import register_module_by_value

register_module_by_value(__name__)

# A word's distances from the start and end of the text are capped at this value.
_MAX_POSITION = 7
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
# Feature templates: the number of hash buckets and the (attribute, word offset) pairs to combine.
_FEATURES = (
    *[(4096, [("form", offset)]) for offset in _CONTEXT_OFFSETS],
    *[(256, [("shape", offset)]) for offset in _CONTEXT_OFFSETS],
    (2048, [("ending", 0)]),
    (1024, [("shape", -1), ("shape", 0)]),
    (1024, [("shape", 0), ("shape", 1)]),
    (512, [("from_start", 0), ("shape", 0)]),
    (512, [("from_end", 0), ("shape", 0)]),
    (512, [("from_start", 0), ("from_end", 0)]),
)
N_BUCKETS = sum(n_buckets for n_buckets, _ in _FEATURES)


def _hash_lexical_features(words: pa.Array) -> dict[str, np.ndarray]:
    """Hash each word's form, suffix and shape, computing them once per distinct word."""
    encoded = words.dictionary_encode()
    forms = pc.utf8_rtrim(pc.utf8_lower(encoded.dictionary), ".,")
    shapes = encoded.dictionary
    for pattern, replacement in ((r"\pL", "a"), (r"\pN", "9"), ("a{5,}", "aaaaa")):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    attributes = {
        "form": forms,
        "ending": pc.utf8_slice_codeunits(forms, -3),
        "shape": shapes,
    }
    return {
        name: pd.util.hash_array(values.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]
        for name, values in attributes.items()
    }


def hash_word_features(word_lists: pa.ListArray) -> np.ndarray:
    """Return one row per word, containing its feature bucket indices in ascending order."""
    lengths = word_lists.value_lengths().to_numpy()
    n_before = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
    n_after = np.repeat(lengths, lengths) - n_before - 1
    attributes = _hash_lexical_features(word_lists.flatten()) | {
        "from_start": np.minimum(n_before, _MAX_POSITION).astype(np.uint64),
        "from_end": np.minimum(n_after, _MAX_POSITION).astype(np.uint64),
    }
    buckets, bucket_offset = [], 0
    for n_buckets, template in _FEATURES:
        hashes = np.zeros(len(n_before), np.uint64)
        for attribute, offset in template:
            in_bounds = (-offset <= n_before) & (offset <= n_after)
            hashes = pd.util.hash_array(
                hashes ^ (np.roll(attributes[attribute], -offset) * in_bounds)
            )
        buckets.append(bucket_offset + (hashes % n_buckets).astype(np.int32))
        bucket_offset += n_buckets
    return np.column_stack(buckets)
