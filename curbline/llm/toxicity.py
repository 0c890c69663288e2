"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged
and fed to a linear softmax layer, and both are trained jointly. An unseen misspelling still shares
most of its n-grams with the intended word.

To keep a long text from diluting a few insults, only the n-grams most strongly associated with
the toxic label get their own embedding. All others share one out-of-vocabulary embedding, which
is down-weighted in the mean. Overlapping passages are scored along with the full text, and the
highest score is used.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from curbline.llm.training import (
    SampleLimits,
    Weights,
    collect_labelled_sample,
    minimize,
    score_column,
    sigmoid,
    with_predictions,
)
from curbline.session import register_module_by_value

register_module_by_value(__name__)

THRESHOLD = 0.5
SUBWORD_LENGTHS = range(3, 9)
VOCABULARY_SIZE = 2048
EMBEDDING_DIM = 16
PASSAGE_CHARS = 4096

# A passage is two adjacent halves. Each half extends by up to 64 characters to end on a full word.
_HALF_PASSAGE_PATTERN = re.compile(rf"(?s).{{1,{PASSAGE_CHARS // 2}}}\S{{0,64}}")
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 2**16
# Embedding rows for out-of-vocabulary subwords and for the end-of-text token added to every bag.
_OTHER, _END = 0, 1
_OTHER_WEIGHT, _END_WEIGHT = 1 / 512, 4
# Minimum log-likelihood ratio for a subword to count as associated with the toxic label.
_MIN_SUBWORD_SCORE = 4.0
_WEIGHT_DECAY = 1e-5
# Word-character lookup table, indexed by code point. The last entry covers all higher code points.
_IS_WORD_CHAR = np.array([chr(code).isalnum() or code > 127 for code in range(129)])


def _hash_subwords(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, each character's text index and the hashes of the subwords starting there.

    Subwords include word boundaries. Hashes have one row per subword length; 0 means no subword.
    """
    lowered = [text.lower() for text in texts]
    joined = f" {' '.join(lowered)}{' ' * SUBWORD_LENGTHS[-1]}"
    ends = np.cumsum([len(text) + 1 for text in lowered])
    for start in range(0, int(ends[-1]), _CHUNK_CHARS):
        size = min(_CHUNK_CHARS, int(ends[-1]) - start)
        chunk = joined[start : start + size + SUBWORD_LENGTHS[-1]].encode("utf-32-le")
        codes = np.frombuffer(chunk, "<u4")
        is_in_word = _IS_WORD_CHAR.take(codes, mode="clip")
        codes = codes * is_in_word + np.uint32(1)
        first, last = np.searchsorted(ends, [start, start + size - 1], "right")
        char_counts = np.diff(
            np.minimum(ends[first : last + 1] - start, size), prepend=0
        )
        text_indices = np.repeat(np.arange(first, last + 1), char_counts)

        hashes = codes[:size] * _HASH_MULTIPLIER
        is_valid = np.ones(size, bool)
        hash_rows = []
        for length in range(2, SUBWORD_LENGTHS.stop):
            hashes = (
                hashes ^ hashes >> 15 ^ codes[length - 1 : length - 1 + size]
            ) * _HASH_MULTIPLIER
            if length > 2:
                is_valid &= is_in_word[length - 2 : length - 2 + size]
            if length in SUBWORD_LENGTHS:
                hash_rows.append((hashes >> 32 - _HASH_BITS) * is_valid)
        yield text_indices, np.stack(hash_rows)


def _select_vocabulary(texts: Sequence[str], labels: np.ndarray) -> np.ndarray:
    """Return the hashes of the subwords most strongly associated with label 1."""
    doc_freqs = np.zeros((2, 2**_HASH_BITS), np.int32)
    for text, label in zip(texts, labels):
        text_hashes = [hashes[hashes > 0] for _, hashes in _hash_subwords([text])]
        doc_freqs[int(label)][np.concatenate(text_hashes)] += 1
    candidates = np.flatnonzero(doc_freqs[1])
    n_clean, n_toxic = doc_freqs[:, candidates]
    p_toxic = n_toxic / (n_toxic + n_clean)
    prior = labels.mean()
    # Subwords that are also common in clean texts indicate a language or topic, not toxicity.
    scores = n_toxic * np.log(p_toxic / prior) + n_clean * np.log(
        (1 - p_toxic + 1e-12) / (1 - prior)
    )
    scores[p_toxic < (1 + prior) / 2] = 0
    top_indices = np.argsort(-scores, kind="stable")[:VOCABULARY_SIZE]
    return candidates[top_indices[scores[top_indices] >= _MIN_SUBWORD_SCORE]]


def _build_subword_bags(
    texts: Sequence[str], vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of weighted subword counts, with a row per text and a column per embedding."""
    hash_to_id = np.full(2**_HASH_BITS, _OTHER, np.uint16)
    hash_to_id[vocabulary] = np.arange(len(vocabulary)) + _END + 1
    for start in range(0, len(texts), 256):
        batch = texts[start : start + 256]
        bags = np.zeros((len(batch), len(vocabulary) + _END + 1))
        for text_indices, hashes in _hash_subwords(batch):
            subword_ids = hash_to_id.take(hashes.ravel())
            in_vocab = np.flatnonzero(subword_ids != _OTHER)
            np.add.at(
                bags,
                (text_indices[in_vocab % len(text_indices)], subword_ids[in_vocab]),
                1,
            )
            bags[:, _OTHER] += np.bincount(
                text_indices, (hashes > 0).sum(0, np.uint8), len(batch)
            )
        bags[:, _OTHER] = (bags[:, _OTHER] - bags[:, _END:].sum(axis=1)) * _OTHER_WEIGHT
        yield bags


def _normalize_bags(bags: np.ndarray) -> np.ndarray:
    """Add the end-of-text token to each bag and normalize its weights to sum to 1."""
    counts = bags + _END_WEIGHT * (np.arange(bags.shape[1]) == _END)
    return (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A subword vocabulary, its embeddings, and a softmax over the clean and toxic classes."""

    vocabulary: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: np.ndarray, n_steps: int = 400
    ) -> "ToxicityModel":
        """Train the embeddings and the softmax layer jointly."""
        vocabulary = _select_vocabulary(texts, labels)
        bags = np.concatenate(
            list(map(_normalize_bags, _build_subword_bags(texts, vocabulary)))
        )
        weights = {
            "embeddings": np.zeros((bags.shape[1], EMBEDDING_DIM), np.float32),
            "softmax": np.random.default_rng(0)
            .normal(0, 0.3, (EMBEDDING_DIM, 2))
            .astype("f4"),
        }
        model = cls(vocabulary, weights)

        def compute_gradients(batch: np.ndarray) -> Weights:
            features = bags[batch]
            pooled = features @ weights["embeddings"]
            errors = (model._toxic_share(pooled) - labels[batch]) / len(batch)
            d_logits = np.column_stack([-errors, errors])
            d_pooled = d_logits @ weights["softmax"].T
            gradients = {
                "embeddings": features.T @ d_pooled,
                "softmax": pooled.T @ d_logits,
            }
            return {
                name: gradients[name] + _WEIGHT_DECAY * weights[name]
                for name in gradients
            }

        minimize(
            weights,
            compute_gradients,
            len(texts),
            n_steps=n_steps,
            batch_size=256,
            rate=0.02,
        )
        return model

    def _toxic_share(self, pooled: np.ndarray) -> np.ndarray:
        """Return the softmax probability of the toxic class for mean-pooled embeddings."""
        clean_logits, toxic_logits = (pooled @ self.weights["softmax"]).T
        return sigmoid(toxic_logits - clean_logits)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's maximum toxicity probability over the full text and its passages."""
        half_passages = [_HALF_PASSAGE_PATTERN.findall(text) or [""] for text in texts]
        text_starts = np.cumsum([0, *map(len, half_passages[:-1])])
        # The extra column of ones accumulates the total weight, the denominator of the mean.
        embeddings = self.weights["embeddings"]
        augmented = np.column_stack([embeddings, np.ones(len(embeddings))])
        bags = _build_subword_bags(
            list(chain.from_iterable(half_passages)), self.vocabulary
        )
        half_sums = np.concatenate([batch @ augmented for batch in bags])
        # Add each half to the previous one. A text's first row holds the full-text sum instead.
        sums = half_sums + np.roll(half_sums, 1, axis=0)
        sums[text_starts] = np.add.reduceat(half_sums, text_starts)
        sums += _END_WEIGHT * augmented[_END]
        return np.maximum.reduceat(
            self._toxic_share(sums[:, :-1] / sums[:, -1:]), text_starts
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit on a sample from ``collect_labelled_sample``, capped by ``bound``. Label 1 means toxic.

    Text is the only input feature. With no toxic examples, all scores are close to 0.
    """
    return ToxicityModel.fit(*collect_labelled_sample(docs, labels, label, bound))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Texts are never truncated, and score at least as high as their most toxic passage of
    ``PASSAGE_CHARS`` characters. Null text is scored as an empty string, and identical texts get
    the same score. Existing columns with the two output names are overwritten, and empty input
    produces empty output. Requires no shuffle.
    """
    return with_predictions(docs, score_column(docs, model.scores), threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    return docs.where(score_column(docs, model.scores) < threshold)
