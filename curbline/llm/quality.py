"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded from its
character-class bigram frequencies and its repetition rate. Gated attention learns which passages
matter, and their weighted mean is scored. As a result, a clean header and footer can't mask a
low-quality body, and the model doesn't depend on any language's vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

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

PASSAGE_BYTES = 256
THRESHOLD = 0.7

# Character classes start at 1. Class 0 covers the rest: control characters and short-text padding.
_CHAR_CLASSES = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id * (code in codes)
            for class_id, codes in enumerate(_CHAR_CLASSES, 1)
        )
        for code in range(256)
    ],
    np.uint8,
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_FEATURES = _N_CHAR_CLASSES**2 + 1
_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_PASSAGE_BATCH_SIZE = 1024
_WEIGHT_DECAY = 1e-4


def split_passages(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all passages as rows of bytes, and the passage count per text (at least one).

    A text's last passage overlaps the previous one so that all passages have the same length.
    """
    parts, counts = [], []
    for data in map(str.encode, texts):
        n_before_last = max(len(data) - 1, 0) // PASSAGE_BYTES
        last = data[-PASSAGE_BYTES:].ljust(PASSAGE_BYTES, b"\0")
        parts += [data[: n_before_last * PASSAGE_BYTES], last]
        counts.append(n_before_last + 1)
    return np.frombuffer(b"".join(parts), np.uint8).reshape(
        -1, PASSAGE_BYTES
    ), np.array(counts)


def _batch_passages(passages: np.ndarray) -> list[np.ndarray]:
    return np.split(
        passages, range(_PASSAGE_BATCH_SIZE, len(passages), _PASSAGE_BATCH_SIZE)
    )


def passage_features(passages: np.ndarray) -> np.ndarray:
    """Build features from character-class bigram frequencies and the repeated byte 4-gram rate."""
    n_passages = len(passages)
    n_bigrams = _N_CHAR_CLASSES**2
    classes = _BYTE_TO_CHAR_CLASS[passages]
    bins = (
        classes[:, :-1] * _N_CHAR_CLASSES
        + classes[:, 1:]
        + np.arange(n_passages)[:, None] * n_bigrams
    )
    counts = np.bincount(bins.ravel(), minlength=n_passages * n_bigrams).reshape(
        -1, n_bigrams
    )
    shape = (n_passages, PASSAGE_BYTES - 3)
    strides = (PASSAGE_BYTES, 1)
    ngrams = np.sort(np.ndarray(shape, np.uint32, passages, strides=strides))
    n_repeats = np.count_nonzero(
        (ngrams[:, 1:] == ngrams[:, :-1]) & (ngrams[:, 1:] != 0), axis=1
    )
    repetition = 2 * n_repeats / np.maximum(np.count_nonzero(ngrams, axis=1), 1)
    return np.column_stack([np.sqrt(counts / PASSAGE_BYTES), repetition]).astype(
        np.float32
    )


def _attention_weights(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    """Apply softmax to the passages' attention logits within each bag."""
    starts = np.cumsum(bag_sizes) - bag_sizes
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
    )
    return exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), bag_sizes)


def _sum_by_bag(values: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(bag_sizes) - bag_sizes)


@dataclass(frozen=True)
class QualityModel:
    """Weights for the passage encoder, the gated attention and the output layer."""

    weights: Weights

    @classmethod
    def untrained(cls) -> "QualityModel":
        """Initialize a model with random weights from a fixed seed."""
        shapes = {
            "encoder": (_N_FEATURES, _ENCODING_DIM),
            "encoder_bias": (_ENCODING_DIM,),
            "content": (_ENCODING_DIM, _ATTENTION_DIM),
            "gate": (_ENCODING_DIM, _ATTENTION_DIM),
            "attention": (_ATTENTION_DIM,),
            "scorer": (_ENCODING_DIM,),
            "scorer_bias": (1,),
        }
        rng = np.random.default_rng(0)
        return cls({name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()})

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: np.ndarray, n_steps: int = 600
    ) -> "QualityModel":
        """Train all weights jointly on document-level labels."""
        passages, bag_sizes = split_passages(texts)
        features = np.concatenate(
            [passage_features(chunk) for chunk in _batch_passages(passages)]
        )
        bags = np.split(features, np.cumsum(bag_sizes)[:-1])
        model = cls.untrained()

        def grad_fn(batch: np.ndarray) -> Weights:
            batch_features = np.concatenate([bags[index] for index in batch])
            grads = model.gradients(batch_features, bag_sizes[batch], labels[batch])
            return {
                name: grads[name] + _WEIGHT_DECAY * model.weights[name]
                for name in grads
            }

        minimize(
            model.weights,
            grad_fn,
            len(texts),
            n_steps=n_steps,
            batch_size=48,
            rate=0.03,
        )
        return model

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each passage's encoding, tanh and gate activations, attention logit and logit."""
        weights = self.weights
        encodings = np.maximum(
            features @ weights["encoder"] + weights["encoder_bias"], 0
        )
        content = np.tanh(encodings @ weights["content"])
        gate = sigmoid(encodings @ weights["gate"])
        # The scorer is linear, so pooling the passage logits equals scoring the pooled encoding.
        logits = encodings @ weights["scorer"] + weights["scorer_bias"]
        return encodings, content, gate, (content * gate) @ weights["attention"], logits

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean bag log loss, given passage features ordered by bag."""
        weights = self.weights
        encodings, content, gate, attention_logits, passage_logits = self._layers(
            features
        )
        attention = _attention_weights(attention_logits, bag_sizes)
        bag_logits = _sum_by_bag(attention * passage_logits, bag_sizes)

        d_passage_logits = attention * np.repeat(
            (sigmoid(bag_logits) - labels) / len(bag_sizes), bag_sizes
        )
        d_attention_logits = d_passage_logits * (
            passage_logits - np.repeat(bag_logits, bag_sizes)
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encodings = (encodings > 0) * (
            np.outer(d_passage_logits, weights["scorer"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": features.T @ d_encodings,
            "encoder_bias": d_encodings.sum(axis=0),
            "content": encodings.T @ d_content,
            "gate": encodings.T @ d_gate,
            "attention": d_attention_logits @ (content * gate),
            "scorer": d_passage_logits @ encodings,
            "scorer_bias": d_passage_logits.sum(keepdims=True),
        }

    def weigh_passages(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's attention weight and logit, and the passage count per text."""
        passages, bag_sizes = split_passages(texts)
        outputs = [
            self._layers(passage_features(chunk))[-2:]
            for chunk in _batch_passages(passages)
        ]
        attention_logits, passage_logits = np.concatenate(outputs, axis=1)
        return (
            _attention_weights(attention_logits, bag_sizes),
            passage_logits,
            bag_sizes,
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        attention, passage_logits, bag_sizes = self.weigh_passages(texts)
        return sigmoid(_sum_by_bag(attention * passage_logits, bag_sizes))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit on a sample from ``collect_labelled_sample``, capped by ``bound``; 1 means high quality.

    Text is the only model input. Without any positive examples, all scores are close to 0.
    """
    return QualityModel.fit(*collect_labelled_sample(docs, labels, label, bound))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each full text's ``score`` in [0, 1], and ``predicted``: 1 at or above ``threshold``.

    Null texts are scored as empty strings, and identical texts get the same score. Existing columns
    with these names are overwritten. Empty input yields empty output. No shuffle is required.
    """
    return with_predictions(docs, score_column(docs, model.scores), threshold)
