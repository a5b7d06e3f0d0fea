"""Score document quality with attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages. Each passage is encoded and weighted by gated attention, and the
weighted sum is scored. Only document-level labels are needed: the attention learns which passages
determine the label, so low-quality passages are not averaged out by the surrounding prose.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from spendrisk.llm.expressions import DOC_ID
from spendrisk.llm.learning import (
    Adam,
    SampleLimits,
    collect_sample,
    join_labels,
    sigmoid,
)
from spendrisk.llm.tasks import combine_hashes, map_text, hash_windows, hash_words

MIN_SCORE = 0.3

# Byte classes used as passage features. Whitespace comes first; an extra final class covers all other bytes.
_BYTE_CLASSES = (
    " \t\r\v\f",
    "\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            _NUM_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ]
)
_NGRAM_SIZES = (3, 8)
_NUM_FEATURES = _NUM_BYTE_CLASSES + len(_NGRAM_SIZES) + 3


@dataclass(frozen=True)
class QualityTrainingConfig:
    sample: SampleLimits = SampleLimits()
    passage_words: int = 64
    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 1_500
    batch_documents: int = 48
    rate: float = 0.02
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    weights: dict[str, np.ndarray]
    passage_words: int

    def assessment(self) -> Column:
        """Return a struct of ``score``, ``n_passages`` and ``key_passage`` (the index with the highest attention)."""

        def score_text(text: str) -> tuple[float, int, int]:
            forward = _ForwardPass(
                self.weights, [extract_passage_features(text, self.passage_words)]
            )
            return forward.scores[0], len(forward.attention), forward.attention.argmax()

        return map_text(
            score_text, "score double, n_passages bigint, key_passage bigint"
        )

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return the id and ``assessment`` fields for every row, including duplicates and rows with a null id.

        Null or empty text is scored as one empty passage, and long text is scored on all its passages.
        Other columns are ignored, and empty input produces an empty result.
        """
        return docs.select(DOC_ID, self.assessment().alias("assessment")).select(
            DOC_ID, "assessment.*"
        )

    def drop_rejected(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Keep rows whose ``assess`` score is at least ``min_score``, preserving all columns."""
        return docs.filter(self.assessment().score >= min_score)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit on a bounded sample of documents with a 0/1 label in ``label_col``. If there are none, every score is 0.5."""
    features = map_text(
        lambda text: extract_passage_features(text, training.passage_words).ravel(),
        "array<float>",
    )
    sample = collect_sample(
        join_labels(docs, labels, label_col), features, training.sample
    )
    bags = [
        bag.values.to_numpy().reshape(-1, _NUM_FEATURES) for bag in sample["features"]
    ]
    targets = sample[label_col].to_numpy()

    rng = np.random.default_rng(training.seed)
    optimizer = Adam(_init_weights(training, rng))
    for step in range(training.steps if bags else 0):
        batch_indices = rng.integers(len(bags), size=training.batch_documents)
        gradients = _ForwardPass(
            optimizer.weights, [bags[i] for i in batch_indices]
        ).gradients(targets[batch_indices])
        for name in gradients:
            gradients[name] += training.weight_decay * optimizer.weights[name]
        optimizer.step(gradients, training.rate * (1 - step / training.steps))
    return QualityModel(optimizer.weights, training.passage_words)


def extract_passage_features(text: str, passage_words: int) -> np.ndarray:
    """Return one feature row per passage: byte class ratios, word repetition ratios and relative length.

    The text is split into passages of equal length. Features are square-root transformed to give
    rare characters more weight.
    """
    word_hashes = hash_words(text)
    if len(word_hashes) == 0:
        return np.zeros((1, _NUM_FEATURES), np.float32)
    num_passages = math.ceil(len(word_hashes) / passage_words)
    word_bounds = np.arange(num_passages + 1) * len(word_hashes) // num_passages
    word_counts = np.diff(word_bounds)

    byte_classes = _BYTE_TO_CLASS[np.frombuffer(f" {text}".encode(), np.uint8)]
    word_starts = np.flatnonzero((byte_classes[:-1] < 2) & (byte_classes[1:] >= 2))
    byte_lengths = np.diff(
        word_starts[word_bounds[1:-1]], prepend=0, append=len(byte_classes)
    )
    bins = (
        np.repeat(np.arange(num_passages) * _NUM_BYTE_CLASSES, byte_lengths)
        + byte_classes
    )
    byte_ratios = (
        np.bincount(bins, minlength=num_passages * _NUM_BYTE_CLASSES).reshape(
            num_passages, _NUM_BYTE_CLASSES
        )
        / byte_lengths[:, None]
    )

    # Flag words that repeat the previous word, recur in their passage, or start an n-gram that recurs in the text.
    repeat_flags = np.zeros((2 + len(_NGRAM_SIZES), len(word_hashes)))
    repeat_flags[0, 1:] = word_hashes[1:] == word_hashes[:-1]
    repeat_flags[
        1,
        _find_duplicate_indices(
            combine_hashes(
                np.repeat(np.arange(num_passages, dtype=np.uint64), word_counts),
                word_hashes,
            )
        ),
    ] = 1
    for row, ngram_size in enumerate(_NGRAM_SIZES, start=2):
        repeat_flags[
            row, _find_duplicate_indices(hash_windows(word_hashes, ngram_size))
        ] = 1
    repeat_ratios = (
        np.add.reduceat(repeat_flags, word_bounds[:-1], axis=1) / word_counts
    )
    return np.sqrt(
        np.column_stack([byte_ratios, repeat_ratios.T, word_counts / passage_words]),
        dtype=np.float32,
    )


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    return order[np.concatenate([ties, ties + 1])]


def _init_weights(
    training: QualityTrainingConfig, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    hidden_dim = training.hidden_units
    attention_dim = training.attention_units
    shapes = {
        "encoder": (_NUM_FEATURES, hidden_dim),
        "content": (hidden_dim, attention_dim),
        "gate": (hidden_dim, attention_dim),
        "attention": (attention_dim,),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return random_weights | {
        "encoder_bias": np.zeros(hidden_dim),
        "output": np.zeros(hidden_dim),
        "output_bias": np.zeros(1),
    }


class _ForwardPass:
    """Forward pass over a batch of passage bags, with activations cached for backpropagation."""

    def __init__(self, weights: dict[str, np.ndarray], bags: Sequence[np.ndarray]):
        bag_sizes = [len(bag) for bag in bags]
        offsets = np.cumsum(bag_sizes) - bag_sizes
        self.weights = weights
        self.passages = np.concatenate(bags)
        self.bag = np.repeat(np.arange(len(bags)), bag_sizes)
        self.encoded = np.tanh(
            self.passages @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content, self.gate = np.tanh(self.encoded @ weights["content"]), sigmoid(
            self.encoded @ weights["gate"]
        )
        logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[self.bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, offsets)[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, offsets)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        attention = self.attention[:, None]
        grad_output = (self.scores - targets) / len(targets)
        grad_pooled = np.outer(grad_output, weights["output"])[self.bag]
        grad_logits = (
            attention * grad_pooled * (self.encoded - self.pooled[self.bag])
        ).sum(axis=1)
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * self.gate * (1 - self.content**2)
        grad_gate = grad_product * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            attention * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_hidden = grad_encoded * (1 - self.encoded**2)
        return {
            "encoder": self.passages.T @ grad_hidden,
            "encoder_bias": grad_hidden.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": grad_logits @ (self.content * self.gate),
            "output": grad_output @ self.pooled,
            "output_bias": grad_output.sum(keepdims=True),
        }
