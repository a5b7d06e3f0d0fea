"""Identify languages by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned by FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most
of them at exactly zero. Probabilities are then calibrated by temperature scaling on held-out
texts (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from spendrisk.llm.expressions import DOC_ID, TEXT
from spendrisk.llm.learning import SampleLimits, collect_sample
from spendrisk.llm.tasks import map_text
from spendrisk.runtime import create_literal_df

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LETTER_RE = regex.compile(_LETTER_PATTERN)
_NON_LETTER_RE = regex.compile(r"[^\p{L}\p{M} ]+ ?")
# 2**32 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.05, 20, 121)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2**bits`` buckets."""

    longest: int = 3
    bits: int = 18

    def counts(self, text: str) -> SparseVector:
        """Count the hashed n-grams of the lowercased text. Digits and punctuation are treated as spaces."""
        code_points = np.frombuffer(
            f" {_NON_LETTER_RE.sub(' ', text.lower())} ".encode("utf-32-le"), np.uint32
        )
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.longest):
            hashes.append(
                ((hashes[-1] ^ (hashes[-1] >> 15))[:-1] + code_points[offset:])
                * _HASH_MULTIPLIER
            )
        ngrams, counts = np.unique(
            np.concatenate(hashes) >> (32 - self.bits), return_counts=True
        )
        return ngrams.astype(np.int32), counts.astype(np.int32)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    grams: CharNgramHasher = CharNgramHasher()
    sample: SampleLimits = SampleLimits(max_rows=6_000, max_bytes=16 * 2**20)
    max_languages: int = 256
    calibration_share: float = 0.15
    epochs: int = 3
    rate: float = 4.0
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weight_rows`` maps n-grams to rows of ``weights``; zero-weight n-grams share row 0."""

    languages: tuple[str, ...]
    grams: CharNgramHasher
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, most likely language (``lang_pred``) and its probability (``score``).

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties resolve to the first language in sort order. Texts are never truncated.
        Duplicate rows and rows with a null id are processed normally, extra columns are ignored, and
        empty input gives an empty result.
        """

        def predict(text: str) -> tuple[str, float]:
            if not self.languages or not _LETTER_RE.search(text):
                return UNDETERMINED, 0.0
            ngrams, values = _tf_idf(self.grams.counts(text), self.idf)
            probabilities = _softmax(
                values @ self.weights[self.weight_rows[ngrams]] / self.temperature
            )
            return self.languages[probabilities.argmax()], float(probabilities.max())

        prediction = map_text(predict, "lang_pred string, score double")
        return docs.select(DOC_ID, prediction.alias("prediction")).select(
            DOC_ID, "prediction.*"
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    training: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Train on the documents that have a non-null ``label_col`` and contain at least one letter.

    Document frequencies are computed over all of them. The weights are fitted on a bounded sample
    that is balanced across languages as far as the available data allows.
    """
    examples = (
        docs.select(TEXT, col(label_col).alias("language"))
        .dropna()
        .filter(col(TEXT).rlike(_LETTER_PATTERN))
    )
    class_counts = dict(
        examples.groupBy("language").count().take(training.max_languages + 1)
    )
    if len(class_counts) > training.max_languages:
        raise ValueError(f"{label_col} has more than {training.max_languages} values.")
    languages = tuple(sorted(class_counts))
    idf = _compute_idf(examples, sum(class_counts.values()), training.grams)

    classes = (
        {"language": name, "target": i, "rarity": 1 / class_counts[name]}
        for i, name in enumerate(languages)
    )
    classes = create_literal_df(
        docs.sparkSession, classes, "language string, target int, rarity double"
    )
    counts = map_text(training.grams.counts, "grams array<int>, counts array<int>")
    sample = collect_sample(
        examples.join(broadcast(classes), "language"),
        counts,
        training.sample,
        col("rarity"),
    )
    vectors = [
        _tf_idf((row["grams"].values.to_numpy(), row["counts"].values.to_numpy()), idf)
        for row in sample["features"]
    ]
    targets = sample["target"].to_numpy()

    holdout_mask = _select_calibration_rows(targets, training.calibration_share)
    train_examples = [(vectors[i], targets[i]) for i in np.flatnonzero(~holdout_mask)]
    weight_rows, weights = _fit_ftrl(train_examples, len(languages), training)
    logits = np.array(
        [
            vectors[i][1] @ weights[weight_rows[vectors[i][0]]]
            for i in np.flatnonzero(holdout_mask)
        ]
    )
    temperature = (
        _fit_temperature(logits, targets[holdout_mask]) if holdout_mask.any() else 1.0
    )
    return LanguageModel(
        languages, training.grams, idf, weight_rows, weights, temperature
    )


def _compute_idf(
    examples: DataFrame, n_docs: int, hasher: CharNgramHasher
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(2**hasher.bits, np.int64)
        for batch in batches:
            for text in batch[0]:
                frequencies[hasher.counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"gram": np.flatnonzero(frequencies), "texts": frequencies[frequencies > 0]}
        )

    task_counts = examples.select(make_valid_utf8(TEXT).alias(TEXT)).mapInArrow(
        count_doc_frequencies, "gram long, texts long"
    )
    totals = task_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.bincount(
        totals["gram"].to_numpy(), totals["texts"].to_numpy(), 2**hasher.bits
    )
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _tf_idf(ngram_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    ngrams, counts = ngram_counts
    values = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
    return ngrams, values / np.linalg.norm(values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _select_calibration_rows(targets: np.ndarray, fraction: float) -> np.ndarray:
    """Return a holdout mask stratified by language, rounding down so that no language loses its only example."""
    holdout_mask = np.zeros(len(targets), bool)
    for target in np.unique(targets):
        rows = np.flatnonzero(targets == target)
        holdout_mask[rows[: int(len(rows) * fraction)]] = True
    return holdout_mask


def _fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    n_classes: int,
    training: LanguageTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return each n-gram's row index and the weight matrix. Row 0 is all zeros."""
    seen = np.zeros(2**training.grams.bits, bool)
    for (ngrams, _), _ in examples:
        seen[ngrams] = True
    ngram_to_row = np.cumsum(seen) - 1
    z, sum_sq = np.zeros((2, seen.sum(), n_classes), np.float32)

    def compute_weights(z_rows: np.ndarray, sum_sq_rows: np.ndarray) -> np.ndarray:
        denominator = (
            training.smoothing + np.sqrt(sum_sq_rows)
        ) / training.rate + training.l2
        return (np.clip(z_rows, -training.l1, training.l1) - z_rows) / denominator

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for i in rng.permutation(len(examples)):
            (ngrams, values), target = examples[i]
            rows = ngram_to_row[ngrams]
            z_rows, sum_sq_rows = z[rows], sum_sq[rows]
            weights = compute_weights(z_rows, sum_sq_rows)
            errors = _softmax(values @ weights).astype(np.float32)
            errors[target] -= 1
            gradient = np.outer(values, errors)
            sum_sq[rows] = new_sum_sq = sum_sq_rows + gradient**2
            z[rows] = (
                z_rows
                + gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(sum_sq_rows)) / training.rate * weights
            )

    weights = compute_weights(z, sum_sq)
    nonzero_mask = weights.any(axis=1)
    weight_rows = np.zeros(len(seen), np.int32)
    weight_rows[np.flatnonzero(seen)[nonzero_mask]] = np.arange(nonzero_mask.sum()) + 1
    return weight_rows, np.vstack(
        [np.zeros((1, n_classes), np.float32), weights[nonzero_mask]]
    )


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search by cross-entropy. Label smoothing of one pseudo-example avoids overconfidence on an error-free sample."""
    n_examples, n_classes = logits.shape
    soft_targets = (np.eye(n_classes)[targets] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    losses = [
        -(soft_targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
