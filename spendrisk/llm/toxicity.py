"""Score toxicity with a classifier chain (Read et al., 2011).

Each category has a sparse logistic regression over binary bag-of-words features and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so later classifiers learn how reliable the earlier ones are on unseen text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    log,
    lower,
    when,
)

from spendrisk.functions.numeric import flag
from spendrisk.llm.expressions import (
    ALPHANUMERIC_PATTERN,
    DOC_ID,
    TEXT,
    nested_literal,
    find_all,
    text_or_empty,
)
from spendrisk.llm.learning import Adam, SampleLimits, collect_sample, sigmoid
from spendrisk.runtime import stage

# Seed words per toxicity category. Only used to categorize examples that are already labeled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# G-test critical value at p = 0.01.
_G_TEST_CRITICAL_VALUE = 6.63
# Even stop words are significant in a large corpus, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class ChainTrainingConfig:
    sample: SampleLimits = SampleLimits()
    folds: int = 3
    steps: int = 200
    rate: float = 0.5
    l1: float = 1.0
    l2: float = 0.1


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """Sparse binary document-term matrix, stored as (text index, word index) pairs."""

    texts: np.ndarray
    words: np.ndarray
    text_count: int
    word_count: int

    @classmethod
    def of(cls, word_lists: pa.Array, vocabulary: Sequence[str]) -> _DocumentTermMatrix:
        word_ids = pc.index_in(
            pc.list_flatten(word_lists), pa.array(vocabulary, pa.string())
        )
        text_ids = pc.list_parent_indices(word_lists).filter(word_ids.is_valid())
        return cls(
            text_ids.to_numpy(),
            word_ids.drop_null().to_numpy().astype(np.int64),
            len(word_lists),
            len(vocabulary),
        )

    def probabilities(
        self, weights: Mapping[str, np.ndarray], earlier: np.ndarray
    ) -> np.ndarray:
        word_logits = np.bincount(
            self.texts, weights["words"][self.words], self.text_count
        )
        return sigmoid(word_logits + earlier @ weights["earlier"] + weights["bias"])


@dataclass(frozen=True)
class ToxicityChain:
    vocabulary: tuple[str, ...]
    links: dict[str, dict[str, np.ndarray]]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's document ID and a ``<category>_score`` probability per classifier in the chain.

        Duplicates and rows with a null ID are scored too. Null or empty text is scored like
        text with no vocabulary words, and long text is not truncated. Other columns are
        ignored, and empty input returns an empty result.
        """

        def score_batch(word_lists: pa.Array) -> pa.Array:
            presence = _DocumentTermMatrix.of(word_lists, self.vocabulary)
            scores = np.empty((len(word_lists), 0))
            for weights in self.links.values():
                scores = np.column_stack(
                    [scores, presence.probabilities(weights, scores)]
                )
            return pa.array(list(scores), pa.list_(pa.float64()))

        scored_df = docs.select(
            DOC_ID,
            arrow_udf(score_batch, "array<double>")(_distinct_words()).alias("scores"),
        )
        return scored_df.select(
            DOC_ID,
            *(
                scored_df.scores[i].alias(f"{name}_score")
                for i, name in enumerate(self.links)
            ),
        )


def with_category_labels(
    examples: DataFrame,
    label_col: str,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Add a binary label per category, set when ``label_col`` is 1 and the text contains one of its seed words."""
    is_toxic = col(label_col) == 1
    words = _distinct_words()
    seed_matches = {
        category: arrays_overlap(words, nested_literal(list(seeds), "array<string>"))
        for category, seeds in seed_words.items()
    }
    return examples.withColumns(
        {
            category: flag(is_toxic & has_seed)
            for category, has_seed in seed_matches.items()
        }
    )


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig = ChainTrainingConfig(),
) -> ToxicityChain:
    """Fit one classifier per binary label column in ``categories``, in order. Rows with a null label are dropped.

    Feature selection runs on all deduplicated examples, and weights are fitted on a bounded sample. The
    vocabulary is limited to significant words in that sample, since no other word could get a weight.
    With no training examples, every probability is 0.5.
    """
    examples = stage(
        examples.select(TEXT, *categories).dropna(subset=list(categories)).distinct(),
        "examples",
    )
    sample = collect_sample(examples, _distinct_words(), training.sample)
    word_lists = sample["features"].combine_chunks()
    significant_words = _select_significant_words(
        examples, categories, pc.unique(pc.list_flatten(word_lists))
    )
    vocabulary = tuple(significant_words)
    strengths = np.array(list(significant_words.values()))
    presence = _DocumentTermMatrix.of(word_lists, vocabulary)
    fit = partial(_fit_logistic_regression, presence, strengths, training)
    fold_ids = np.arange(len(sample)) % training.folds

    classifiers = {}
    earlier = np.empty((len(sample), 0))
    for category in categories:
        targets = sample[category].to_numpy()
        classifiers[category] = fit(earlier, targets, fold_ids >= 0)
        if category != categories[-1]:
            out_of_fold = np.empty(len(sample))
            for fold in range(training.folds):
                weights = fit(earlier, targets, fold_ids != fold)
                out_of_fold[fold_ids == fold] = presence.probabilities(
                    weights, earlier
                )[fold_ids == fold]
            earlier = np.column_stack([earlier, out_of_fold])
    return ToxicityChain(vocabulary, classifiers)


def _distinct_words() -> Column:
    return array_distinct(find_all(lower(text_or_empty()), ALPHANUMERIC_PATTERN))


def _select_significant_words(
    examples: DataFrame, categories: Sequence[str], candidates: pa.Array
) -> dict[str, float]:
    """Return the ``candidates`` over-represented in at least one category, mapped to their G statistic."""
    counts = [
        count("*").alias("_texts"),
        *(count_if(col(name) == 1).alias(name) for name in categories),
    ]
    totals = examples.agg(*counts).first()

    def g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    def g_statistic(category: str) -> Column:
        n_texts = col("_texts")
        n_positive = col(category)
        base_rate = totals[category] / max(totals["_texts"], 1)
        is_overrepresented = (
            n_positive * (1 - base_rate)
            > _MIN_ODDS_RATIO * (n_texts - n_positive) * base_rate
        )
        return when(
            is_overrepresented,
            g_term(n_positive, n_texts * base_rate)
            + g_term(n_texts - n_positive, n_texts * (1 - base_rate)),
        )

    significant_df = (
        examples.select(explode(_distinct_words()).alias("_word"), *categories)
        .groupBy("_word")
        .agg(*counts)
        .select(
            "_word", array_max(array(*map(g_statistic, categories))).alias("strength")
        )
        .filter(col("strength") >= _G_TEST_CRITICAL_VALUE)
        .join(
            examples.sparkSession.createDataFrame(pa.table({"_word": candidates})),
            "_word",
            "semi",
        )
    )
    return dict(sorted(significant_df.collect()))


def _fit_logistic_regression(
    presence: _DocumentTermMatrix,
    strengths: np.ndarray,
    training: ChainTrainingConfig,
    earlier: np.ndarray,
    targets: np.ndarray,
    used: np.ndarray,
) -> dict[str, np.ndarray]:
    """Fit an elastic-net logistic regression on rows in the ``used`` mask, penalizing words inversely to their G statistic."""
    log_odds = np.log((targets[used].sum() + 0.5) / ((1 - targets[used]).sum() + 0.5))
    weights = {
        "words": np.zeros(presence.word_count),
        "earlier": np.zeros(earlier.shape[1]),
        "bias": np.array([log_odds]),
    }
    optimizer = Adam(weights, l1={"words": training.l1 / strengths})
    for step in range(training.steps):
        errors = (presence.probabilities(weights, earlier) - targets) * used
        word_gradients = np.bincount(
            presence.words, errors[presence.texts], presence.word_count
        )
        gradients = {
            "words": word_gradients + training.l2 / strengths * weights["words"],
            "earlier": errors @ earlier + training.l2 * weights["earlier"],
            "bias": errors.sum(keepdims=True),
        }
        optimizer.step(gradients, training.rate * (1 - step / training.steps))
    return weights
