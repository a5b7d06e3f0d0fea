"""Heuristic quality rules, with results stored as per-document metrics and a failure bitmask.

Text is scanned once. Policies and ablations are then bitwise operations on the results, which take
a few bytes per document. Only built-in expressions are used, and computing metrics needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    call_function,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spendrisk.llm.expressions import (
    DOC_ID,
    WORD_PATTERN,
    nested_literal,
    expand_struct,
    find_all,
    let,
    text_or_empty,
)

FAILURE_BITS = "failure_bits"

Rules = Mapping[str, Callable[[Column], Column]]

# Each rule is a predicate on the text metrics that is true on failure. Its position here is its bit index.
RULES: Rules = {
    "too_short": lambda metrics: metrics.n_words < 50,
    "repeated_phrases": lambda metrics: 100 * metrics.n_repeat_words
    > 50 * metrics.n_words,
    "symbol_heavy": lambda metrics: 100 * metrics.n_symbols > 10 * metrics.n_words,
    "shouting": lambda metrics: 100 * metrics.n_capitals > 60 * metrics.n_letters,
    "repeated_lines": lambda metrics: 100 * metrics.n_dup_lines > 30 * metrics.n_lines,
    "odd_word_length": lambda metrics: ~metrics.word_chars.between(
        3 * metrics.n_words, 10 * metrics.n_words
    ),
    "few_letters": lambda metrics: 100 * metrics.n_letters < 60 * metrics.word_chars,
    "unfinished_lines": lambda metrics: 100 * metrics.n_finished_lines
    < 20 * metrics.n_lines,
}

_MAX_RULES = 63
_NGRAM_SIZE = 3
_LINE_END_PATTERN = r"""[.!?"'”。！？][ \t\r]*+(?:\n|\z)"""


@dataclass(frozen=True)
class QualityPolicy:
    """Reject a document that fails any ``fatal`` rule or more than ``max_warnings`` of the ``warnings`` rules."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    max_warnings: int = 1

    def accepts(self, failure_bits: Column, rule_names: Sequence[str]) -> Column:
        warning_count = bit_count(
            failure_bits.bitwiseAND(_build_bitmask(self.warnings, rule_names))
        )
        return (
            failure_bits.bitwiseAND(_build_bitmask(self.fatal, rule_names)) == 0
        ) & (warning_count <= self.max_warnings)


BASE_POLICY = QualityPolicy("1", fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    "2",
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting"),
    warnings=("repeated_lines", "odd_word_length", "few_letters", "unfinished_lines"),
)


@dataclass(frozen=True)
class RuleResults:
    """Each document's id, metrics and ``failure_bits``. That column's metadata lists the rule names in bit order."""

    entries: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, rules: Rules = RULES) -> RuleResults:
        """Evaluate the rules on every row, including duplicates and rows with a null id.

        Null text is treated as empty: all metrics are zero, so it fails ``too_short``. Long text is
        not truncated. Other columns are ignored, and empty input produces an empty result.
        """
        metrics_df = docs.select(
            DOC_ID, expand_struct(_compute_text_metrics(text_or_empty()))
        )
        failure_bits = _compute_failure_bits(struct(*metrics_df.columns), rules)
        return cls(
            metrics_df.select(
                "*", failure_bits.alias(FAILURE_BITS, metadata={"rules": list(rules)})
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleResults:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> RuleResults:
        """Write the results to a new Parquet directory and return them reloaded from it."""
        self.entries.write.parquet(path)
        return self.load(self.entries.sparkSession, path)

    @property
    def rule_names(self) -> list[str]:
        return self.entries.schema[FAILURE_BITS].metadata["rules"]

    def accepted(self, policy: QualityPolicy = CURRENT_POLICY) -> Column:
        """Return a boolean column indicating whether the policy accepts each row."""
        return policy.accepts(col(FAILURE_BITS), self.rule_names)

    def ablations(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """For each rule, count the documents that fail it and the rejected ones that would be accepted without it.

        ``implied_bits`` is the bitmask of rules failed by every document that fails this rule.
        """
        failure_bits = col(FAILURE_BITS)
        rule_mask = call_function("shiftleft", lit(1).cast("long"), col("bit"))
        fails_rule = failure_bits.bitwiseAND(rule_mask) != 0
        newly_accepted = ~self.accepted(policy) & policy.accepts(
            failure_bits.bitwiseAND(bitwise_not(rule_mask)), self.rule_names
        )
        return (
            self.entries.groupBy(FAILURE_BITS)
            .count()
            .select(
                "*",
                posexplode(nested_literal(self.rule_names, "array<string>")).alias(
                    "bit", "rule"
                ),
            )
            .groupBy("bit", "rule")
            .agg(
                F.sum(when(fails_rule, col("count")).otherwise(0)).alias("n_failing"),
                F.sum(when(newly_accepted, col("count")).otherwise(0)).alias(
                    "n_rescued"
                ),
                bit_and(when(fails_rule, failure_bits)).alias("implied_bits"),
            )
        )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, rules: Rules = RULES
) -> DataFrame:
    """Keep rows whose ``RuleResults.of`` entry the policy accepts, preserving all columns."""
    failure_bits = let(
        _compute_text_metrics(text_or_empty()),
        lambda metrics: _compute_failure_bits(metrics, rules),
    )
    return docs.filter(
        let(failure_bits, lambda bits: policy.accepts(bits, list(rules)))
    )


def _build_bitmask(selected_rules: Iterable[str], rule_names: Sequence[str]) -> int:
    if unknown := set(selected_rules) - set(rule_names):
        raise ValueError(f"The ledger has no rule named {', '.join(sorted(unknown))}.")
    return sum(1 << rule_names.index(name) for name in set(selected_rules))


def _compute_failure_bits(metrics: Column, rules: Rules) -> Column:
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A ledger holds at most {_MAX_RULES} rules.")
    bits = (
        when(predicate(metrics), 1 << bit_index).otherwise(0)
        for bit_index, predicate in enumerate(rules.values())
    )
    return sum(bits, lit(0).cast("long"))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(tokenized: Column) -> Column:
        word_chars = length(array_join(tokenized.words, ""))
        counts = {
            "n_words": size(tokenized.words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(tokenized.lines)
            - size(array_distinct(tokenized.lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(tokenized.words),
            "n_lines": size(tokenized.lines),
            "n_finished_lines": regexp_count(text, lit(_LINE_END_PATTERN)),
            "n_letters": word_chars - regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(find_all(text, WORD_PATTERN).alias("words"), lines.alias("lines")),
        build_metrics,
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    # Sorting integers is fast, so pack a 32-bit hash (high bits) with each position (low bits) to find
    # the few candidate duplicates. Only those are then sorted by their text.
    packed_hashes = transform(
        sequence(lit(0), size(words) - _NGRAM_SIZE),
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _find_duplicate_entries(
        packed_hashes, lambda entry: shiftright(entry, 32)
    )
    starts = transform(
        candidates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("at")
        ),
    )
    duplicates = _find_duplicate_entries(ngrams, lambda entry: entry.phrase)
    covered_positions = flatten(
        transform(
            duplicates, lambda entry: sequence(entry.at, entry.at + _NGRAM_SIZE - 1)
        )
    )
    return when(
        size(words) > _NGRAM_SIZE, size(array_distinct(covered_positions))
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by that key first."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, matches_neighbor)

    return let(sort_array(entries), filter_duplicates)
