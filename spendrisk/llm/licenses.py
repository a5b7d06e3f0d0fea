"""Detect licences in documents using the Dice coefficient over word bigrams.

A licence may span a whole document or a single sentence, so the candidate passages are each sentence,
line, paragraph and run of licence-like lines or sentences, plus the full text. Two lossless filters
prune most comparisons: a passage must have a bigram count close to the template's and contain an
anchor word. Everything runs as built-in expressions in a single scan, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    contains,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spendrisk.llm.expressions import (
    ALPHANUMERIC_PATTERN,
    DOC_ID,
    nested_literal,
    expand_struct,
    find_all,
    let,
    text_or_empty,
)
from spendrisk.llm.license_templates import TEMPLATES, Template
from spendrisk.runtime import create_literal_df

_TEMPLATE_SCHEMA = "array<struct<license string, form string, bigrams array<string>, fewest int, most int>>"
# A line or sentence is licence-like if at least this fraction of its words occurs in the templates.
_MIN_LEGAL_WORD_RATIO = 0.6
_SEPARATOR = "\x1e"
_SENTENCE_END_PATTERN = r"(?<=[.!?])"
# Number of leading words used to detect the start of a multi-sentence template.
_PREFIX_WORDS = 5


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.85
) -> DataFrame:
    """Return each row's ``matches``, plus the ``license`` and ``dice`` of the match with the most shared bigrams.

    Each passage matches only its best template, and is dropped if nested in a passage with a stronger
    match. Ties resolve to the first licence in sort order. Unmatched texts, including null and empty
    ones, get a null licence and a ``dice`` of 0. Long texts are not truncated. Duplicate rows and rows
    with a null id are processed normally, extra columns are ignored, and empty input gives an empty
    result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}")
    catalogue = _TemplateCatalogue.of(docs.sparkSession, templates, min_dice)
    doc_matches = docs.select(
        DOC_ID,
        expand_struct(struct(catalogue.matches(text_or_empty()).alias("matches"))),
    )
    best_match = get("matches", 0)
    return doc_matches.select(
        DOC_ID,
        best_match.license.alias("license"),
        coalesce(best_match.dice, lit(0.0)).alias("dice"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license" and "https" to "http"."""
    normalized = replace(
        replace(lower(text), lit("licenc"), lit("licens")), lit("https:"), lit("http:")
    )
    return find_all(normalized, ALPHANUMERIC_PATTERN)


def _bigrams(words: Column) -> Column:
    pairs = transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    return array_distinct(F.filter(pairs, isnotnull))


def _has_multiple_sentences(text: Column) -> Column:
    return text.rlike(rf"{_SENTENCE_END_PATTERN}\s+\S")


@dataclass(frozen=True)
class _TemplateCatalogue:
    """Templates as query plan literals. Each has ``fewest`` and ``most``, the bounds on a match's bigram count.

    ``openings`` is a regex matching the start of any multi-sentence template, and
    ``fewest_in_run`` is the minimum ``fewest`` across those templates.
    """

    templates: Column
    anchors: Column
    vocabulary: Column
    openings: str
    fewest_in_run: int
    min_dice: float

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Sequence[Template], min_dice: float
    ) -> _TemplateCatalogue:
        df = create_literal_df(
            spark, map(vars, templates), "license string, form string, text string"
        )
        prefix_pattern = array_join(
            F.slice(_tokenize(col("text")), 1, _PREFIX_WORDS), r"[^\p{L}\p{N}]+"
        )
        prefix = when(_has_multiple_sentences(col("text")), prefix_pattern).alias(
            "opening"
        )
        rows = df.select(
            "license",
            "form",
            let(_tokenize(col("text")), _bigrams).alias("bigrams"),
            prefix,
        ).collect()
        ratio = Fraction(str(min_dice)) / (2 - Fraction(str(min_dice)))
        entries, anchors, vocabulary = [], set(), set()
        for row in (row for row in rows if row.bigrams):
            min_bigrams = math.ceil(len(row.bigrams) * ratio)
            max_bigrams = math.floor(len(row.bigrams) / ratio)
            entries.append(row.asDict() | {"fewest": min_bigrams, "most": max_bigrams})
            pairs = [bigram.split() for bigram in row.bigrams]
            vocabulary.update(*pairs)
            # A match shares at least ``min_bigrams`` bigrams, so once fewer than that lack an anchor, every
            # match must contain one. Prefer long words because they are rare in other texts.
            while (
                len(unanchored := [pair for pair in pairs if anchors.isdisjoint(pair)])
                >= min_bigrams
            ):
                anchors.add(
                    max((word for pair in unanchored for word in pair), key=len)
                )
        word_lists = (
            nested_literal(sorted(words), "array<string>")
            for words in (anchors, vocabulary)
        )
        multi_sentence_entries = [entry for entry in entries if entry["opening"]]
        prefixes = (
            "|".join(sorted({entry["opening"] for entry in multi_sentence_entries}))
            or "^"
        )
        min_run_bigrams = min(
            (entry["fewest"] for entry in multi_sentence_entries), default=0
        )
        return cls(
            nested_literal(entries, _TEMPLATE_SCHEMA),
            *word_lists,
            f"(?iu)(?={prefixes})",
            min_run_bigrams,
            min_dice,
        )

    def matches(self, text: Column) -> Column:
        passages = when(
            self._has_anchor(text), F.filter(self._passages(text), self._has_anchor)
        )
        best_matches = transform(coalesce(passages, array()), self._best_match)
        return let(
            F.filter(best_matches, lambda match: match.dice >= self.min_dice),
            _drop_nested_matches,
        )

    def _has_anchor(self, text: Column) -> Column:
        return arrays_overlap(_tokenize(text), self.anchors)

    def _looks_legal(self, words: Column) -> Column:
        return size(array_except(words, self.vocabulary)) <= size(
            array_distinct(words)
        ) * (1 - _MIN_LEGAL_WORD_RATIO)

    def _passages(self, text: Column) -> Column:
        lines = split(text, "\n")
        masked = transform(
            lines,
            lambda line: when(let(_tokenize(line), self._looks_legal), line).otherwise(
                _SEPARATOR
            ),
        )
        line_runs = split(array_join(masked, "\n"), f"\n?{_SEPARATOR}\n?")
        sentences = split(text, rf"{_SENTENCE_END_PATTERN}\s+")
        paragraphs = split(text, r"\n[^\p{L}\p{N}\n]*\n")
        # A licence may directly follow another licence or text with no full stop, so also split at template prefixes.
        segments = array_distinct(concat(array(text), split(text, self.openings)))
        sentence_runs = flatten(transform(segments, self._sentence_runs))
        return array_distinct(
            concat(sentences, lines, paragraphs, line_runs, sentence_runs, array(text))
        )

    def _sentence_runs(self, text: Column) -> Column:
        """Return runs of licence-like sentences, preserving whitespace because nesting is detected by substring match."""
        sentences = split(text, rf"{_SENTENCE_END_PATTERN}(?=\s)")
        masked = transform(
            sentences,
            lambda sent: when(let(_tokenize(sent), self._looks_legal), sent).otherwise(
                _SEPARATOR
            ),
        )
        runs = F.filter(
            split(array_join(masked, ""), rf"{_SEPARATOR}+\s*"), _has_multiple_sentences
        )
        return F.filter(
            runs, lambda run: size(let(_tokenize(run), _bigrams)) >= self.fewest_in_run
        )

    def _best_match(self, passage: Column) -> Column:
        def select_best(bigrams: Column) -> Column:
            def score_template(template: Column) -> Column:
                def build_match(shared_count: Column) -> Column:
                    dice = 2 * shared_count / (size(bigrams) + size(template.bigrams))
                    template_cols = (
                        template[field].alias(field) for field in ("license", "form")
                    )
                    return struct(
                        *template_cols,
                        dice.alias("dice"),
                        shared_count.alias("shared"),
                        passage.alias("passage"),
                    )

                return let(
                    size(array_intersect(bigrams, template.bigrams)), build_match
                )

            candidates = F.filter(
                self.templates,
                lambda template: size(bigrams).between(template.fewest, template.most),
            )
            return get(
                _sort_matches_desc(transform(candidates, score_template), "dice"), 0
            )

        return let(let(_tokenize(passage), _bigrams), select_best)


def _sort_matches_desc(matches: Column, *fields: str) -> Column:
    keyed_matches = transform(
        matches,
        lambda match: struct(
            *(-match[field] for field in fields), match.alias("match")
        ),
    )
    return sort_array(keyed_matches)["match"]


def _drop_nested_matches(matches: Column) -> Column:
    """Rank matches by shared bigrams and drop any whose passage contains, or is contained in, a higher-ranked one."""

    def drop_nested(ranked: Column) -> Column:
        def is_not_nested(match: Column, i: Column) -> Column:
            def is_nested(other: Column) -> Column:
                return contains(other.passage, match.passage) | contains(
                    match.passage, other.passage
                )

            return ~exists(F.slice(ranked, 1, i), is_nested)

        return F.filter(ranked, is_not_nested)

    return let(_sort_matches_desc(matches, "shared", "dice"), drop_nested)
