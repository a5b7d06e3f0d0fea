"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds vocabulary matches, and a Viterbi pass tracks only the best score
and its token count. Segmentation follows the unigram models of SentencePiece and the
``tokenizers`` library, with scores accumulated in double precision as in ``tokenizers``:

* ties are broken in favor of the path with the longest final piece;
* an out-of-vocabulary character can be treated as unknown, with the minimum score minus 10;
* with byte fallback, unknown characters count as one token per byte; otherwise consecutive ones merge into one token.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spendrisk.llm.expressions import DOC_ID
from spendrisk.llm.tasks import map_text_with_setup

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Unigram pieces and their scores. Text is normalized only if ``normaliser`` holds a serialized model."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load a model's non-special pieces. Control symbols such as ``<s>`` are treated as plain text."""
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model.serialized_model_proto())

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, with an LRU cache of per-word counts."""
        normalize = (
            SentencePieceProcessor(model_proto=self.normaliser).normalize
            if self.normaliser
            else str
        )
        split = self._independent_parts().findall
        count = _ViterbiTokenCounter(self).count
        cached_count = functools.lru_cache(_WORD_CACHE_SIZE)(count)

        def count_text_tokens(text: str) -> int:
            parts = split(normalize(text))
            return sum(
                [
                    (
                        cached_count(part)
                        if len(part) <= _MAX_CACHED_WORD_LENGTH
                        else count(part)
                    )
                    for part in parts
                ]
            )

        return count_text_tokens

    def _independent_parts(self) -> re.Pattern:
        """Return a regex for segments whose counts can be summed, as no piece or run of unknowns spans two of them."""
        if _SPACE_MARKER not in self.scores or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self.scores
        ):
            return re.compile(".+", re.DOTALL)
        if self.byte_fallback and not any("\n" in piece for piece in self.scores):
            return re.compile(
                f"{_SPACE_MARKER}+[^{_SPACE_MARKER}\n]*|[^{_SPACE_MARKER}\n]+|\n"
            )
        return re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*|[^{_SPACE_MARKER}]+")


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return the document ID and ``n_tokens`` for every row, including duplicates and rows with a null ID.

    Null or empty text has zero tokens, and long text is not truncated. Other columns are
    ignored, and empty input returns an empty result. No shuffle is required.
    """
    return docs.select(
        DOC_ID, map_text_with_setup(vocabulary.counter, "bigint").alias("n_tokens")
    )


class _ViterbiTokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary):
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, text: str) -> int:
        matches_by_end = [[] for _ in text]
        for end_index, piece in self.automaton.iter(text):
            matches_by_end[end_index].append(piece)

        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        for char, pieces in zip(text, matches_by_end):
            best_score, count, length = -math.inf, 0, 0
            # The automaton yields the longest piece first, so the strict comparison keeps it on ties.
            for length, score in pieces:
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
            is_unknown = length != 1 and scores[-1] + self.unknown_score > best_score
            if is_unknown:
                best_score = scores[-1] + self.unknown_score
                count = counts[-1] + (
                    len(char.encode()) if self.byte_fallback else not prev_is_unknown
                )
            scores.append(best_score)
            counts.append(count)
            prev_is_unknown = is_unknown
        return counts[-1]
