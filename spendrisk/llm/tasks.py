"""Run a function of one text over Arrow batches, and hash words for such functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spendrisk.llm.expressions import text_or_empty

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text(function: Callable[[str], object], returns: str) -> Column:
    """``function`` of each row's whole text. Null counts as empty, and broken UTF-8 as U+FFFD."""
    return map_text_with_setup(lambda: function, returns)


def map_text_with_setup(
    setup: Callable[[], Callable[[str], object]], returns: str
) -> Column:
    """``per_text`` for a function that each task builds for itself."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def each_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = setup()
        for texts in batches:
            yield pa.array([function(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(each_text, result_type)(make_valid_utf8(text_or_empty()))


def hash_words(text: str) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, with A to Z in lower case."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of 64-bit values."""
    mixed = (left * _HASH_MULTIPLIER) ^ right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values. Fewer values than that make one run, and none make none."""
    width = max(min(width, len(hashes)), 1)
    windows = hashes[: len(hashes) - width + 1]
    for ahead in range(1, width):
        windows = combine_hashes(windows, hashes[ahead : ahead + len(windows)])
    return windows
