"""Text column expressions shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

DOC_ID = "doc_id"
TEXT = "text"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty() -> Column:
    return coalesce(col(TEXT), lit(""))


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string instead of passing each element to Spark."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Catalyst would otherwise re-evaluate it at each reference."""
    return F.transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns, evaluating it once regardless of downstream filters."""
    return inline(array(struct_col))


def row_key(*content_cols: str) -> Column:
    """Build a non-null key that rows share only if their id and ``content_cols`` values are equal."""
    return concat_ws(":", DOC_ID, xxhash64(*content_cols, *map(isnull, content_cols)))


def transform_by_key(
    docs: DataFrame, key: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter or duplicate documents with a ``transform`` on ``key``, nesting their columns to avoid name collisions."""
    return transform(docs.select(key.alias("key"), struct("*").alias("row"))).select(
        "row.*"
    )
