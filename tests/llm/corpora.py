"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "size",
    "words",
    "count",
    "label",
    "copies",
    "n_words",
    "_draw",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_words(seed: object, word_count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(word_count)
    ]


def generate_prose(seed: object, word_count: int = 80) -> str:
    words = generate_words(seed, word_count)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields are optional."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


LONG_DOC_ID = 5
EDGE_CASE_ROWS = (
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, "Ünï cödé 😀 İ\x00 #1 ǅ", None, "a"),
    (LONG_DOC_ID, generate_prose("long", 120_000), "en", "b"),
    (6, "x" * 100_000, "en", "b"),
    (7, generate_prose("twice"), "en", "a"),
    (7, generate_prose("twice"), "en", "a"),
    (8, generate_prose("tie"), "en", None),
    (-(2**63), generate_prose("tie"), "en", None),
    (None, generate_prose("no id"), "en", "a"),
    (None, generate_prose("no id either"), "en", "a"),
)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    return docs_df.withColumns({name: docs_df.source for name in COLLIDING_COLUMNS})


def assert_one_result_per_row(result_rows: list) -> None:
    assert sorted(repr(row.doc_id) for row in result_rows) == sorted(
        repr(row[0]) for row in EDGE_CASE_ROWS
    )
