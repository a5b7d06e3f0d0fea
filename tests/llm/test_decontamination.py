import random
import re

import pytest

from spendrisk.llm import queries
from spendrisk.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    LONG_DOC_ID,
    assert_one_result_per_row,
    make_edge_case_documents,
    make_documents,
    make_numbered_documents,
    generate_prose,
)

# Synthetic benchmark items.
QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of apples to the market and gives {1} a bag of {3} {4}. "
    "How many {4} does {0} have left after meeting {1} there?"
)
RACE_TEMPLATE = (
    "{0} runs {2} km in {3} minutes. {1} runs {4} km in {5} minutes. Who is faster?"
)
SERIES_TEMPLATE = "{} which of these is prime"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "kg")),
    (2, "which river runs through old towns"),
    (3, "Paris London Rome Madrid Berlin Vienna Oslo Lisbon Prague"),
    (4, "too short to tell"),
    (5, None),
    (6, ""),
    (7, QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "kg")),
    (8, RACE_TEMPLATE.format("Tom", "Ann", 5, 30, 8, 40)),
    (9, SERIES_TEMPLATE.format(list(range(10, 30)))),
]

# Each case is a passage and its expected (item_id, changed_slots), or None if it is not a leak.
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], (1, 0)),
    "upper case": (BENCHMARK_ITEMS[0][1].upper(), (1, 0)),
    "lower case without punctuation": (
        re.sub(r"\W+", "\n", BENCHMARK_ITEMS[0][1].lower()),
        (1, 0),
    ),
    "other values": (
        QUESTION_TEMPLATE.format("Zoë", "McKay", "1,250.5", "seven", "pounds"),
        (1, 9),
    ),
    "names swapped": (QUESTION_TEMPLATE.format("Ann", "Tom", 12, 5, "kg"), (1, 4)),
    "a word put in": (BENCHMARK_ITEMS[0][1].replace("a bag", "a small bag"), (1, 0)),
    "cut off": (" ".join(BENCHMARK_ITEMS[0][1].split()[:13]), (1, 0)),
    "a short quotation": (" ".join(BENCHMARK_ITEMS[0][1].split()[:9]), None),
    "inconsistent slots": (
        "Ida carries 3 pounds of apples to the market and gives Joe a bag of 4 miles. "
        "How many hours does Kim have left after meeting Lou there?",
        None,
    ),
    "slots of other types": (
        QUESTION_TEMPLATE.format(1, 2, "Tom", "Ann", "things"),
        None,
    ),
    "an item shorter than a window": (BENCHMARK_ITEMS[1][1], (2, 0)),
    "a short item that starts a sentence": (BENCHMARK_ITEMS[1][1].capitalize(), (2, 0)),
    "in the capitals of a headline": (
        re.sub(r"\w{4,}", lambda match: match[0].capitalize(), BENCHMARK_ITEMS[0][1]),
        (1, 0),
    ),
    "a list of names": (BENCHMARK_ITEMS[2][1], (3, 0)),
    "a list of other names": (
        "Lima Quito Cairo Accra Delhi Hanoi Seoul Tokyo Manila",
        None,
    ),
    "an item too short to search for": (BENCHMARK_ITEMS[3][1], None),
    "dense slots with other numbers": (
        RACE_TEMPLATE.format("Tom", "Ann", 6, 35, 9, 45),
        (8, 4),
    ),
    "dense slots with other names too": (
        RACE_TEMPLATE.format("Ida", "Joe", 6, 35, 9, 45),
        (8, 6),
    ),
    "dense slots in lower case": (
        RACE_TEMPLATE.format("Tom", "Ann", 6, 35, 9, 45).lower(),
        (8, 4),
    ),
    "dense slots filled inconsistently": (
        RACE_TEMPLATE.format("Ida", "Ida", 7, 7, 7, 7),
        None,
    ),
    "windows of nothing but slots": (
        SERIES_TEMPLATE.format(list(range(50, 70))),
        (9, 20),
    ),
    "other numbers without the question": (str(list(range(50, 70))), None),
    "other numbers with three ordinary words": (
        f"{list(range(50, 70))} which of these",
        None,
    ),
    "copied numbers beside other numbers": (
        str([*range(10, 24), *range(50, 56)]),
        (9, 0),
    ),
}


@pytest.fixture(scope="module")
def items(spark):
    return make_documents(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def leaks(spark, items):
    texts = [
        f"{generate_prose(name, 20).lower()} {passage} {generate_prose(name, 20).lower()}"
        for name, (passage, _) in CASES.items()
    ]
    return find_leaks(make_numbered_documents(spark, texts), items).collect()


@pytest.mark.parametrize("name", CASES)
def test_distinguishes_leaks_from_similar_text(leaks, name):
    actual = [
        (leak.item_id, leak.changed_slots)
        for leak in leaks
        if leak.doc_id == list(CASES).index(name)
    ]
    assert actual == ([CASES[name][1]] if CASES[name][1] else [])


def test_copies_match_fully_regardless_of_case(spark, items):
    rng = random.Random(0)
    case_transforms = (str.lower, str.upper, str.capitalize)
    copies = [
        " ".join(rng.choice(case_transforms)(word) for word in text.split())
        for _, text in BENCHMARK_ITEMS[:3] * 20
    ]
    actual = (
        find_leaks(make_numbered_documents(spark, copies), items)
        .select("doc_id", "item_id", "coverage")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, doc_id % 3 + 1, 1.0) for doc_id in range(len(copies))
    ]


def test_leak_reports_token_span_and_coverage(leaks):
    (leak,) = (leak for leak in leaks if leak.doc_id == 0)
    assert (leak.first_token, leak.last_token, leak.matched_tokens, leak.coverage) == (
        20,
        47,
        28,
        1.0,
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    docs, items = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: any(item.text.lower() in doc.text.lower() for item in items)
        for doc in docs
    }
    report = queries.benchmark_contamination(spark, medium_dir).collect()
    assert {row.doc_id: row.contaminated for row in report} == expected
    assert any(expected.values())


def test_handles_edge_case_rows(spark, tight_limits):
    item_texts = [
        generate_prose("long", 120_000)[-200:],
        generate_prose("twice"),
        generate_prose("no id"),
    ]
    items = make_documents(spark, zip([1, None, None], item_texts)).withColumnRenamed(
        "doc_id", "item_id"
    )
    report = contamination_report(make_edge_case_documents(spark), items).collect()
    assert_one_result_per_row(report)
    assert sorted((row.doc_id for row in report if row.contaminated), key=str) == [
        LONG_DOC_ID,
        7,
        7,
        None,
    ]

    clean_df = drop_contaminated(make_edge_case_documents(spark), items)
    assert (clean_df.columns, clean_df.count()) == (
        make_edge_case_documents(spark).columns,
        len(report) - 4,
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark, items):
    assert find_leaks(make_documents(spark, []), items).isEmpty()
    assert (
        drop_contaminated(
            make_numbered_documents(spark, [BENCHMARK_ITEMS[0][1]]), items.limit(0)
        ).count()
        == 1
    )
