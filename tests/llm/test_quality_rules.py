import random
import re
from collections import Counter

import pytest

from spendrisk.llm import queries, queries_sql
from spendrisk.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    RuleResults,
    QualityPolicy,
    filter_by_policy,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    make_documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_matches_sql, assert_same_rows, get_query_plan

MEASUREMENTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic texts, each built to fail only the rules in its key.
TEXTS_BY_FAILED_RULES = {
    (): generate_prose(0),
    ("too_short",): generate_prose(1, 49),
    ("repeated_phrases",): " ".join(generate_words(2, 30) * 2) + ".",
    ("symbol_heavy",): generate_prose(3).replace(" ", "# "),
    ("shouting",): generate_prose(4).upper(),
    ("repeated_lines",): "".join(
        f"{line}\nMore.\n" for line in generate_prose(5).splitlines()
    ),
    ("odd_word_length",): " ".join(word * 3 for word in generate_words(6, 60)) + ".",
    ("few_letters", "unfinished_lines"): " ".join(map(str, range(1_000, 1_060))),
}


def brute_force_measurements(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measurements_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        " ",
        " ",
        "😀",
        "#<",
        "\x00",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)
    ] + ["a a a", "a a a a"]
    measurements_df = RuleResults.of(
        make_numbered_documents(spark, texts)
    ).entries.select(*MEASUREMENTS)
    assert_same_rows(
        measurements_df, [brute_force_measurements(*row) for row in enumerate(texts)]
    )


def test_handles_edge_case_rows(spark):
    measurements_df = RuleResults.of(make_edge_case_documents(spark)).entries.select(
        *MEASUREMENTS
    )
    assert_same_rows(
        measurements_df, [brute_force_measurements(*row[:2]) for row in EDGE_CASE_ROWS]
    )


def test_empty_input_yields_empty_rule_results(spark, tmp_path):
    results = RuleResults.of(make_documents(spark, [])).save(str(tmp_path / "ledger"))
    assert results.entries.isEmpty() and results.ablations().isEmpty()


def test_each_rule_sets_its_own_bit(spark):
    entries = (
        RuleResults.of(make_numbered_documents(spark, TEXTS_BY_FAILED_RULES.values()))
        .entries.orderBy("doc_id")
        .collect()
    )
    failed_rules = [
        tuple(name for bit, name in enumerate(RULES) if entry.failure_bits >> bit & 1)
        for entry in entries
    ]
    assert failed_rules == list(TEXTS_BY_FAILED_RULES)


def test_policies_filter_same_failures_differently(spark):
    docs = make_numbered_documents(spark, TEXTS_BY_FAILED_RULES.values())
    assert sorted(row.doc_id for row in filter_by_policy(docs).collect()) == [0, 5, 6]
    assert sorted(
        row.doc_id for row in filter_by_policy(docs, BASE_POLICY).collect()
    ) == [0, 3, 4, 5, 6, 7]


def test_saved_results_preserve_rule_to_bit_mapping(spark, tmp_path):
    rules = {"shouting": RULES["shouting"], "long": lambda stats: stats.n_words > 70}
    RuleResults.of(
        make_numbered_documents(spark, TEXTS_BY_FAILED_RULES.values()), rules
    ).save(str(tmp_path / "ledger"))
    results = RuleResults.load(spark, str(tmp_path / "ledger"))
    rejected_df = results.entries.filter(
        ~results.accepted(QualityPolicy("quiet", fatal=("shouting",)))
    )
    assert [row.doc_id for row in rejected_df.collect()] == [4]
    with pytest.raises(ValueError, match="too_short"):
        results.accepted(BASE_POLICY)


def test_filter_tokenizes_once_without_shuffle_or_python_udf(spark, small_dir):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    filtered_df = filter_by_policy(
        verbose_session.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert not re.search("Exchange|Python|Arrow", get_query_plan(filtered_df))
    assert (
        get_query_plan(filtered_df)
        .partition("FileScan")[0]
        .count("regexp_extract_all(coalesce(text")
        <= 5
    )


@pytest.mark.parametrize("name", ["quality_rule_verdicts", "quality_rule_ablations"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        medium_dir,
        getattr(queries_sql, name.upper()),
    )
