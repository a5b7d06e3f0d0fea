import random
import re
import textwrap

import pytest

from spendrisk.llm import queries
from spendrisk.llm.license_templates import TEMPLATES, Template
from spendrisk.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_one_result_per_row,
    make_edge_case_documents,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    generate_prose,
)
from tests.support import get_query_plan

LONG_FORMS = {
    template.license: template.text
    for template in TEMPLATES
    if template.form in ("text", "header")
}


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("https:", "http:"))
    return set(zip(words, words[1:]))


def as_comment(text):
    paragraphs = (
        textwrap.fill(" ".join(paragraph.split()), 50)
        for paragraph in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), "# ", lambda line: True)


def test_pruned_matches_equal_brute_force(spark):
    rng, texts = random.Random(0), []
    for template in rng.sample(TEMPLATES, 60) + list(TEMPLATES[:11]) * 4:
        words = re.findall(r"[^\W_]+", template.text.replace("https:", "http:"))
        for _ in range(rng.randint(0, 2 + len(words) // 3)):
            position = rng.choice([0, len(words), rng.randrange(len(words))])
            words[position : position + rng.randint(0, 1)] = rng.choice([[], ["other"]])
        texts.append(" ".join(words))
    results = collect_by_id(scan_licenses(make_numbered_documents(spark, texts)))
    catalog = [(t.license, bigrams(t.text)) for t in TEMPLATES]

    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        neg_dice, name = min(
            (
                -2
                * len(doc_bigrams & template_bigrams)
                / (len(doc_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams in catalog
        )
        assert (results[doc_id].license, results[doc_id].dice) == (
            (name, -neg_dice) if -neg_dice >= 0.85 else (None, 0.0)
        )
    assert (
        20 < sum(row.license is not None for row in results.values()) < len(texts) - 10
    )


def test_detects_licenses_in_embedded_comments(spark):
    texts = [
        f"{generate_prose(0)}\n# (c) 2020 Jo Example\n{as_comment(text)}\n{generate_prose(1)}"
        for text in LONG_FORMS.values()
    ]
    results = collect_by_id(scan_licenses(make_numbered_documents(spark, texts)))
    assert [results[doc_id].licenses for doc_id in range(len(texts))] == [
        [name] for name in LONG_FORMS
    ]


def embed_in_single_line(passage):
    return " ".join(
        f"{generate_prose(0, 600)} {passage} {generate_prose(1, 600)}".split()
    )


@pytest.mark.parametrize(
    "before",
    ["", generate_prose(2, 200).replace(".", "")],
    ids=["after a full stop", "after none"],
)
def test_detects_licenses_inside_long_line(spark, before):
    texts = [embed_in_single_line(f"{before} {text}") for text in LONG_FORMS.values()]
    results = collect_by_id(scan_licenses(make_numbered_documents(spark, texts)))
    matches = [
        [(match.license, match.dice) for match in results[doc_id].matches]
        for doc_id in range(len(texts))
    ]
    assert matches == [[(name, 1.0)] for name in LONG_FORMS]


def test_distinguishes_adjacent_licenses_on_same_line(spark):
    notices = "Licensed under a Creative Commons Attribution 4.0 International License. All rights reserved."
    texts = [
        embed_in_single_line(f"{LONG_FORMS['MIT']} {LONG_FORMS['BSD-3-Clause']}"),
        embed_in_single_line(notices),
    ]
    results = collect_by_id(scan_licenses(make_numbered_documents(spark, texts)))
    assert results[0].licenses == ["BSD-3-Clause", "MIT"]
    assert results[1].licenses == ["CC-BY-4.0", "LicenseRef-All-Rights-Reserved"]


def test_lists_all_notices_in_long_document(spark):
    text = f"All rights reserved.\n{generate_prose(0, 60_000)} RELEASED UNDER THE MIT LICENCE. {generate_prose(1)}"
    result = scan_licenses(make_numbered_documents(spark, [text])).first()
    assert (result.license, result.licenses) == (
        "MIT",
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    )
    assert result.matches[0].passage == "RELEASED UNDER THE MIT LICENCE."


def test_breaks_ties_by_license_name(spark):
    templates = [Template(name, "notice", "Share this freely.") for name in "BAC"] + [
        Template("D", "notice", "One")
    ]
    assert scan_licenses(
        make_numbered_documents(spark, ["Share this freely"]), templates
    ).first().licenses == ["A"]


def test_query_detects_notices_without_shuffle_or_python_udf(spark, medium_dir):
    licenses_df = queries.document_licenses(spark, medium_dir)
    assert not re.search("Exchange|Join|Python|Arrow", get_query_plan(licenses_df))
    results = collect_by_id(licenses_df)
    for doc in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        expected = sorted(
            {
                template.license
                for template in TEMPLATES
                if template.text in doc.text.split("\n")
            }
        )
        assert results[doc.doc_id].licenses == ",".join(expected)
    assert any(row.license for row in results.values())


def test_handles_edge_case_rows(spark):
    rows = scan_licenses(make_edge_case_documents(spark)).collect()
    assert_one_result_per_row(rows)
    assert all(row[1:] == (None, 0.0, [], []) for row in rows)
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_rejects_out_of_range_min_dice(spark):
    with pytest.raises(ValueError, match="min_dice"):
        scan_licenses(make_documents(spark, []), min_dice=0)
