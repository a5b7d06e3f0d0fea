import zlib
from collections import Counter

import numpy as np
import pytest

from spendrisk.llm import queries
from spendrisk.llm.language import (
    CharNgramHasher,
    LanguageTrainingConfig,
    _fit_temperature,
    _softmax,
    fit_language_model,
)
from spendrisk.llm.learning import SampleLimits
from tests.llm.corpora import (
    assert_one_result_per_row,
    make_edge_case_documents,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    generate_prose,
)


def transliterate_to_greek(text):
    return text.lower().translate(
        str.maketrans("abdefghiklmnoprstuvw", "αβδεφγηικλμνοπρστυψω")
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    latin_rows = [(i, generate_prose(i, 20), "latin") for i in range(300)]
    return make_documents(
        spark,
        latin_rows
        + [
            (300 + i, transliterate_to_greek(generate_prose(i, 20)), "greek")
            for i in range(3)
        ],
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows if row.held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_small_sample_includes_rare_language_and_idf_uses_full_corpus(spark, lopsided):
    model = fit_language_model(
        lopsided, training=LanguageTrainingConfig(sample=SampleLimits(max_rows=12))
    )
    predictions = collect_by_id(
        model.identify(
            make_numbered_documents(
                spark,
                [
                    generate_prose("unseen"),
                    transliterate_to_greek(generate_prose("unseen")),
                ],
            )
        )
    )
    assert (predictions[0].lang_pred, predictions[1].lang_pred) == ("latin", "greek")

    doc_frequencies = Counter(
        ngram for row in lopsided.collect() for ngram in model.grams.counts(row.text)[0]
    )
    expected = 1 + np.log(304 / (1 + np.array(list(doc_frequencies.values()))))
    assert model.idf[list(doc_frequencies)] == pytest.approx(expected)


def test_stronger_l1_penalty_gives_sparser_model(lopsided):
    dense_model, sparse_model = (
        fit_language_model(lopsided, training=LanguageTrainingConfig(l1=l1))
        for l1 in (0.0, 0.05)
    )
    assert 1 < len(sparse_model.weights) < len(dense_model.weights) * 0.8


def test_ngram_counts_match_substring_counts():
    padded = " one two one "
    expected = Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    assert sorted(CharNgramHasher().counts("One, two7one")[1]) == sorted(
        expected.values()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1.5, (4_000, 3))
    targets = np.array(
        [rng.choice(3, p=probabilities) for probabilities in _softmax(logits)]
    )
    assert _fit_temperature(logits * 3, targets) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(spark):
    model = fit_language_model(make_edge_case_documents(spark))
    rows = model.identify(make_edge_case_documents(spark)).collect()
    assert_one_result_per_row(rows)
    assert all(
        row[1:] == (("und", 0.0) if row.doc_id in (1, 2, 3) else ("en", 1.0))
        for row in rows
    )
    predictions = collect_by_id(
        model.identify(
            make_numbered_documents(spark, ["12 + 3 = 15 ½ Ⅷ 😀", "1 " * 100_000 + "a"])
        )
    )
    assert (predictions[0].lang_pred, predictions[1].lang_pred) == ("und", "en")


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, []))
    assert model.identify(make_documents(spark, [])).isEmpty()
    assert (
        model.identify(make_numbered_documents(spark, [generate_prose(0)]))
        .first()
        .lang_pred
        == "und"
    )
