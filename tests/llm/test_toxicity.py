import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spendrisk.llm.learning import join_labels
from spendrisk.llm.toxicity import (
    SEED_WORDS,
    ChainTrainingConfig,
    fit_classifier_chain,
    with_category_labels,
)
from tests.llm.corpora import (
    assert_one_result_per_row,
    make_edge_case_documents,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    generate_prose,
)

CATEGORIES = [*SEED_WORDS, "toxic"]

# Synthetic test remarks; all but the first are labelled toxic.
REMARKS = ["", " You idiot!", " Such filth.", " I will hurt you.", " Grobnik."]


@pytest.fixture(scope="module")
def chain(spark):
    texts = [generate_prose(i, 30) + REMARKS[max(i % 10 - 5, 0)] for i in range(300)]
    examples = make_numbered_documents(spark, texts).withColumn(
        "toxic", (col("doc_id") % 10 > 5).cast("int")
    )
    return fit_classifier_chain(with_category_labels(examples, "toxic"), CATEGORIES)


def test_each_classifier_detects_its_category(spark, chain):
    scores = collect_by_id(
        chain.score(
            make_numbered_documents(
                spark, [generate_prose("unseen") + remark.upper() for remark in REMARKS]
            )
        )
    )
    predicted = [
        [name for name in CATEGORIES if scores[doc_id][f"{name}_score"] > 0.5]
        for doc_id in range(5)
    ]
    assert predicted == [
        [],
        ["insult", "toxic"],
        ["contempt", "toxic"],
        ["threat", "toxic"],
        ["toxic"],
    ]


def test_later_classifiers_use_earlier_predictions(chain):
    assert [len(classifier["earlier"]) for classifier in chain.links.values()] == [
        0,
        1,
        2,
        3,
    ]
    assert (chain.links["toxic"]["earlier"] > 0).all()


def test_overfit_classifier_gets_low_downstream_weight(spark):
    texts = [f"only{i}" for i in range(400)]
    label = (col("doc_id") % 40 == 0).cast("int")
    examples = make_numbered_documents(spark, texts).withColumns(
        {"first": label, "second": label}
    )
    chain = fit_classifier_chain(
        examples, ["first", "second"], ChainTrainingConfig(l1=0.01, l2=0.001)
    )
    assert chain.score(examples).filter("first_score > 0.9").count() == 10
    assert chain.links["second"]["earlier"][0] < 1


def test_detects_toxic_remark_at_end_of_long_document(spark, chain):
    scores = collect_by_id(
        chain.score(
            make_numbered_documents(
                spark,
                [generate_prose(0, 30) * 4_000 + remark for remark in REMARKS[:2]],
            )
        )
    )
    assert scores[0].toxic_score < 0.5 < scores[1].toxic_score


def make_corpus_with_duplicates(spark, exact, near):
    """Build short labelled texts plus exact and near duplicates of a long synthetic text labelled toxic."""
    long_text = " ".join(f"filler{i}" for i in range(2_500)) + REMARKS[1]
    texts = [generate_prose(i, 30) + REMARKS[max(i % 10 - 5, 0)] for i in range(300)]
    texts += [long_text] * exact + [
        long_text.replace(f"filler{i} ", "") for i in range(near)
    ]
    is_toxic = (col("doc_id") % 10 > 5) | (col("doc_id") >= 300)
    return with_category_labels(
        make_numbered_documents(spark, texts).withColumn("toxic", is_toxic.cast("int")),
        "toxic",
    )


def test_long_toxic_duplicates_do_not_evict_toxic_words_from_vocabulary(spark):
    chain = fit_classifier_chain(
        make_corpus_with_duplicates(spark, exact=300, near=300), CATEGORIES
    )
    unseen_texts = [
        generate_prose(f"unseen {i}", 30) + REMARKS[i % 5] for i in range(50)
    ]
    scores = collect_by_id(chain.score(make_numbered_documents(spark, unseen_texts)))
    assert [scores[doc_id].toxic_score > 0.5 for doc_id in range(50)] == [
        doc_id % 5 > 0 for doc_id in range(50)
    ]
    assert {"grobnik", *(f"filler{i}" for i in range(2_500))} <= set(chain.vocabulary)


def test_training_ignores_exact_duplicates(spark):
    baseline_chain, duplicates_chain = (
        fit_classifier_chain(
            make_corpus_with_duplicates(spark, exact, near=0), CATEGORIES
        )
        for exact in (1, 300)
    )
    assert baseline_chain.vocabulary == duplicates_chain.vocabulary
    assert baseline_chain.links["toxic"]["words"] == pytest.approx(
        duplicates_chain.links["toxic"]["words"]
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = labels.filter("doc_id % 4 = 0")
    examples = with_category_labels(
        join_labels(docs, labels.subtract(held_out), "toxic"), "toxic"
    )
    scores = fit_classifier_chain(examples, CATEGORIES).score(
        docs.join(held_out, "doc_id", "semi")
    )
    rows = scores.join(held_out, "doc_id").collect()
    assert np.mean([row.toxic_score > 0.5 for row in rows if row.toxic == 1]) > 0.8
    assert np.mean([row.toxic_score > 0.5 for row in rows if row.toxic == 0]) < 0.02


def test_handles_edge_case_rows(spark):
    examples = make_edge_case_documents(spark).withColumn(
        "toxic", (col("doc_id") == 7).cast("int")
    )
    rows = (
        fit_classifier_chain(with_category_labels(examples, "toxic"), CATEGORIES)
        .score(make_edge_case_documents(spark))
        .collect()
    )
    assert_one_result_per_row(rows)
    scores = {row.doc_id: row[1:] for row in rows}
    assert scores[1] == scores[2] == scores[3]
    assert all(0 <= score <= 1 for row in rows for score in row[1:])


def test_probability_defaults_to_half_without_training_examples(spark):
    empty_df = make_documents(spark, [])
    chain = fit_classifier_chain(empty_df.withColumn("toxic", lit(1)), ["toxic"])
    assert chain.score(empty_df).isEmpty()
    assert (
        chain.score(make_numbered_documents(spark, [generate_prose(0)]))
        .first()
        .toxic_score
        == 0.5
    )
