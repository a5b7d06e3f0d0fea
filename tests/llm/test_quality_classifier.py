import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spendrisk.llm import queries
from spendrisk.llm.learning import SampleLimits, collect_sample
from spendrisk.llm.quality_classifier import (
    QualityTrainingConfig,
    _ForwardPass,
    _init_weights,
    fit_quality_model,
    extract_passage_features,
)
from tests.llm.corpora import (
    LONG_DOC_ID,
    assert_one_result_per_row,
    make_edge_case_documents,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    generate_prose,
)

FAST_TRAINING = QualityTrainingConfig(steps=300)


def make_text_with_junk_passage(seed, junk_index):
    """Generate ten prose passages and corrupt the one at ``junk_index``."""
    passages = [generate_prose((seed, i), 64) for i in range(10)]
    passages[junk_index] = passages[junk_index].upper().replace(" ", "$$$ ")
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_prose(i, 640) if i % 2 else make_text_with_junk_passage(i, i % 7)
        for i in range(60)
    ]
    docs = make_numbered_documents(spark, texts)
    return fit_quality_model(
        docs,
        docs.select("doc_id", (col("doc_id") % 2).alias("quality")),
        training=FAST_TRAINING,
    )


def test_attention_identifies_junk_passage(spark, model):
    texts = [
        *(
            make_text_with_junk_passage("unseen", junk_index)
            for junk_index in range(10)
        ),
        generate_prose("unseen", 640),
    ]
    predictions = collect_by_id(model.assess(make_numbered_documents(spark, texts)))
    assert [predictions[doc_id].key_passage for doc_id in range(10)] == list(range(10))
    assert [
        row.doc_id
        for row in model.drop_rejected(make_numbered_documents(spark, texts)).collect()
    ] == [10]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in _init_weights(FAST_TRAINING, rng).items()
    }
    bags = [
        extract_passage_features(text, 64)
        for text in (make_text_with_junk_passage(0, 3), "", generate_prose(1))
    ]
    targets = np.array([0, 1, 1])

    def compute_loss(name, delta):
        scores = _ForwardPass(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(targets == 1, scores, 1 - scores)).mean()

    for name, gradient in _ForwardPass(weights, bags).gradients(targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    rows = scores.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_handles_edge_case_rows(spark):
    label_rows = [(1, 0), (2, None), (None, 1), (6, 0), (7, 1), (7, 0), (8, 1)]
    labels = spark.createDataFrame(label_rows, ["doc_id", "quality"])
    rows = (
        fit_quality_model(
            make_edge_case_documents(spark), labels, training=FAST_TRAINING
        )
        .assess(make_edge_case_documents(spark))
        .collect()
    )
    assert_one_result_per_row(rows)
    predictions = {row.doc_id: row[1:] for row in rows}
    assert predictions[1] == predictions[2] == predictions[3]
    assert predictions[6][0] < 0.3 < predictions[7][0] <= 1
    assert predictions[LONG_DOC_ID][1] == 120_000 // 64


def test_score_defaults_to_half_without_labels(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality_model(empty_df, empty_df.withColumn("quality", lit(1)))
    assert model.assess(empty_df).isEmpty()
    assert (
        model.assess(make_numbered_documents(spark, [generate_prose(0)])).first().score
        == 0.5
    )


@pytest.mark.parametrize(
    "bound",
    [SampleLimits(max_rows=7), SampleLimits(max_bytes=75)],
    ids=["rows", "bytes"],
)
def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark, bound):
    examples = make_numbered_documents(
        spark, [f"text {i % 50:05d}" for i in range(200)]
    ).select("text")
    first, second = (
        collect_sample(examples.repartition(num_partitions), col("text"), bound)
        for num_partitions in (1, 5)
    )
    assert first == second
    assert (
        [len(text) for text in set(first["features"].to_pylist())]
        == [10] * 7
        == [10] * len(first)
    )
