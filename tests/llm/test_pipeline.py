from collections import Counter

import pytest

import corpus_pipeline
from spendrisk.llm import queries_sql
from spendrisk.runtime import stage
from tests.llm.corpora import make_edge_case_documents, make_documents
from tests.support import fetch_sql_rows


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, monkeypatch
):
    docs, labels, benchmark = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    ids_by_stage = {}

    def record_stage(df, name):
        staged_df = stage(df, name)
        staged_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        ids_by_stage[name] = Counter(
            row.doc_id for row in staged_df.select("doc_id").collect()
        )
        assert staged_df.columns == docs.columns
        return staged_df

    def fetch_expected_ids(input_stage, sql):
        return Counter(
            doc_id
            for (doc_id,) in fetch_sql_rows(
                tmp_path / input_stage, f"SELECT doc_id FROM ({sql}) WHERE kept"
            )
        )

    monkeypatch.setattr(corpus_pipeline, "stage", record_stage)
    assert (
        corpus_pipeline.run(spark, medium_dir).count() == ids_by_stage["mixing"].total()
    )

    assert (
        sum(
            ids_by_stage["quality_classifier"][row.doc_id] != row.quality
            for row in labels.collect()
        )
        < 8
    )
    assert ids_by_stage["quality_rules"] == fetch_expected_ids(
        "quality_classifier", queries_sql.QUALITY_RULE_VERDICTS
    )
    assert ids_by_stage["near_dedup"] == fetch_expected_ids(
        "quality_rules", queries_sql.NEAR_DUPLICATES
    )
    passages = [item.text for item in benchmark.collect()]
    contaminated_ids = Counter(
        row.doc_id
        for row in docs.collect()
        if any(passage in row.text for passage in passages)
    )
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["near_dedup"] - contaminated_ids
        != ids_by_stage["near_dedup"]
    )
    assert {
        ids_by_stage["mixing"][doc_id] for doc_id in ids_by_stage["decontamination"]
    } == {0, 1, 2}
    assert ids_by_stage["mixing"].keys() <= ids_by_stage["decontamination"].keys()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_only_unmodified_input_rows(spark, small_dir, name):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(spark)
    result = stage_fn(spark, docs, small_dir)
    assert result.columns == docs.columns
    assert set() < set(result.collect()) <= set(docs.collect())
    assert stage_fn(spark, make_documents(spark, []), small_dir).isEmpty()
