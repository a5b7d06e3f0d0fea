import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendrisk.llm import queries
from spendrisk.llm.mixing import (
    MixConfig,
    apply_mix,
    named_weights,
    pivotal_rounding,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_one_result_per_row,
    make_edge_case_documents,
    make_documents,
)
from tests.support import assert_same_rows


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_follows_targets(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan:
        by_source[row.source].append(row)
    for source, target in brute_force_targets(sizes).items():
        source_rows = by_source[source]
        assert sum(row.size for row in source_rows) == sizes[source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_query_meets_source_targets(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet").drop("n_chars").collect()
    )
    assert_follows_targets(queries.source_mix(spark, medium_dir).collect(), rows)


def test_deep_tree_meets_targets_regardless_of_order_and_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["Z", "a", "￿", "😀", "", None]
    rows = [
        (doc_id, "word " * rng.randrange(60), "en", rng.choice(sources))
        for doc_id in range(600)
    ]
    config = replace(queries.MIXTURE, fan_in=8)
    plan = plan_mix(make_documents(spark, rows), config).collect()
    assert_follows_targets(plan, rows)
    assert_same_rows(
        plan_mix(make_documents(spark, rows[::-1]).repartition(5), config), plan
    )


@given(
    st.lists(
        st.tuples(
            st.floats(0, 1), st.integers(1, 10**6), st.floats(0, 1, exclude_max=True)
        ),
        min_size=1,
    )
)
def test_rounding_preserves_total_and_leaves_at_most_one_fraction(units):
    probabilities, weights, draws = zip(*units)
    rounded = pivotal_rounding(probabilities, weights, draws)
    assert all(0 <= probability <= 1 for probability in rounded)
    assert sum(probability not in (0, 1) for probability in rounded) <= 1
    assert np.dot(rounded, weights) == pytest.approx(
        np.dot(probabilities, weights), abs=1e-6
    )


def test_rounding_is_unbiased():
    probabilities = [0.1, 0.5, 0.9, 0.3, 0.7]
    weights = [100, 7, 30, 30, 1]
    outcomes = [
        pivotal_rounding(probabilities, weights, draws)
        for draws in np.random.default_rng(0).random((20_000, 5))
    ]
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.015)


def test_weights_sources_by_name(spark):
    rows = [
        (doc_id, "one two", "en", ["web", "books", "spam", None][doc_id % 4])
        for doc_id in range(400)
    ]
    mixed_df = apply_mix(
        make_documents(spark, rows),
        MixConfig(named_weights({"web": 1, "books": 7}), max_repeats=4),
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "web": 50,
        "books": 350,
    }


def test_handles_edge_case_rows(spark, tight_limits):
    plan = plan_mix(make_edge_case_documents(spark), queries.MIXTURE).collect()
    assert_one_result_per_row(plan)
    assert_follows_targets(plan, EDGE_CASE_ROWS)

    mixed_df = apply_mix(make_edge_case_documents(spark), queries.MIXTURE)
    assert mixed_df.columns == make_edge_case_documents(spark).columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_yields_empty_mix(spark, rows):
    plan = plan_mix(make_documents(spark, rows), queries.MIXTURE).collect()
    assert [(row.target, row.taken) for row in plan] == [(0.0, 0)] * len(rows)
