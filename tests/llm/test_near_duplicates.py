import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when, xxhash64

from spendrisk.llm import queries, queries_sql
from spendrisk.llm.graph import connected_components, skew_join
from spendrisk.llm.near_duplicates import (
    SimilarityConfig,
    _compute_signature,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    make_documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    override_spark_conf,
    get_query_plan,
)


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([component[left], component[right]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


def make_near_duplicate_cases():
    """Build edited copies, a chain of overlapping texts, templated pages, and pairs near the Jaccard threshold."""
    rng = random.Random(0)
    base = generate_words("base", 120)
    chain_words = generate_words("chain", 400)
    texts = [base] * 20
    for _ in range(120):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(base))] = f"edit{rng.random()}"
        texts.append(edited)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        generate_words("template", 70) + generate_words(page, rng.randint(8, 50))
        for page in range(50)
    ]
    texts += [
        generate_words(*pair)
        for pair in [("at", 104), ("at", 79), ("below", 104), ("below", 78)]
    ]
    texts += [
        ["One", "TWO"],
        ["one", "two"],
        ["two", "one"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 50,
        ["a"] * 4,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "block_shingles", [250_000, 3_000], ids=["one block", "many blocks"]
)
def test_groups_match_brute_force(spark, block_shingles):
    rows = make_near_duplicate_cases()
    groups_df = near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(block_shingles=block_shingles)
    )
    assert_same_rows(groups_df, brute_force_clusters(rows))


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        medium_dir,
        queries_sql.NEAR_DUPLICATES,
    )


def test_handles_edge_case_rows(spark):
    expected = brute_force_clusters(
        row[:2] for row in EDGE_CASE_ROWS if row[0] is not None
    )
    assert_same_rows(near_duplicate_groups(make_edge_case_documents(spark)), expected)


def test_deduplication_keeps_one_row_per_group(spark, tight_limits):
    rows = [
        (3, generate_prose(1)),
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (4, "b"),
        (4, "a"),
        (None, generate_prose(1)),
        (5, None),
        (6, None),
    ]
    docs_with_map = make_documents(spark, rows).withColumn(
        "tags", create_map(lit("lang"), "lang")
    )
    deduplicated_df = drop_near_duplicates(docs_with_map).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df,
        [
            (2, generate_prose(1)),
            (4, "a"),
            (None, generate_prose(1)),
            (5, None),
            (6, None),
        ],
    )


def test_empty_input_yields_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_half_key_collision_rate_matches_false_negative_model(spark):
    texts = [
        " ".join(generate_words(pair, length))
        for pair in range(300)
        for length in (104, 79)
    ]
    signatures = (
        make_numbered_documents(spark, texts)
        .select("doc_id", _compute_signature(SimilarityConfig()).half_keys)
        .collect()
    )
    half_keys = np.array([keys for _, keys in sorted(signatures)])
    collision_counts = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.75**3
    assert collision_counts.mean() == pytest.approx(48 * collision_prob, rel=0.03)
    assert collision_counts.var() == pytest.approx(
        48 * collision_prob * (1 - collision_prob), rel=0.25
    )
    assert SimilarityConfig().miss_chance(0.75) < 4e-6


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)],
        "high long, low long",
    )
    assert_same_rows(connected_components(edges), [(node, 0) for node in range(1, 60)])


def test_skew_join_splits_hot_key_across_tasks(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("value")
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with override_spark_conf(spark, small_partition_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)
