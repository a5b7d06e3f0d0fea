"""Test physical query plans directly, since timings on small tables do not reveal inefficient plans."""

import re

import pytest
from spendrisk.queries import labels, portfolio
from spendrisk.scaling import limits
from spendrisk.sources.table import Table
from tests.support import get_query_plan

SMALL_SLICE_CONF = {limits.MIN_SLICE_ROWS.setting: 50}


def get_scanned_columns(plan):
    return {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


def test_labels_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(labels.impulse_labels(spark, small_dir))
    assert get_scanned_columns(plan) == {
        "txn_id",
        "trans_date_trans_time",
        "cc_num",
        "category",
        "amt",
    }
    assert (
        "PushedFilters: [IsNotNull(cc_num), IsNotNull(trans_date_trans_time)]" in plan
    )


def test_per_card_report_reuses_label_partitioning(spark, small_dir):
    assert (
        get_query_plan(labels.card_dominant_trigger(spark, small_dir)).count("Exchange")
        == 1
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        portfolio.top_risk_cards(spark, small_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_query_plan(labels.merchant_impulse_leaders(spark, small_dir)),
    )
