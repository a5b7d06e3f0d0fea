"""DuckDB SQL for the expected output of the jobs in ``streams`` once all input is processed."""

from spendrisk.queries.common_sql import (
    FEED_MESSAGES,
    MONTH,
    TIME,
    TRANSACTIONS,
    sessionize_sql,
    clean_transactions_sql,
    features_sql,
    label_transactions_sql,
    sum_amount_sql,
)
from spendrisk.queries.loading_sql import EXPORT_INGEST
from spendrisk.queries.portfolio_sql import PROFILES, ROUNDED_IMPULSE_PCT

_FEED = clean_transactions_sql(FEED_MESSAGES)

STREAM_EXPORT_INGEST = EXPORT_INGEST

STREAM_HOURLY_CATEGORY_SPEND = f"""
    SELECT date_trunc('hour', {TIME}) AS hour_start, category, count(*) AS txn_count, {sum_amount_sql()} AS total_spend
    FROM {_FEED} GROUP BY ALL"""

STREAM_VELOCITY_ALERTS = f"""
    SELECT txn_id, cc_num, {TIME}, txn_velocity_6h FROM {features_sql(_FEED)} WHERE txn_velocity_6h >= 3"""

STREAM_RAPID_REPEAT_RUNS = f"SELECT * EXCLUDE (impulse_cat_count) FROM {sessionize_sql(_FEED, 300)} WHERE txn_count >= 2"

STREAM_IMPULSE_LABELS = f"""
    SELECT txn_id, cc_num, impulse_raw_score, impulse_label
    FROM {label_transactions_sql(features_sql(_FEED, baselines_from=TRANSACTIONS))}"""

STREAM_CARD_TIERS = f"""
    SELECT cc_num, total_txn_count, total_spend, impulse_txn_count, impulse_spend, mean_risk_score, max_risk_score,
        risk_tier, coalesce(short_nudge, '') AS nudge
    FROM {PROFILES} LEFT JOIN nudge_texts USING (risk_tier)"""

STREAM_DASHBOARD_TREND = f"""
    SELECT {MONTH} AS month, category, count(*) AS total_count, count(*) FILTER (impulse_label = 1) AS impulse_count,
        {sum_amount_sql("impulse_label = 1")} AS impulse_spend, {ROUNDED_IMPULSE_PCT} AS impulse_pct
    FROM score_archive WHERE {TIME} IS NOT NULL GROUP BY month, category"""
