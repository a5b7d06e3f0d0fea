"""DuckDB SQL equivalents of the queries in ``portfolio``."""

from spendrisk.queries.common_sql import (
    HAS_CARD_AND_TIME,
    MONTH,
    TIME,
    features_sql,
    round_half_even_sql,
    sum_amount_sql,
)

_SCORE_SUM = "sum(impulse_risk_score::DECIMAL(4, 1))"
_TIER = f"""
    CASE WHEN {_SCORE_SUM} >= 60 * count(*) THEN 'HIGH'
        WHEN {_SCORE_SUM} >= 35 * count(*) THEN 'MEDIUM' ELSE 'LOW' END"""
_IMPULSE_COUNT = "count(*) FILTER (impulse_label = 1)"

ARCHIVE = f"(SELECT * FROM score_archive WHERE {HAS_CARD_AND_TIME})"
ROUNDED_IMPULSE_PCT = round_half_even_sql(f"{_IMPULSE_COUNT} / count(*) * 100", 1)

CARD_RISK_PROFILES = f"""
    SELECT cc_num,
        ({_SCORE_SUM} * 10)::DOUBLE / (count(*) * 10) AS mean_risk_score,
        max(impulse_risk_score) AS max_risk_score,
        {_IMPULSE_COUNT} AS impulse_txn_count,
        count(*) AS total_txn_count,
        {sum_amount_sql()} AS total_spend,
        {sum_amount_sql("impulse_label = 1")} AS impulse_spend,
        first(category ORDER BY category_rows DESC, category) AS top_category,
        avg(is_night) AS night_txn_pct,
        avg(is_weekend) AS weekend_txn_pct,
        sum(eom_spike)::BIGINT AS eom_spike_count,
        sum(rapid_repeat)::BIGINT AS rapid_repeat_count,
        {round_half_even_sql("impulse_txn_count / total_txn_count", 3)} AS impulse_ratio,
        {round_half_even_sql("impulse_spend / nullif(total_spend + 1e-5, 0)", 3)} AS impulse_spend_ratio,
        {_TIER} AS risk_tier
    FROM (SELECT *, count(*) OVER (PARTITION BY cc_num, category) AS category_rows FROM {features_sql(ARCHIVE, "amt")})
    GROUP BY cc_num"""

PROFILES = f"({CARD_RISK_PROFILES})"
_RANKED_PROFILES = f"(SELECT *, row_number() OVER (ORDER BY mean_risk_score DESC, cc_num)::INT AS risk_rank FROM {PROFILES})"

TIER_COUNTS = f"""
    SELECT risk_tier, count(cc_num) AS n_cards
    FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) tiers(risk_tier) LEFT JOIN {PROFILES} USING (risk_tier)
    GROUP BY risk_tier"""

PORTFOLIO_KPIS = f"""
    SELECT *
    FROM (
        SELECT count(*) AS total_txns, {_IMPULSE_COUNT} AS impulse_txns,
            {sum_amount_sql()} AS total_spend, {sum_amount_sql("impulse_label = 1")} AS impulse_spend,
            100 * impulse_spend / nullif(total_spend, 0) AS impulse_spend_pct
        FROM score_archive)
    POSITIONAL JOIN (
        SELECT avg(impulse_ratio) * 100 AS avg_impulse_rate,
            count(*) FILTER (risk_tier = 'HIGH') AS high_cards,
            count(*) FILTER (risk_tier = 'MEDIUM') AS medium_cards,
            count(*) FILTER (risk_tier = 'LOW') AS low_cards
        FROM {PROFILES})"""

MONTHLY_IMPULSE_TREND = f"""
    SELECT {MONTH} AS month, {_IMPULSE_COUNT} AS impulse_count, count(*) AS total_count, {ROUNDED_IMPULSE_PCT} AS impulse_pct
    FROM score_archive WHERE {TIME} IS NOT NULL GROUP BY month"""

TOP_RISK_CARDS = f"""
    SELECT risk_rank, cc_num, mean_risk_score, risk_tier, impulse_ratio, total_spend, impulse_spend, top_category
    FROM {_RANKED_PROFILES} WHERE risk_rank <= 10"""

RISK_WATCHLIST = f"""
    SELECT risk_rank, left(cc_num::VARCHAR, 14) || '...' AS masked_card, risk_tier, mean_risk_score,
        impulse_ratio * 100 AS impulse_pct, total_spend, coalesce(short_nudge, '') AS nudge
    FROM {_RANKED_PROFILES} LEFT JOIN nudge_texts USING (risk_tier) WHERE risk_rank <= 5"""

MONTHLY_TIER_MIGRATION = f"""
    WITH monthly AS (
        SELECT cc_num, date_trunc('month', {TIME}) AS first_day, {_TIER} AS tier FROM {ARCHIVE} GROUP BY 1, 2
    )
    SELECT strftime(later.first_day, '%Y-%m') AS month, coalesce(earlier.tier, 'NONE') AS from_tier,
        later.tier AS to_tier, count(*) AS n_cards
    FROM monthly later LEFT JOIN monthly earlier
        ON earlier.cc_num = later.cc_num AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
    GROUP BY ALL"""

SCORE_HISTOGRAM = """
    WITH scores AS (
        SELECT impulse_risk_score::DECIMAL(9, 4) AS score FROM score_archive
    ), extent AS (
        SELECT CASE WHEN min(score) = max(score) THEN 0.5 ELSE 0 END AS margin,
            min(score) - margin AS lowest, (max(score) + margin - lowest) * 0.02 AS width
        FROM scores HAVING count(*) > 0
    ), bins AS (
        SELECT bin, lowest + width * (bin - 1) AS lo, lowest + width * bin AS hi
        FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM extent)
    )
    SELECT bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi, count(score) AS n
    FROM bins LEFT JOIN scores ON score >= bins.lo AND (score < bins.hi OR bin = 50)
    GROUP BY ALL"""

SCORE_THRESHOLD_SWEEP = f"""
    SELECT range::INT AS cutoff, count(impulse_label) AS n_alerts, {_IMPULSE_COUNT} AS n_hits,
        coalesce(n_hits / nullif(n_alerts, 0), 0) AS alert_precision,
        coalesce(n_hits / nullif((SELECT {_IMPULSE_COUNT} FROM score_archive), 0), 0) AS alert_recall
    FROM range(101) LEFT JOIN score_archive ON impulse_risk_score >= range
    GROUP BY range"""

CATEGORY_RATES = f"""
    SELECT category, count(*) AS txn_count, {ROUNDED_IMPULSE_PCT} AS impulse_pct FROM score_archive GROUP BY category"""


def _unpivot_report_sql(
    section: str,
    report_sql: str,
    item_expr: str,
    numeric_cols: str,
    text_cols: str = "",
) -> str:
    metrics = [f"('{name}', {name}, NULL)" for name in numeric_cols.split()]
    metrics += [f"('{name}', NULL, {name})" for name in text_cols.split()]
    metric_type = "STRUCT(metric VARCHAR, number_value DOUBLE, text_value VARCHAR)"
    return f"""
        SELECT '{section}' AS section, {item_expr}::VARCHAR AS item,
            unnest([{", ".join(f"{metric}::{metric_type}" for metric in metrics)}], recursive := true)
        FROM ({report_sql})"""


DASHBOARD_REPORT_RUN = " UNION ALL ".join(
    [
        _unpivot_report_sql(
            "kpi",
            PORTFOLIO_KPIS,
            "'all'",
            "total_txns impulse_txns total_spend impulse_spend impulse_spend_pct avg_impulse_rate"
            " high_cards medium_cards low_cards",
        ),
        _unpivot_report_sql(
            "month",
            MONTHLY_IMPULSE_TREND,
            "month",
            "impulse_count total_count impulse_pct",
        ),
        _unpivot_report_sql("tier", TIER_COUNTS, "risk_tier", "n_cards"),
        _unpivot_report_sql(
            "category", CATEGORY_RATES, "category", "txn_count impulse_pct"
        ),
        _unpivot_report_sql(
            "watchlist",
            RISK_WATCHLIST,
            "risk_rank",
            "mean_risk_score impulse_pct total_spend",
            "masked_card risk_tier nudge",
        ),
    ]
)
