"""DuckDB SQL equivalents of the exact queries in ``habits``."""

from spendrisk.queries.common_sql import (
    IS_ESSENTIAL_CATEGORY,
    IS_IMPULSE_CATEGORY,
    LABELS,
    MONTH,
    TIME,
    TRANSACTIONS,
    sessionize_sql,
    sum_amount_sql,
)
from spendrisk.queries.labels_sql import CARD_DOMINANT_TRIGGER
from spendrisk.queries.portfolio_sql import ARCHIVE, PROFILES

_PROFILES_WITH_NUDGES = f"""(
    SELECT cc_num, risk_tier, mean_risk_score, impulse_ratio,
        coalesce(nudges, (SELECT nudges FROM nudge_texts WHERE risk_tier = 'LOW')) AS nudges
    FROM {PROFILES} LEFT JOIN nudge_texts USING (risk_tier))"""

SPENDING_SPREES = (
    f"SELECT * FROM {sessionize_sql(TRANSACTIONS, 21600)} WHERE txn_count >= 3"
)

MONTHLY_DISCRETIONARY_REVIEW = f"""
    SELECT *,
        CASE WHEN discretionary_spend >= 0.005 THEN essential_spend / discretionary_spend END AS essential_ratio,
        avg(discretionary_spend)
            OVER (PARTITION BY cc_num ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS usual_discretionary
    FROM (
        SELECT cc_num, {MONTH} AS month, {sum_amount_sql(IS_IMPULSE_CATEGORY)} AS discretionary_spend,
            {sum_amount_sql(IS_ESSENTIAL_CATEGORY)} AS essential_spend
        FROM {TRANSACTIONS} GROUP BY ALL)"""

CARD_NUDGES = f"""
    SELECT cc_num, risk_tier, generate_subscripts(nudges, 1)::INT AS nudge_no, unnest(nudges) AS nudge
    FROM {_PROFILES_WITH_NUDGES}"""

SAMPLE_NUDGE_CARD = f"SELECT * FROM {_PROFILES_WITH_NUDGES} ORDER BY risk_tier = 'HIGH' DESC, cc_num LIMIT 1"

NUDGE_COOLDOWN_SCHEDULE = f"""
    WITH RECURSIVE qualifying AS (
        SELECT * FROM {ARCHIVE} WHERE impulse_risk_score >= 60
    ), nudges AS (
        SELECT cc_num, 1::BIGINT AS nudge_no, min({TIME}) AS nudged_at FROM qualifying GROUP BY cc_num
        UNION ALL
        SELECT cc_num, nudge_no + 1, min({TIME})
        FROM nudges JOIN qualifying USING (cc_num)
        WHERE {TIME} >= nudged_at + INTERVAL 24 HOUR GROUP BY cc_num, nudge_no
    )
    SELECT cc_num, nudge_no, nudged_at, count(*) AS covered_txns, {sum_amount_sql()} AS covered_spend
    FROM nudges JOIN qualifying USING (cc_num)
    WHERE {TIME} >= nudged_at AND {TIME} < nudged_at + INTERVAL 24 HOUR
    GROUP BY ALL"""

TRIGGER_SPECIFIC_NUDGES = f"""
    WITH cards AS (
        SELECT cc_num, risk_tier, trigger_name,
            CASE risk_tier WHEN 'HIGH' THEN high_nudge WHEN 'MEDIUM' THEN medium_nudge ELSE low_nudge END AS specific
        FROM {PROFILES} FULL JOIN ({CARD_DOMINANT_TRIGGER}) USING (cc_num)
            LEFT JOIN trigger_nudge_texts USING (trigger_name)
    )
    SELECT cc_num, cards.risk_tier, trigger_name,
        CASE WHEN specific IS NULL THEN 'tier' ELSE 'trigger' END AS nudge_source,
        coalesce(specific, short_nudge, '') AS nudge
    FROM cards LEFT JOIN nudge_texts ON coalesce(cards.risk_tier, 'LOW') = nudge_texts.risk_tier"""

DAILY_CAP_REPLAY = f"""
    WITH RECURSIVE purchases AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY cc_num, date ORDER BY card_seq) AS turn
        FROM (
            SELECT cc_num, card_seq, {TIME}::DATE AS date, round_even(amt * 100, 0)::HUGEINT AS cents, impulse_label
            FROM {LABELS} WHERE is_impulse_cat = 1)
        WHERE cents > 0
    ), caps AS (
        SELECT cc_num, 3 * sum(cents) // (2 * count(DISTINCT date)) AS cap FROM purchases GROUP BY cc_num
    ), replay AS (
        SELECT cc_num, date, turn, cap AS remaining FROM purchases JOIN caps USING (cc_num) WHERE turn = 1
        UNION ALL
        SELECT cc_num, date, turn + 1, CASE WHEN cents > remaining THEN remaining ELSE remaining - cents END
        FROM replay JOIN purchases USING (cc_num, date, turn)
    )
    SELECT cc_num, cap / 100 AS daily_cap, count(*) AS n_purchases,
        count(DISTINCT date) FILTER (cents > remaining) AS capped_days,
        count(*) FILTER (cents > remaining) AS declined_txns,
        coalesce(sum(cents) FILTER (cents > remaining), 0) / 100 AS declined_spend,
        count(*) FILTER (cents > remaining AND impulse_label = 1) AS declined_impulse_txns,
        coalesce(sum(cents) FILTER (cents > remaining AND impulse_label = 1), 0) / 100 AS declined_impulse_spend
    FROM purchases JOIN replay USING (cc_num, date, turn) JOIN caps USING (cc_num)
    GROUP BY cc_num, cap"""
