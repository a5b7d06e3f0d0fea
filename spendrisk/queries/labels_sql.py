"""DuckDB SQL equivalents of the queries in ``labels``."""

from spendrisk.queries.common_sql import (
    EXACT_AMOUNT,
    LABELS,
    TIME,
    clean_transactions_sql,
    features_sql,
    round_half_even_sql,
    label_transactions_sql,
    sum_amount_sql,
)

_CRITERIA = "is_impulse_cat, high_zscore, night_or_weekend, high_velocity, rapid_repeat, eom_spike"
_IMPULSE_COUNT = "count(*) FILTER (impulse_label = 1) AS impulse_count"
_IMPULSE_PCT = "avg(impulse_label) * 100 AS impulse_pct"

IMPULSE_LABELS = f"SELECT txn_id, cc_num, {_CRITERIA}, impulse_raw_score, impulse_label FROM {LABELS}"

POINT_IN_TIME_LABELS = f"""
    WITH known AS (
        SELECT *,
            sum({EXACT_AMOUNT}) FILTER (day < 25) OVER earlier AS known_sum,
            count(*) FILTER (day < 25) OVER earlier AS known_rows
        FROM {LABELS}
        WINDOW earlier AS (PARTITION BY cc_num ORDER BY card_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT txn_id, cc_num, impulse_label, known_sum::DOUBLE / known_rows AS known_baseline,
        (impulse_raw_score - eom_spike
            + coalesce(day >= 25 AND {EXACT_AMOUNT} * known_rows * 2 > known_sum * 3, false)::INT >= 3)::INT
            AS known_label
    FROM known"""

LABEL_PREVALENCE = (
    f"SELECT count(*) AS n_txns, {_IMPULSE_COUNT}, {_IMPULSE_PCT} FROM {LABELS}"
)

CATEGORY_IMPULSE_RATE = f"""
    SELECT *, row_number() OVER (ORDER BY impulse_pct DESC, category)::INT AS rate_rank
    FROM (
        SELECT category, count(*) AS txn_count, {_IMPULSE_COUNT},
            {round_half_even_sql("impulse_count / txn_count * 100", 1)} AS impulse_pct
        FROM {LABELS} GROUP BY category)"""

HOURLY_SPEND_BY_LABEL = f"""
    SELECT hour,
        coalesce(avg(amt) FILTER (impulse_label = 0), 0) AS normal,
        coalesce(avg(amt) FILTER (impulse_label = 1), 0) AS impulse
    FROM {LABELS} GROUP BY hour"""

DAY_OF_MONTH_SURGE = (
    f"SELECT day, avg(amt) AS avg_amt, {_IMPULSE_PCT} FROM {LABELS} GROUP BY day"
)

AGE_BAND_IMPULSE_RATES = f"""
    WITH aged AS (
        SELECT *, year({TIME}) - year(dob) - (strftime({TIME}, '%m%d') < strftime(dob, '%m%d'))::INT AS age
        FROM {LABELS}
    )
    SELECT
        CASE
            WHEN age BETWEEN 0 AND 24 THEN '0-24'
            WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 49 THEN '35-49'
            WHEN age BETWEEN 50 AND 64 THEN '50-64'
            WHEN age BETWEEN 65 AND 110 THEN '65-110'
            ELSE 'unknown'
        END AS age_band,
        count(DISTINCT cc_num) AS n_cards, count(*) AS txn_count, {_IMPULSE_PCT},
        {sum_amount_sql("impulse_label = 1")} AS impulse_spend
    FROM aged GROUP BY age_band"""

MERCHANT_IMPULSE_LEADERS = f"""
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, merchant)::INT AS merchant_rank,
        merchant, count(*) AS impulse_count, count(DISTINCT cc_num) AS n_cards
    FROM {LABELS} WHERE impulse_label = 1 AND merchant IS NOT NULL
    GROUP BY category, merchant QUALIFY merchant_rank <= 5"""

TRIGGER_RATES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS trigger_name, avg({column}) * 100 AS pct_of_all,
        avg({column}) FILTER (impulse_label = 1) * 100 AS pct_of_impulse
    FROM {LABELS}"""
    for name, column in (
        ("impulse_category", "is_impulse_cat"),
        ("high_zscore", "high_zscore"),
        ("night", "is_night"),
        ("weekend", "is_weekend"),
        ("rapid_repeat", "rapid_repeat"),
        ("month_end_surge", "eom_spike"),
    )
)

TRIGGER_COMBINATIONS = f"""
    SELECT concat({_CRITERIA}) AS criteria_pattern, impulse_label, count(*) AS txn_count, {sum_amount_sql()} AS total_spend
    FROM {LABELS} GROUP BY ALL"""

CARD_DOMINANT_TRIGGER = f"""
    SELECT cc_num, count(*) AS impulse_count, trigger_name, sum(holds)::BIGINT AS trigger_count
    FROM (
        SELECT cc_num, unnest([{_CRITERIA}]) AS holds, unnest(range(6)) AS place,
            unnest(['category', 'amount', 'timing', 'velocity', 'repeat', 'month_end']) AS trigger_name
        FROM {LABELS} WHERE impulse_label = 1)
    GROUP BY cc_num, trigger_name, place
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY trigger_count DESC, place) = 1"""

LABEL_RULE_SENSITIVITY = f"""
    WITH variants AS (
        SELECT (range // 2 + 1)::INT AS min_criteria, range % 2 = 1 AS with_late_night FROM range(12)
    )
    SELECT min_criteria, with_late_night, count(txn_id) AS impulse_count, count(DISTINCT cc_num) AS flagged_cards
    FROM variants LEFT JOIN {LABELS}
        ON impulse_raw_score + (with_late_night AND hour <= 2 AND night_or_weekend = 0)::INT >= min_criteria
    GROUP BY ALL"""

_EVENTS = clean_transactions_sql(f"""(
    SELECT event_id AS txn_id, ts AS {TIME}, user_id AS cc_num, event_type AS category, value AS amt,
        NULL::VARCHAR AS gender
    FROM events)""")
_EVENT_FEATURES = f"""(
    SELECT * REPLACE ((category IN ('purchase', 'click'))::INT AS is_impulse_cat)
    FROM {features_sql(_EVENTS, tie_breakers="txn_id, amt, category")})"""

CONFIGURED_RULE_ON_EVENTS = f"""
    SELECT category, count(*) AS txn_count, {_IMPULSE_COUNT}, {_IMPULSE_PCT}
    FROM {label_transactions_sql(_EVENT_FEATURES)} GROUP BY category"""

_DEDUPLICATED_TXNS = f"""(
    SELECT * FROM card_txns
    QUALIFY trans_num IS NULL OR txn_id = min(txn_id) OVER (PARTITION BY cc_num, {TIME}, trans_num))"""

RESENT_PURCHASE_EFFECT = f"""
    SELECT cc_num, count(*) - count(once.impulse_label) AS n_resent,
        count(*) FILTER (once.impulse_label IS NULL AND sent.impulse_label = 1) AS resent_impulse,
        sum(sent.impulse_label)::BIGINT AS impulse_before,
        sum(once.impulse_label)::BIGINT AS impulse_after,
        count(*) FILTER (sent.impulse_label > once.impulse_label) AS labels_lost,
        count(*) FILTER (sent.impulse_label < once.impulse_label) AS labels_gained,
        (sum(sent.rapid_repeat) - sum(once.rapid_repeat))::BIGINT AS extra_rapid_repeats,
        (sum(sent.high_velocity) - sum(once.high_velocity))::BIGINT AS extra_high_velocity
    FROM {LABELS} sent LEFT JOIN {label_transactions_sql(features_sql(clean_transactions_sql(_DEDUPLICATED_TXNS)))} once USING (txn_id, cc_num)
    GROUP BY cc_num HAVING n_resent > 0"""
