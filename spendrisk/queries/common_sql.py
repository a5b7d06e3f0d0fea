"""Shared DuckDB SQL fragments for cleaning, features and labelling, using standard windows partitioned by card."""

TIME = "trans_date_trans_time"
HAS_CARD_AND_TIME = f"cc_num IS NOT NULL AND {TIME} IS NOT NULL"
IS_IMPULSE_CATEGORY = "category IN ('shopping_net', 'shopping_pos', 'entertainment', 'misc_net', 'misc_pos', 'food_dining')"
IS_ESSENTIAL_CATEGORY = "category IN ('grocery_pos', 'grocery_net', 'gas_transport', 'health_fitness', 'home')"
EPOCH_SECONDS = f"epoch(date_trunc('second', {TIME}))::BIGINT"
MONTH = f"strftime({TIME}, '%Y-%m')"
EXACT_AMOUNT = "amt::DECIMAL(24, 6)"
TRANSACTION_COLUMNS = f"txn_id, {TIME}, cc_num, category, amt, gender"


def sum_amount_sql(condition: str = "true") -> str:
    return f"coalesce(sum({EXACT_AMOUNT}) FILTER ({condition}), 0)::DOUBLE"


def round_half_even_sql(expr: str, scale: int) -> str:
    return f"round_even(({expr}) * {10**scale}, 0) / {10**scale}"


def clean_transactions_sql(source: str) -> str:
    return f"""(
        SELECT * REPLACE (
            coalesce(category, 'nan') AS category,
            CASE WHEN isfinite(amt) THEN amt ELSE 0 END AS amt,
            coalesce(gender, 'nan') AS gender)
        FROM {source} WHERE {HAS_CARD_AND_TIME})"""


def features_sql(
    txns: str, tie_breakers: str = "txn_id", baselines_from: str | None = None
) -> str:
    return f"""(
        WITH own AS (
            SELECT *,
                hour({TIME})::INT AS hour,
                (isodow({TIME}) - 1)::INT AS dayofweek,
                day({TIME})::INT AS day,
                month({TIME})::INT AS month,
                {EPOCH_SECONDS} AS ts_unix,
                ({IS_IMPULSE_CATEGORY})::INT AS is_impulse_cat,
                ({IS_ESSENTIAL_CATEGORY})::INT AS is_essential_cat,
                row_number() OVER (PARTITION BY cc_num ORDER BY {TIME}, {tie_breakers}) AS card_seq
            FROM {txns}
        ), usual AS (
            SELECT cc_num, sum({EXACT_AMOUNT}) AS usual_sum, count(*) AS usual_rows
            FROM {baselines_from or txns} WHERE day({TIME}) < 25 GROUP BY cc_num
        ), framed AS (
            SELECT *,
                (dayofweek >= 5)::INT AS is_weekend,
                (hour >= 21)::INT AS is_night,
                (hour <= 2)::INT AS is_late_night,
                (day >= 25)::INT AS is_end_of_month,
                avg(amt) OVER (history ROWS 6 PRECEDING) AS rolling_mean_7,
                coalesce(stddev_samp(amt) OVER (history ROWS 6 PRECEDING), 0) AS rolling_std_7,
                avg({EXACT_AMOUNT}) OVER (history ROWS 29 PRECEDING) AS rolling_mean_30,
                coalesce(stddev_samp(amt) OVER (history ROWS 29 PRECEDING), 0) AS rolling_std_30,
                card_seq + 1 - min(card_seq) OVER (card ORDER BY ts_unix RANGE 21599 PRECEDING) AS txn_velocity_6h,
                avg(is_impulse_cat) OVER (history ROWS 9 PRECEDING) AS impulse_cat_ratio_last10,
                coalesce(ts_unix - lag(ts_unix) OVER history, 0) AS time_since_last_txn,
                usual_sum::DOUBLE / usual_rows AS eom_baseline,
                coalesce(day >= 25 AND {EXACT_AMOUNT} * usual_rows * 2 > usual_sum * 3, false)::INT AS eom_spike,
                avg(amt) OVER card AS card_mean_spend,
                coalesce(stddev_samp(amt) OVER card, 0) AS card_std_spend,
                (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_enc
            FROM own LEFT JOIN usual USING (cc_num)
            WINDOW card AS (PARTITION BY cc_num), history AS (PARTITION BY cc_num ORDER BY card_seq)
        )
        SELECT *,
            (amt - rolling_mean_30) / (rolling_std_30 + 1e-5) AS amt_zscore,
            (time_since_last_txn < 300)::INT AS rapid_repeat
        FROM framed)"""


def label_transactions_sql(features: str) -> str:
    return f"""(
        SELECT *,
            (amt_zscore > 1.5)::INT AS high_zscore,
            (is_night = 1 OR is_weekend = 1)::INT AS night_or_weekend,
            (txn_velocity_6h >= 3)::INT AS high_velocity,
            is_impulse_cat + high_zscore + night_or_weekend + high_velocity + rapid_repeat + eom_spike
                AS impulse_raw_score,
            (impulse_raw_score >= 3)::INT AS impulse_label
        FROM {features})"""


def sessionize_sql(txns: str, gap_seconds: int) -> str:
    return f"""(
        SELECT cc_num, min({TIME}) AS started_at, max({TIME}) AS ended_at, count(*) AS txn_count,
            {sum_amount_sql()} AS total_spend, sum(is_impulse_cat)::BIGINT AS impulse_cat_count
        FROM (
            SELECT *, sum((time_since_last_txn >= {gap_seconds})::INT)
                OVER (PARTITION BY cc_num ORDER BY card_seq) AS chain
            FROM {features_sql(txns)})
        GROUP BY cc_num, chain)"""


TRANSACTIONS = clean_transactions_sql("card_txns")
FEATURES = features_sql(TRANSACTIONS)
LABELS = label_transactions_sql(FEATURES)
FEED_MESSAGES = f"(SELECT DISTINCT {TRANSACTION_COLUMNS} FROM txn_feed)"
