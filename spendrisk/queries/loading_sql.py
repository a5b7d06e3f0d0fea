"""DuckDB SQL equivalents of the queries in ``loading``."""

from spendrisk.queries.common_sql import (
    FEED_MESSAGES,
    HAS_CARD_AND_TIME,
    LABELS,
    TIME,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    clean_transactions_sql,
    features_sql,
    label_transactions_sql,
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_AMOUNT_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

EXPORT_RECORDS = rf"""(
    WITH split AS (
        SELECT file_name,
            regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS is_well_quoted,
            [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS fields
        FROM txn_export_lines WHERE regexp_matches(line_text, '\S')
    )
    SELECT file_name,
        CASE WHEN regexp_full_match(fields[1], '\d+') THEN try_cast(fields[1] AS BIGINT) END AS txn_id,
        CASE WHEN regexp_full_match(fields[2], '{_TIMESTAMP_PATTERN}') AND fields[2] >= '0001'
            THEN try_cast(fields[2] AS TIMESTAMP) END AS {TIME},
        CASE WHEN regexp_full_match(fields[3], '\d+') THEN try_cast(fields[3] AS BIGINT) END AS cc_num,
        coalesce(nullif(fields[5], ''), 'nan') AS category,
        CASE WHEN regexp_full_match(fields[6], '{_AMOUNT_PATTERN}') AND isfinite(try_cast(fields[6] AS DOUBLE))
            THEN try_cast(fields[6] AS DOUBLE) ELSE 0 END AS amt,
        coalesce(nullif(fields[9], ''), 'nan') AS gender,
        CASE
            WHEN NOT is_well_quoted OR len(fields) > 24 THEN 'malformed'
            WHEN txn_id IS NULL THEN 'bad_id'
            WHEN coalesce(fields[2], '') = '' THEN 'missing_time'
            WHEN {TIME} IS NULL THEN 'bad_time'
            WHEN coalesce(fields[3], '') = '' THEN 'missing_card'
            WHEN cc_num IS NULL THEN 'bad_card'
            ELSE 'accepted'
        END AS status
    FROM split WHERE fields[2] IS DISTINCT FROM '{TIME}')"""

EXPORT_INGEST = (
    f"SELECT {TRANSACTION_COLUMNS} FROM {EXPORT_RECORDS} WHERE status = 'accepted'"
)

EXPORT_VALIDATION_REPORT = f"SELECT file_name, status, count(*) AS n_records FROM {EXPORT_RECORDS} GROUP BY ALL"

LOAD_SUMMARY = f"""
    SELECT count(*) AS n_rows, count(DISTINCT cc_num) AS n_cards,
        (SELECT count(*) FROM card_txns) - count(*) AS n_dropped,
        count(*) FILTER (amt IS NULL OR NOT isfinite(amt)) AS n_amounts_zeroed,
        count(*) FILTER (category IS NULL) AS n_categories_filled
    FROM card_txns WHERE {HAS_CARD_AND_TIME}"""

FIRST_ROWS_CAP = f"""
    SELECT {TRANSACTION_COLUMNS} FROM {clean_transactions_sql("(SELECT * FROM card_txns ORDER BY txn_id LIMIT 300000)")}"""

CARD_TIME_ORDER = f"""
    SELECT txn_id, cc_num, {TIME},
        row_number() OVER (ORDER BY cc_num, {TIME}, txn_id) - 1 AS row_index,
        row_number() OVER (PARTITION BY cc_num ORDER BY {TIME}, txn_id) AS card_seq
    FROM {TRANSACTIONS}"""

FEED_UPSERT = f"""
    SELECT *, CASE WHEN txn_id IN (SELECT txn_id FROM card_txns) THEN 'replaced' ELSE 'inserted' END AS origin
    FROM {FEED_MESSAGES}
    UNION ALL
    SELECT {TRANSACTION_COLUMNS}, 'kept' FROM card_txns WHERE txn_id NOT IN (SELECT txn_id FROM txn_feed)"""

LABELS_AFTER_FEED = f"SELECT txn_id, cc_num, impulse_label FROM {label_transactions_sql(features_sql(clean_transactions_sql(f'({FEED_UPSERT})')))}"

LATE_ROWS_RELABEL = f"""
    SELECT txn_id, earlier.impulse_label AS old_label, later.impulse_label AS new_label
    FROM {LABELS} earlier FULL JOIN ({LABELS_AFTER_FEED}) later USING (txn_id)
    WHERE earlier.impulse_label IS DISTINCT FROM later.impulse_label"""
