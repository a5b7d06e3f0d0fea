"""DuckDB SQL equivalents of the exact queries in ``evaluation``."""

HOLDOUT_CLASS_METRICS = """
    WITH counts AS (
        SELECT row_name,
            count(*) FILTER (true_label = label AND (probability > 0.5)::INT = label) AS hits,
            count(*) FILTER ((probability > 0.5)::INT = label) AS predicted,
            count(*) FILTER (true_label = label) AS support
        FROM (VALUES ('Normal', 0), ('Impulse', 1)) classes(row_name, label) LEFT JOIN holdout_archive ON true
        GROUP BY row_name
    ), classes AS (
        SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
            coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
        FROM counts
    )
    SELECT row_name, p AS "precision", r AS recall, f1, support FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f1 * weight), sum(support)::BIGINT FROM classes"""

HOLDOUT_ROC_AREA = """
    SELECT count(*) FILTER (true_label = 1) AS n_impulse, count(*) FILTER (true_label = 0) AS n_normal,
        (sum(middle_rank) FILTER (true_label = 1) - n_impulse * (n_impulse + 1) / 2)
            / nullif(n_impulse * n_normal, 0) AS roc_area
    FROM (
        SELECT *, rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS middle_rank
        FROM holdout_archive)"""

HOLDOUT_ROC_POINTS = """
    WITH thresholds AS (
        SELECT probability AS threshold,
            count(*) FILTER (true_label = 1) AS impulse, count(*) FILTER (true_label = 0) AS normal
        FROM holdout_archive GROUP BY probability
    ), points AS (
        SELECT (sum(normal) OVER falling)::BIGINT AS fp, (sum(impulse) OVER falling)::BIGINT AS tp, threshold
        FROM thresholds
        WINDOW falling AS (ORDER BY threshold DESC)
        QUALIFY row_number() OVER falling = 1
            OR impulse IS DISTINCT FROM lead(impulse) OVER falling
            OR normal IS DISTINCT FROM lead(normal) OVER falling
        UNION ALL
        SELECT 0, 0, NULL
    )
    SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr FROM points"""

SCORE_CALIBRATION_BANDS = """
    SELECT range::INT AS band, count(case_id) AS n_cases, count(*) FILTER (true_label = 1) AS n_impulse,
        avg(probability) AS mean_probability, avg(true_label) AS observed_rate
    FROM range(10) LEFT JOIN holdout_archive ON least(floor(probability * 10), 9) = range
    GROUP BY range"""
