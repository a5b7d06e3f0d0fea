"""DuckDB SQL equivalents of the queries in ``models`` that do not depend on random sampling."""

from spendrisk.queries.common_sql import LABELS

BALANCED_CLASS_WEIGHTS = f"""
    WITH sizes AS (
        SELECT count(*) AS n, count(*) FILTER (impulse_label = 1) AS k, ceil(n / 5) AS held,
            floor(k * held / nullif(n, 0) + 0.5) AS held_impulse
        FROM {LABELS}
    ), classes AS (
        SELECT unnest([0, 1]) AS impulse_label,
            unnest([n - k - held + held_impulse, k - held_impulse])::BIGINT AS n_train
        FROM sizes
    )
    SELECT *, sum(n_train) OVER () / (count(*) OVER () * n_train) AS weight FROM classes WHERE n_train > 0"""
