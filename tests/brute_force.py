"""Row-by-row reference implementation of the features and labels, using exact arithmetic."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterable, Mapping, Sequence

from spendrisk.config import Rule


def project(rows: Iterable[Mapping], columns: Sequence[str]) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]


def _window_features(history: Sequence[Mapping], rule: Rule) -> dict:
    current_txn = history[-1]
    amounts = [txn["amt"] for txn in history]
    short_window = amounts[-rule.short_frame_rows :]
    long_window = amounts[-rule.long_frame_rows :]
    gap_seconds = (
        current_txn["ts_unix"] - history[-2]["ts_unix"] if len(history) > 1 else 0
    )
    impulse_category_flags = [
        txn["category"] in rule.impulse_categories
        for txn in history[-rule.drift_frame_rows :]
    ]
    return {
        "rolling_mean_7": statistics.mean(short_window),
        "rolling_std_7": _stdev_or_zero(short_window),
        "rolling_mean_30": statistics.mean(long_window),
        "rolling_std_30": _stdev_or_zero(long_window),
        "amt_zscore": (current_txn["amt"] - statistics.mean(long_window))
        / (_stdev_or_zero(long_window) + 1e-5),
        "txn_velocity_6h": sum(
            current_txn["ts_unix"] - txn["ts_unix"] < rule.velocity_seconds
            for txn in history
        ),
        "impulse_cat_ratio_last10": statistics.fmean(impulse_category_flags),
        "time_since_last_txn": gap_seconds,
        "rapid_repeat": int(gap_seconds < rule.rapid_repeat_seconds),
    }


def _stdev_or_zero(amounts: Sequence[float]) -> float:
    return statistics.stdev(amounts) if len(amounts) > 1 else 0.0
