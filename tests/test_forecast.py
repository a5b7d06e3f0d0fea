from datetime import time

import pytest
from spendrisk.queries.models import next_week_impulse_forecast
from tests.support import reference_roc_auc


def test_forecast_beats_random_baseline_on_held_out_week(spark, large_dir):
    rows = next_week_impulse_forecast(spark, large_dir).collect()
    assert (
        reference_roc_auc(
            [row.actual for row in rows], [row.probability for row in rows]
        )
        >= 0.65
    )
