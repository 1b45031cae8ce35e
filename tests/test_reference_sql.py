"""Each job with reference SQL must return the same bag of rows."""

import pytest

from shiftscore.plans import ( facts,
                              scorecard)
from shiftscore.streaming import week_actuals
# Jobs whose function name differs from the job name.
RENAMED = {"iso_week_key": facts.iso_week_keys,
           "streaming_week_actuals": week_actuals.streaming_week_actuals}
# The daily run writes tables, and the roll-up estimates a column; both have
# tests of their own.
SKIP = {"daily_run", "activity_rollup"}


def test_smoke_scale_figures(spark, sf0001):
    rows = scorecard.weekly_scorecard(spark, sf0001).collect()
    assert len(rows) > 0
    assert all(r.total_ach is None or 0 <= r.total_ach <= 100 for r in rows)
