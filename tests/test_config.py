"""A missing active week configuration fails the jobs before any work."""

import os
import tempfile

import pytest

from shiftscore.plans import daily, scorecard
from shiftscore.sources.config import MissingWeekConfig


@pytest.fixture()
def no_active_week(spark):
    base = tempfile.mkdtemp(prefix="config-")
    spark.createDataFrame([(2, "2024-W52")], "id int, week_key string").selectExpr(
        "id", "week_key", "DATE'2024-12-23' AS week_start",
        "CAST(NULL AS TIMESTAMP_NTZ) AS window_start_ts",
        "CAST(NULL AS TIMESTAMP_NTZ) AS window_end_ts",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    ).write.parquet(os.path.join(base, "week_config.parquet"))
    return base


def test_scorecard_fails(spark, no_active_week):
    with pytest.raises(MissingWeekConfig):
        scorecard.weekly_scorecard(spark, no_active_week)


def test_daily_run_fails_before_writing(spark, no_active_week):
    root = tempfile.mkdtemp(prefix="daily-")
    with pytest.raises(MissingWeekConfig):
        daily.daily_run(spark, no_active_week, root=root)
    assert os.listdir(root) == []
