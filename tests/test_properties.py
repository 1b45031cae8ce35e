"""Properties: idempotent merges, partitioning independence, plan shape."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftscore.operators import facts as fx
from shiftscore.operators.activity import weekly_counts
from shiftscore.operators.merge import STAGE_VALUES, change_rows, merge_changes
from shiftscore.plans import exports, scorecard

from .conftest import as_bag

KEYS = st.sampled_from(["1", "1.0", " 2 ", "3", "nan", ""])
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "OPEN", "CLOSED"]))
ROWS = st.lists(st.tuples(KEYS, st.integers(1, 5), VALUES, VALUES), min_size=1, max_size=12)


def _changes(spark, rows):
    df = spark.createDataFrame(
        [("findings", "x.zip", "m.csv", i, key, person, status, 2025, 1, day, 8, 0)
         for i, (key, day, person, status) in enumerate(rows, start=1)],
        "dataset string, archive string, member string, row_ord bigint, raw_key string, "
        "person_id string, status string, year int, month int, day int, hour int, minute int")
    keyed = fx.keyed_rows(df, "findings")
    return change_rows(keyed, batch=1,
                       present=["person_id", "status", "year", "month", "day", "hour", "minute"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_replaying_a_batch_changes_no_data_column(spark, rows):
    changes = _changes(spark, rows)
    once = merge_changes(changes, None, "b1", "2025-01-15 12:00:00")
    twice = merge_changes(changes, once, "b2", "2025-01-15 12:00:00")
    cols = ["dataset", "record_key", *STAGE_VALUES, "source_file"]
    assert as_bag(once.select(*cols).collect()) == as_bag(twice.select(*cols).collect())


def test_counts_do_not_depend_on_partitioning(spark, sf0001):
    facts = fx.load_facts(spark, sf0001)
    a = as_bag(weekly_counts(facts.repartition(1)).collect())
    b = as_bag(weekly_counts(facts.repartition(13, "record_key")).collect())
    assert a == b


def test_scorecard_keeps_roster_row_count(spark, sf001):
    rows = scorecard.scored_roster(spark, sf001, None).count()
    assert scorecard.scored_rows(spark, sf001).count() == rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_runs_only_in_archive_decoding(spark, sf001):
    for df in (scorecard.weekly_scorecard(spark, sf001, publish=False),
               scorecard.scorecard_all_weeks(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "MapInArrow" not in plan
    assert "MapInArrow" in _plan(exports.csv_dialect_scan(spark, sf001))


def test_week_filter_prunes_stored_fact_partitions(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    fx.load_facts(spark, sf0001).write.partitionBy("dataset", "week_key").parquet(path)
    stored = spark.read.parquet(path)
    counts = weekly_counts(stored).where(F.col("week_key") == "2025-W02")
    plan = _plan(counts)
    assert "PartitionFilters: [isnotnull(week_key" in plan and "2025-W02" in plan
