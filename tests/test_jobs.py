"""End-to-end jobs: streams, the daily run, estimates, ranking, risk."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftscore.operators import facts as fx
from shiftscore.operators.activity import weekly_counts
from shiftscore.operators.ranking import global_rank
from shiftscore.plans import audits, exports, reports
from shiftscore.plans.daily import daily_run
from shiftscore.streaming.export_ingest import export_stream_ingest
from shiftscore.streaming.week_actuals import streaming_week_actuals

from .conftest import as_bag


def test_stream_counts_equal_batch_and_survive_restart(spark, sf0001):
    state = tempfile.mkdtemp(prefix="stream-")
    got = streaming_week_actuals(spark, sf0001, max_files_per_trigger=1, state_dir=state)
    want = weekly_counts(fx.load_facts(spark, sf0001)).select(*got.columns)
    first = as_bag(got.collect())
    assert first == as_bag(want.collect())
    again = streaming_week_actuals(spark, sf0001, state_dir=state)
    assert as_bag(again.collect()) == first


def test_daily_run_restarts_to_the_same_outbox(spark, sf0001):
    root = tempfile.mkdtemp(prefix="daily-")
    first = as_bag(daily_run(spark, sf0001, root=root).collect())
    assert first == as_bag(reports.delivery_manifest(spark, sf0001).collect())
    assert as_bag(daily_run(spark, sf0001, root=root).collect()) == first
    assert spark.table("scorecard").count() > 0
    from shiftscore.plans.daily import published_table
    assert as_bag(published_table(spark, "outbox", root).collect()) == first


def test_global_rank_matches_single_window(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    got = global_rank(df, [F.asc("g"), F.desc("k")]).select("k", "rank")
    want = df.select("k", F.row_number().over(Window.orderBy(F.asc("g"), F.desc("k"))).alias("rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_status_history_periods_chain(spark, sf001):
    hist = audits.finding_status_history(spark, sf001)
    bad = hist.alias("a").join(hist.alias("b"), (F.col("a.record_key") == F.col("b.record_key"))
                               & (F.col("b.seq") == F.col("a.seq") + 1)).where(
        ~F.col("a.valid_to").eqNullSafe(F.col("b.valid_from"))
        | F.col("a.status").eqNullSafe(F.col("b.status")))
    assert bad.count() == 0


def test_daily_run_crash_publishes_nothing_and_restart_resumes(spark, sf0001, monkeypatch):
    from shiftscore.operators import report
    from shiftscore.plans import daily
    from shiftscore.sources import storage

    root = tempfile.mkdtemp(prefix="daily-crash-")
    real = report.delivery_manifest

    def crash(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(report, "delivery_manifest", crash)
    try:
        daily.daily_run(spark, sf0001, root=root)
    except RuntimeError:
        pass
    assert storage.published_run(spark, root) is None
    run_dirs = [os.path.join(dp, d) for dp, ds, _ in os.walk(root) for d in ds
                if d == "scorecard"]
    assert run_dirs and not any(os.path.exists(os.path.join(os.path.dirname(r), "outbox"))
                                for r in run_dirs)
    monkeypatch.setattr(report, "delivery_manifest", real)
    outbox = as_bag(daily.daily_run(spark, sf0001, root=root).collect())
    assert storage.published_run(spark, root) is not None
    assert outbox == as_bag(reports.delivery_manifest(spark, sf0001).collect())


def test_stream_sees_a_rewritten_table(spark, sf0001, tmp_path):
    import pyarrow.parquet as pq
    archives = pq.read_table(f"{sf0001}/export_archives.parquet")
    (tmp_path / "flag_subcategories.parquet").symlink_to(f"{sf0001}/flag_subcategories.parquet")
    for rows in (archives.slice(0, archives.num_rows - 1), archives):
        pq.write_table(rows, tmp_path / "export_archives.parquet")
        got = export_stream_ingest(spark, str(tmp_path))
        want = exports.daily_export_load(spark, str(tmp_path))
        assert as_bag(got.drop("week_key").collect()) == as_bag(want.drop("week_key").collect())
