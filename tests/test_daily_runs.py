"""Daily runs that continue from one another, rebuilt weeks, and views."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from shiftscore.operators.facts import fact_projection
from shiftscore.plans import daily
from shiftscore.plans.params import DEFAULT_RUN, YEAR_END_RUN
from shiftscore.sources import storage

from .conftest import as_bag


@pytest.fixture(scope="module")
def roots(spark, sf0001, tmp_path_factory):
    """Two runs over split input, and one run over all of it."""
    split, whole = (str(tmp_path_factory.mktemp(n)) for n in ("split", "whole"))
    daily.incremental_daily_run(spark, sf0001, root=split)
    daily.daily_run(spark, sf0001, root=whole)
    return split, whole


def _facts(spark, root):
    return fact_projection(daily.published_table(spark, "facts", root))


def test_two_runs_leave_the_tables_of_one(spark, roots):
    split, whole = roots
    assert as_bag(_facts(spark, split).drop("week_key").collect()) == as_bag(
        _facts(spark, whole).drop("week_key").collect())
    for table in ("roster", "applied_files"):
        one = daily.published_table(spark, table, whole)
        assert as_bag(daily.published_table(spark, table, split).select(one.columns).collect()) == as_bag(
            one.collect())


def test_facts_keep_the_week_they_were_first_counted_in(spark, roots):
    split = roots[0]
    first = storage.stored_table(spark, storage.published_run(spark, split, DEFAULT_RUN.batch_id) + "/facts")
    kept = first.where("week_key IS NOT NULL").select("dataset", "record_key", F.col("week_key").alias("first"))
    now = _facts(spark, split).join(kept, ["dataset", "record_key"])
    assert now.count() == kept.count() > 0
    assert now.where("week_key IS NULL OR week_key <> first").count() == 0


def test_archives_are_part_of_the_facts(spark, sf0001, roots):
    names = [r.archive for r in spark.read.parquet(f"{sf0001}/export_archives.parquet").select("archive").collect()]
    files = _facts(spark, roots[1]).select(F.split("source_file", "::")[0].alias("archive"))
    assert files.where(F.col("archive").isin(names)).count() > 0


def test_a_later_run_without_news_changes_nothing(spark, sf0001, roots):
    before = as_bag(_facts(spark, roots[0]).collect())
    later = dataclasses.replace(DEFAULT_RUN, batch_id="20250116_120000")
    daily.continue_daily_run(spark, sf0001, later, root=roots[0])
    assert storage.published_run(spark, roots[0]).split("/")[-2] == later.batch_id
    assert as_bag(_facts(spark, roots[0]).collect()) == before


def test_rebuilt_weeks_start_at_the_cutoff_hour(spark, sf0001, tmp_path):
    root = str(tmp_path)
    moves = daily.rebuild_week_keys(spark, sf0001, 6, root=root)
    run_dir = storage.published_run(spark, root)
    own, standing = (df.select("dataset", "record_key", "event_ts", "week_key") for df in (
        storage.stored_table(spark, run_dir + "/facts"), daily.standing_facts(spark, run_dir)))
    assert moves.count() > 0
    assert daily.moved_weeks(standing, 6).count() == 0
    expected = own.join(moves.select("dataset", "record_key", "new_week"), ["dataset", "record_key"], "left")
    assert as_bag(standing.collect()) == as_bag(expected.select(
        "dataset", "record_key", "event_ts", F.coalesce("new_week", "week_key")).collect())


def test_rebuilt_weeks_are_written_without_regrouping(spark, sf0001, roots, monkeypatch):
    hints, frame = [], type(spark.range(1))
    monkeypatch.setattr(frame, "hint", lambda df, *names, hint=frame.hint: hints.append(names) or hint(df, *names))
    daily.rebuild_week_keys(spark, sf0001, 7, root=roots[0])  # the two runs are stored already
    assert hints == []


def test_week_boundary_is_exact(spark):
    facts = spark.sql("""SELECT 'oak' dataset, k record_key, CAST(t AS TIMESTAMP_NTZ) event_ts, '2025-W02' week_key
                         FROM VALUES ('early', '2025-01-06 05:59:00'), ('late', '2025-01-06 06:00:00'),
                                     ('unknown', NULL) AS v(k, t)""")
    assert [(r.record_key, r.new_week) for r in daily.moved_weeks(facts, 6).collect()] == [("early", "2025-W01")]


def test_strict_run_fails_before_any_write(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="unreadable dates"):
        daily.daily_run(spark, sf0001, dataclasses.replace(YEAR_END_RUN, strict=True), root=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_views_switch_after_both_results_are_written(spark, sf0001, tmp_path, monkeypatch):
    assert {r.view: r.n_rows > 0 for r in daily.publish_views(spark, sf0001, root=str(tmp_path / "a")).collect()} == {
        "scorecard": True, "watchlist": True}
    before = as_bag(spark.table("scorecard").collect())

    def fail(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(daily, "overdue_watchlist", fail)
    with pytest.raises(RuntimeError):
        daily.publish_views(spark, sf0001, root=str(tmp_path / "b"))
    assert as_bag(spark.table("scorecard").collect()) == before
