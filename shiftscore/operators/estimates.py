"""Cheap statistics at scale: distinct reporters, close-time quantiles and
top sub-categories per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.functions.text import norm_upper, trim_spaces

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_N = 10


def weekly_reporters(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active people per dataset and week."""
    person = trim_spaces("person_id")
    rows = facts.where(F.col("week_key").isNotNull()).withColumn("_p", person).where(
        F.col("_p").isNotNull() & (F.col("_p") != ""))
    return rows.groupBy("dataset", "week_key").agg(
        F.approx_count_distinct("_p", rsd).cast("double").alias("approx_people"))


def close_time_quantiles(findings: DataFrame, history: DataFrame,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Days from event to first CLOSED status per owner company:
    exact count, estimated median and 90th percentile."""
    closed = (history.where(F.col("status") == "CLOSED").groupBy("record_key")
              .agg(F.min_by("valid_from", "seq").alias("_closed")))
    rows = (findings.where(F.col("event_ts").isNotNull())
            .select("record_key", trim_spaces("owner_company").alias("owner_company"),
                    F.to_date("event_ts").alias("_event"))
            .join(closed, "record_key")
            .withColumn("_days", F.datediff("_closed", "_event")))
    q = F.percentile_approx("_days", [0.5, 0.9], accuracy)
    return rows.groupBy("owner_company").agg(
        F.count(F.lit(1)).alias("n_closed"), q.alias("_q")).select(
        "owner_company", "n_closed", F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"))


def top_subcategories(findings: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each week's ``n`` most reported sub-categories.

    Counts are exact (a partial aggregation per week and sub-category);
    the per-week top-n runs on the aggregated rows, where Spark's window
    group limit keeps only ``n`` rows per week in each task.
    """
    sub = norm_upper("subcategory")
    counts = (findings.where(F.col("week_key").isNotNull()).withColumn("_s", sub)
              .where(F.col("_s").isNotNull())
              .groupBy("week_key", F.col("_s").alias("subcategory"))
              .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("week_key").orderBy(F.desc("_n"), F.asc("subcategory"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("week_key", F.col("rank").cast("int"), "subcategory",
                    F.col("_n").cast("double").alias("approx_count")))
