"""Activity counts per ISO week and person.

All eight counts come from one pass: the facts of the four datasets are
scanned once and grouped by (week_key, trimmed person_id) with eight
conditional counts. The aggregation is partial on the map side, so a
person who files a third of all activity still sends only one row per map
task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.text import norm_upper, trim_spaces

# Fact columns the counts read (the sub-category feeds the flag).
COUNT_INPUT_COLUMNS = ("person_id", "mode", "source", "subcategory")

COUNT_COLUMNS = ("inspection", "hazard", "flagged", "oak", "observation",
                 "coaching", "post_event", "real_time")
POST_EVENT_MODES = ("POST EVENT",)
REAL_TIME_MODES = ("REAL TIME", "REALTIME")


def activity_union(facts: DataFrame) -> DataFrame:
    """Findings, observations and oak facts as one activity list.

    Columns: dataset, record_key, week_key, person_id (trimmed), mode
    (trimmed and upper-cased). Coaching sessions carry no mode and are left
    out.
    """
    return (facts.where(F.col("dataset").isin("findings", "observations", "oak"))
            .select("dataset", "record_key", "week_key",
                    trim_spaces("person_id").alias("person_id"),
                    norm_upper("mode").alias("mode")))


def weekly_counts(facts: DataFrame) -> DataFrame:
    """Eight activity counts per (week_key, person_id).

    Facts without a week or with a blank person are left out. One row per
    group with at least one fact; a count with no fact is 0.
    """
    source, mode = "upper(trim(source))", "upper(trim(mode))"
    post = ", ".join(f"'{m}'" for m in POST_EVENT_MODES)
    real = ", ".join(f"'{m}'" for m in REAL_TIME_MODES)
    counts = {
        "inspection": f"dataset = 'findings' AND {source} = 'INSPEKSI'",
        "hazard": f"dataset = 'findings' AND {source} = 'HAZARD'",
        "flagged": "dataset = 'findings' AND coalesce(flagged, false)",
        "oak": "dataset = 'oak'",
        "observation": "dataset = 'observations'",
        "coaching": "dataset = 'coachings'",
        "post_event": f"dataset <> 'coachings' AND {mode} IN ({post})",
        "real_time": f"dataset <> 'coachings' AND {mode} IN ({real})",
    }
    base = (facts.withColumn("person_id", F.expr("trim(person_id)"))
            .where("week_key IS NOT NULL AND person_id IS NOT NULL AND person_id <> ''"))
    return base.groupBy("week_key", "person_id").agg(
        *[F.expr(f"count_if({cond})").alias(name) for name, cond in counts.items()])
