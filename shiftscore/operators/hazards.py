"""How long findings stay open, and weeks with unusually many of a kind."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shiftscore.functions.text import norm_upper, trim_spaces

# Chance of one false alarm or more in a whole table of unrelated counts.
FALSE_ALARMS = 0.05
# Chances below this are given as 0.
LEAST_CHANCE = 1e-12


def close_time_survival(findings: DataFrame, periods: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Chance per company that a finding is still open after so many days
    (Kaplan-Meier), with one row per number of days at which any closes.

    A finding closes when its first ``CLOSED`` period starts. Those without
    one count as open until ``last_day`` of the one-row ``last_seen``; they make the others'
    chances right instead of being left out. Findings with a negative or
    unknown duration don't count.
    """
    closed = (periods.where("status = 'CLOSED'").groupBy("record_key")
              .agg(F.min_by(F.struct("valid_from"), "seq").alias("closed")))
    until = F.when(F.col("closed").isNull(), F.col("last_day")).otherwise(F.col("closed.valid_from"))
    lasted = (findings.where("event_ts is not null").join(closed, "record_key", "left").join(F.broadcast(last_seen))
              .select(trim_spaces("owner_company").alias("owner_company"), F.col("closed").isNotNull().alias("closes"),
                      F.datediff(until, F.to_date("event_ts")).alias("days")).where("days >= 0"))
    daily = lasted.groupBy("owner_company", "days").agg(F.count("*").alias("n"), F.count_if("closes").alias("n_closed"))
    by_day = Window.partitionBy("owner_company").orderBy("days")
    at_risk = F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    stays = 1 - F.col("n_closed") / F.col("n_at_risk")
    return (daily.withColumn("n_at_risk", at_risk).where("n_closed > 0")
            .select("owner_company", "days", "n_at_risk", "n_closed", F.product(stays).over(by_day).alias("survival")))


def chance_of_more(n: int, kind: int, week: int, total: int) -> float:
    """Chance of ``n`` or more of a kind among ``week`` findings drawn without
    replacement from ``total``, of which ``kind`` are of that kind.

    Chances are taken relative to the likeliest count and divided by their
    sum. Counts so far from it that they can't matter are left out.
    """
    likeliest = (kind + 1) * (week + 1) // (total + 2)
    spread = np.sqrt(week * kind / total * (1 - kind / total))
    reach = int(12 * spread) + 60
    low, high = max(0, kind + week - total, likeliest - reach), min(kind, week, likeliest + reach)
    if n > high:
        return 0.0
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(kind - k) + np.log(week - k) - np.log(k + 1) - np.log(total - kind - week + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.exp(chances - chances.max())
    return float(chances[max(0, n - low):].sum() / chances.sum())


@F.pandas_udf(DoubleType())
def _p_value(n: pd.Series, kind: pd.Series, week: pd.Series, total: pd.Series) -> pd.Series:
    found = pd.Series([chance_of_more(*map(int, row)) for row in zip(n, kind, week, total)], dtype="float64")
    return found.where(found >= LEAST_CHANCE, 0.0)


def hazard_spikes(findings: DataFrame, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Findings per sub-category and week against what chance would deal.

    ``p_value`` is the chance of as many or more if the week's findings were
    drawn at random from all. ``spike`` allows for the number of comparisons,
    so unrelated counts give any alarm in at most ``false_alarms`` of cases.
    Only the counts reach Python, one row per sub-category and week.
    """
    counts = (findings.select("week_key", norm_upper("subcategory").alias("subcategory"))
              .where("week_key is not null and subcategory <> ''").groupBy("subcategory", "week_key").agg(F.count("*").alias("n_findings")))
    kinds = counts.groupBy("subcategory").agg(F.sum("n_findings").alias("of_kind"))
    weeks = counts.groupBy("week_key").agg(F.sum("n_findings").alias("in_week"))
    total = counts.agg(F.sum("n_findings").alias("total"), (F.count_distinct("subcategory") * F.count_distinct("week_key")).alias("tests"))
    joined = counts.join(kinds, "subcategory").join(weeks, "week_key").join(F.broadcast(total))
    return joined.withColumn("p_value", _p_value("n_findings", "of_kind", "in_week", "total")).select(
        "subcategory", "week_key", "n_findings", (F.col("of_kind") * F.col("in_week") / F.col("total")).alias("expected"),
        "p_value", (F.col("p_value") * F.col("tests") <= false_alarms).alias("spike"))
