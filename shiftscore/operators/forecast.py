"""How many activities each person will record next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.text import trim_spaces
from shiftscore.functions.time import monday_of

# How much the newest week counts against all before it; the one with the least
# error on past weeks is taken for each dataset.
NEWEST_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8)
# Past weeks that forecasts are tried on.
HELD_OUT_WEEKS = 4


def weekly_history(facts: DataFrame, week_key: str) -> DataFrame:
    """``(dataset, person_id, monday, n)`` up to and including a week."""
    return (facts.where(F.col("week_key") <= week_key)
            .groupBy("dataset", trim_spaces("person_id").alias("person_id"), monday_of("event_ts").alias("monday"))
            .agg(F.count("*").alias("n")).where("person_id <> ''"))


def _expected(history: DataFrame, mondays: list[dt.date], first: dt.date) -> DataFrame:
    """Forecasts of the given weeks by every weight in ``NEWEST_WEIGHTS``, each
    from the weeks before it only, with the count of that week and the last."""
    target = F.explode(F.array(*[F.lit(m) for m in mondays])).alias("target")
    age = F.expr("datediff(target, monday) div 7")
    weeks = F.greatest(F.expr(f"datediff(target, DATE'{first}') div 7"), F.lit(1))

    def expected(weight: float):
        share = weight * F.pow(F.lit(1 - weight), age - 1) / (1 - F.pow(F.lit(1 - weight), weeks))
        return F.sum(F.when(age > 0, F.col("n") * share).otherwise(0.0))

    return (history.select("*", target).where("monday <= target").groupBy("dataset", "person_id", "target")
            .agg(F.array(*map(expected, NEWEST_WEIGHTS)).alias("expected"), F.bool_or(age > 0).alias("known"),
                 F.sum(F.when(age == 0, F.col("n")).otherwise(0)).alias("actual"),
                 F.sum(F.when(age == 1, F.col("n")).otherwise(0)).alias("last")).where("known").drop("known"))


def forecast_errors(history: DataFrame, monday: dt.date) -> DataFrame:
    """Mean squared errors on the weeks up to ``monday``: ``(dataset, weight,
    error, repeat_error)``, with the best weight per dataset and, beside it,
    the error of repeating each person's last week."""
    first = history.agg(F.min("monday")).first()[0] or monday
    held_out = [m for m in (monday - dt.timedelta(weeks=i) for i in range(HELD_OUT_WEEKS)) if m > first]
    tried = _expected(history, held_out or [monday], first)
    each = F.inline(F.array(*[F.struct(F.lit(w).alias("weight"), F.col("expected")[i].alias("value")) for i, w in enumerate(NEWEST_WEIGHTS)]))
    errors = (tried.select("dataset", "actual", "last", each).groupBy("dataset", "weight")
              .agg(F.avg(F.pow(F.col("value") - F.col("actual"), 2)).alias("error"),
                   F.avg(F.pow(F.col("last") - F.col("actual"), 2)).alias("repeat_error")))
    return errors.groupBy("dataset").agg(F.min_by(F.struct("weight", "error", "repeat_error"), F.struct("error", "weight")).alias("e")).select(
        "dataset", "e.*")


def forecast_next_week(history: DataFrame, errors: DataFrame, monday: dt.date) -> DataFrame:
    """``(dataset, person_id, expected)`` for the week after ``monday``: an
    average of the person's weeks, newer ones counting more, idle ones as 0."""
    first = history.agg(F.min("monday")).first()[0] or monday
    weights = F.array(*[F.lit(w) for w in NEWEST_WEIGHTS])
    chosen = F.coalesce(F.array_position(weights, F.col("weight")), F.lit(1)).cast("int")
    return (_expected(history, [monday + dt.timedelta(weeks=1)], first).join(errors.select("dataset", "weight"), "dataset", "left")
            .select("dataset", "person_id", F.element_at("expected", chosen).alias("expected")))
