"""Close times and spikes; all findings are made up."""

import datetime as dt
import math
import random

import pytest

from shiftscore.operators import hazards


def direct_chance(n, kind, week, total):
    return sum(math.comb(kind, k) * math.comb(total - kind, week - k) for k in range(n, min(kind, week) + 1)) / math.comb(total, week)


def test_chances_equal_counting_all_draws():
    rng = random.Random(1)
    for _ in range(300):
        total = rng.randint(1, 400)
        kind, week = rng.randint(1, total), rng.randint(1, total)
        n = rng.randint(max(1, kind + week - total), min(kind, week))
        assert hazards.chance_of_more(n, kind, week, total) == pytest.approx(direct_chance(n, kind, week, total), rel=1e-8, abs=1e-13)
    assert hazards.chance_of_more(900, 10 ** 6, 10 ** 6, 10 ** 9) == pytest.approx(0.9994, abs=5e-4)


def findings(spark, rows):
    return spark.createDataFrame(rows, "week_key string, subcategory string")


def test_planted_spike_is_found_and_busy_weeks_are_none(spark):
    rng, rows = random.Random(2), []
    for week in range(12):
        for _ in range(400 if week == 3 else 100):
            rows.append((f"2025-W{week:02d}", rng.choice(["Ladder ", "ladder", "brakes", "dust", "noise"])))
    rows += [("2025-W07", "dust")] * 40 + [(None, "dust"), ("2025-W07", " "), ("2025-W07", None)]
    found = hazards.hazard_spikes(findings(spark, rows)).collect()
    assert [(r["subcategory"], r["week_key"]) for r in found if r["spike"]] == [("DUST", "2025-W07")]
    assert sum(r["n_findings"] for r in found) == len(rows) - 3
    assert sum(r["expected"] for r in found) == pytest.approx(len(rows) - 3)


def test_false_alarms_are_rare():
    rng, alarms = random.Random(3), 0
    for _ in range(200):
        counts, kinds, weeks = {}, [0] * 6, [0] * 8
        for _ in range(600):
            kind, week = rng.randrange(6), rng.randrange(8)
            counts[kind, week] = counts.get((kind, week), 0) + 1
            kinds[kind] += 1
            weeks[week] += 1
        alarms += any(hazards.chance_of_more(n, kinds[k], weeks[w], 600) * 48 <= 0.05 for (k, w), n in counts.items())
    assert alarms <= 18


def test_survival_by_hand(spark):
    day = dt.datetime(2025, 1, 1, 8)
    # Durations: 2 closed, 2 open at the end, 5 closed, 9 open; one closes before it began.
    facts = spark.createDataFrame([("a", day, "X "), ("b", day + dt.timedelta(days=7), "X"), ("c", day, "X"), ("d", day, "X"),
                                   ("e", day, "X"), ("f", None, "X"), ("g", day, None)],
                                  "record_key string, event_ts timestamp_ntz, owner_company string")
    first = dt.date(2025, 1, 1)
    periods = spark.createDataFrame(
        [("a", 1, "OPEN", first), ("a", 2, "CLOSED", first + dt.timedelta(days=2)), ("a", 4, "CLOSED", first + dt.timedelta(days=8)),
         ("c", 1, "CLOSED", first + dt.timedelta(days=5)), ("e", 1, "CLOSED", first - dt.timedelta(days=1)), ("g", 1, "CLOSED", None)],
        "record_key string, seq int, status string, valid_from date")
    last = spark.createDataFrame([(first + dt.timedelta(days=9),)], "last_day date")
    found = hazards.close_time_survival(facts, periods, last).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("X", 2, 4, 1), ("X", 5, 2, 1)]
    assert [r["survival"] for r in found] == pytest.approx([3 / 4, 3 / 8])
