"""Golden scorecard rows and scoring properties on hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from shiftscore.operators.scoring import score
from shiftscore.policy import ScoringPolicy

INDICATORS = ("inspection", "hazard", "flagged", "oak", "observation", "coaching",
              "post_event", "real_time")

# (case, layer, present days, special, actuals in indicator order,
#  expected plans, expected scores, expected total)
GOLDEN = [
    ("G1", 1, 7, True, [3, 4, 2, 21, 7, 3, 0, 21], [3, 4, 7, 21, 7, 3, 0, 21],
     [100, 100, 29, 100, 100, 100, 0, 100], 100),
    ("G2", 1, 7, True, [0] * 8, [3, 4, 7, 21, 7, 3, 0, 21], [0] * 8, 0),
    ("G3", 1, 6, True, [0, 5, 1, 9, 3, 1, 2, 9], [0, 6, 6, 18, 6, 3, 0, 18],
     [0, 83, 17, 50, 50, 33, 0, 50], 54),
    ("G4", 1, 5, True, [1, 1, 0, 5, 5, 0, 0, 0], [3, 2, 5, 15, 5, 3, 0, 15],
     [33, 50, 0, 33, 100, 0, 0, 0], 43),
    ("G5", 2, 7, False, [5, 0, 1, 7, 2, 1, 3, 8], [1, 1, 2, 14, 3, 3, 7, 7],
     [100, 0, 50, 50, 67, 33, 43, 100], 50),
    ("G6", 3, 4, False, [2] * 8, [0] * 8, [0] * 8, None),
    ("G7", 3, 7, True, [4, 0, 0, 7, 1, 0, 1, 1], [7, 0, 7, 7, 2, 3, 3, 3],
     [57, 0, 0, 100, 50, 0, 33, 33], 52),
    ("G8", 4, 5, False, [1, 1, 0, 5, 1, 1, 1, 0], [1, 1, 2, 5, 2, 3, 1, 1],
     [100, 100, 0, 100, 50, 33, 100, 0], 77),
]


def _frames(spark, cases):
    roster = spark.createDataFrame(
        [(c[0], "B", "2025-W02", layer, days, "SPECIAL" if special else "PLAIN")
         for c in cases for layer, days, special in [(c[1], c[2], c[3])]],
        "person_id string, block string, week_key string, layer_num int, "
        "present_days int, department string")
    counts = spark.createDataFrame(
        [(c[0], "2025-W02", *c[4]) for c in cases],
        "person_id string, week_key string, " + ", ".join(f"{i} bigint" for i in INDICATORS))
    return roster, counts


def test_golden_rows(spark):
    roster, counts = _frames(spark, GOLDEN)
    policy = ScoringPolicy(operations_marker="SPECIAL", safety_marker="SPECIAL",
                           allow_list=lambda c: F.lit(True))
    got = {r.person_id: r for r in score(roster, counts, policy).collect()}
    for case, _, _, _, _, plans, scores, total in GOLDEN:
        row = got[case]
        assert [row[f"{i}_plan"] for i in INDICATORS] == plans, case
        assert [row[f"{i}_ach"] for i in INDICATORS] == scores, case
        assert row.total_ach == total, case


def test_half_up_is_exact(spark):
    from shiftscore.functions.scores import capped_achievement
    df = spark.createDataFrame([(40, 23), (2, 1), (8, 1)], "plan int, actual bigint")
    got = [r[0] for r in df.select(capped_achievement("plan", "actual")).collect()]
    assert got == [58, 50, 13]


@pytest.mark.parametrize("days", [5, 6, 7])
def test_special_plans_sum_to_present_days(spark, days):
    cases = [(f"P{i}{h}", 1, days, True, [i, h, 0, 0, 0, 0, 0, 0], None, None, None)
             for i in range(4) for h in range(4)]
    roster, counts = _frames(spark, cases)
    policy = ScoringPolicy(operations_marker="SPECIAL")
    for r in score(roster, counts, policy).collect():
        assert r.inspection_plan + r.hazard_plan == days
        assert r.flagged_plan == days


def test_missing_counts_default_to_zero(spark):
    roster, _ = _frames(spark, GOLDEN[:1])
    empty = spark.createDataFrame(
        [], "person_id string, week_key string, " + ", ".join(f"{i} bigint" for i in INDICATORS))
    row = score(roster, empty).collect()[0]
    assert all(row[f"{i}_actual"] == 0 for i in INDICATORS)
