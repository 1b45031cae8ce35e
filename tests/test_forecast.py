"""Forecasts, anonymous scores and stalled findings; all records are made up."""

import datetime as dt
import hashlib
import hmac
import itertools

import pytest
from pyspark.sql import functions as F
from shiftscore.operators.anonymous import anonymous_scores, keyed_digest
from shiftscore.policy import INDICATORS
from shiftscore.streaming.stalled import daily_updates, stalled_alerts


def test_digest_is_a_keyed_hash(spark):
    for secret in (b"short", b"x" * 100):
        texts = ["100007", "é", ""]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(keyed_digest(F.col("t"), secret)).collect()
        assert [r[0] for r in rows] == [hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_small_groups_lose_their_department(spark):
    people = [("w1", "Plant", "Layer 1", f"p{i}") for i in range(5)] + [("w1", "Plant", "Layer 1", "p0")]
    people += [("w1", "Plant", "Layer 2", f"q{i}") for i in range(4)] + [("w1", "Plant", "Layer 2", "q0"), ("w2", "Plant", "Layer 1", "p1")]
    card = spark.createDataFrame(people, "week_key string, department string, layer string, person_id string").withColumns(
        {c: F.lit(50) for c in ("total_ach", *[f"{i}_ach" for i in INDICATORS])} | {"name": F.lit("Made Up"), "block": F.lit("PIT")})
    found = anonymous_scores(card, b"secret").collect()
    assert len(found) == len(people)
    assert sorted((r["week_key"], r["layer_num"], r["department"] or "") for r in found) == (
        [("w1", 1, "Plant")] * 6 + [("w1", 2, "")] * 5 + [("w2", 1, "")])
    assert len({r["pseudonym"] for r in found}) == 9
    assert not {"person_id", "name", "block", "job_title"} & set(found[0].asDict())


def update(key, day, due, status, archive="a", row=1):
    return key, dt.date(2025, 1, day), archive, "m", row, due and dt.date(2025, 1, due), status


UPDATES = [
    update("quiet", 2, 9, "OPEN"), update("quiet", 12, 9, "OPEN"), update("quiet", 13, 20, None),
    update("updated", 2, 9, "OPEN"), update("updated", 9, 9, "OPEN"),
    update("closed", 2, 9, " closed "), update("late", 10, 9, "OPEN"), update("due today", 9, 9, "PROGRESS"),
    update("not yet", 2, 25, "OPEN"), update("same day", 2, 8, "OPEN", row=1), update("same day", 2, 10, "OPEN", row=2),
    update("other", 25, None, "OPEN"),
]


@pytest.mark.parametrize("order", [1, -1])
def test_alerts_do_not_depend_on_arrival(spark, order):
    schema = "record_key string, day date, archive string, member string, row_ord int, due_date date, status string"
    stored = None
    for batch in itertools.batched(UPDATES[::order], 4):
        part = daily_updates(spark.createDataFrame(batch, schema))
        # The first batch is stored twice, as after a crash.
        stored = part.unionByName(part) if stored is None else stored.unionByName(part)
    found = stalled_alerts(daily_updates(stored)).collect()
    assert {(r["record_key"], r["due_date"].day, r["set_on"].day, r["status"]) for r in found} == {
        ("quiet", 9, 2, "OPEN"), ("quiet", 20, 13, None), ("due today", 9, 9, "PROGRESS"), ("same day", 10, 2, "OPEN")}
    assert len(found) == 4
