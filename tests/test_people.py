"""Influence, rings and roster history; all people are made up."""

import itertools
import random

import numpy as np
import pytest

from shiftscore.operators import network
from shiftscore.operators.names import similar_names
from shiftscore.plans import people
from shiftscore.plans.sql import reference_sql

from .conftest import duck


def solved(links):
    """Influence from a dense system of equations."""
    ids = sorted({p for link in links for p in link})
    n, weight = len(ids), np.zeros((len(ids), len(ids)))
    for a, b in links:
        weight[ids.index(a), ids.index(b)] += 1
    received = weight.sum(axis=0)
    passed = np.divide(weight, received, out=np.full_like(weight, 1 / n), where=received > 0)
    value = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {p: (int((weight[i] > 0).sum()), int((weight[:, i] > 0).sum()), value[i]) for i, p in enumerate(ids)}


def linked(spark, links):
    return spark.createDataFrame([("2025-W01", a, b) for a, b in links], "week_key string, a string, b string")


@pytest.mark.parametrize("kind", ["crowd", "chain", "two groups", "star"])
def test_influence_solves_its_equations(spark, kind):
    rng = random.Random(kind)
    links = {"crowd": [tuple(rng.sample("abcdefghijklmnopqrst", 2)) for _ in range(120)],
             "chain": list(itertools.pairwise("abcdefgh")),
             "two groups": [("a", "b"), ("b", "a"), ("c", "d"), ("d", "c"), ("c", "e")],
             "star": [("a", p) for p in "bcdefg"] + [("b", "a")] * 5}[kind]
    found = {r["person_id"]: r for r in network.observer_influence(linked(spark, links)).collect()}
    expected = solved(links)
    assert set(found) == set(expected)
    for person, (reached, by, value) in expected.items():
        assert (found[person]["n_reached"], found[person]["n_reached_by"]) == (reached, by)
        assert found[person]["influence"] == pytest.approx(value, rel=1e-4)
    assert network.observer_influence(linked(spark, [])).count() == 0


def test_links_need_two_people(spark):
    facts = spark.createDataFrame([("w", " a ", "b"), ("w", "a", " a"), ("w", None, "b"), ("w", "a", " "), (None, "A", "a")],
                                  "week_key string, person_id string, seen string")
    assert sorted(r[1:] for r in network.activity_links(facts, "seen").collect()) == [("A", "a"), ("a", "b")]


def test_planted_rings_are_found(spark):
    links = [("c", "a"), ("a", "b"), ("b", "c"), ("a", "b"), ("b", "d"), ("d", "c"), ("x", "y"), ("y", "x"), ("y", "z")]
    found = network.credit_rings(linked(spark, links)).drop("week_key").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", "b", "c", None, 1, 4), ("a", "b", "d", "c", 1, 5), ("x", "y", None, None, 1, 2)], key=str)


def test_rollup_estimates_people_from_stored_summaries(spark, sf001):
    found = {tuple(r)[:5]: r for r in people.activity_rollup(spark, sf001).collect()}
    expected = duck(sf001).execute(reference_sql("activity_rollup")).fetchall()
    assert len(found) == len(expected)
    for *place, n_activities, n_people in expected:
        row = found[tuple(place)]
        assert row["n_activities"] == n_activities
        assert row["approx_people"] == pytest.approx(n_people, rel=0.05)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_names_equal_comparing_all(spark, edits):
    rng = random.Random(edits)
    left = {"".join(rng.choices("ABÉ ", k=rng.randint(1, 9))) for _ in range(150)}
    right = {"".join(rng.choices("ABÉ ", k=rng.randint(1, 9))) for _ in range(150)}
    found = similar_names(spark.createDataFrame([(n,) for n in left], "reporter string"),
                          spark.createDataFrame([(n,) for n in right], "name string"), edits).collect()
    expected = {(a, b, edit_distance(a, b)) for a in left for b in right if edit_distance(a, b) <= edits}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
