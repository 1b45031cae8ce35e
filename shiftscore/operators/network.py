"""Who observes and coaches whom: influence, and rings of mutual credit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.text import trim_spaces
from shiftscore.session import cut_lineage

# Share of a person's influence that comes from those they reach.
PASSED_ON = 0.85
# Steps between two looks at how much the values still change, and the change
# that ends the search.
STEPS = 5
TOLERANCE = 1e-6


def activity_links(facts: DataFrame, other: str) -> DataFrame:
    """``(week_key, a, b)`` for each fact by which person ``a`` reached the
    person in column ``other``. Blank IDs and people who reach themselves
    give no link."""
    return (facts.select("week_key", trim_spaces("person_id").alias("a"), trim_spaces(other).alias("b"))
            .where("a <> '' and b <> '' and a <> b"))


def observer_influence(links: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """``(person_id, n_reached, n_reached_by, influence)`` per linked person.

    Everyone passes their influence on to those who reach them, in proportion
    to the number of facts; all influences add up to 1. What people whom
    nobody reaches would pass on is spread evenly.

    Even shares only scale the result. So the search looks for values that are
    1 plus what is passed on, and scales them in the end. After every few steps it also
    sets their sum to what it must be, which makes up for the slow part of the
    convergence.
    """
    pairs = links.groupBy("a", "b").agg(F.count("*").alias("n"))
    received = pairs.groupBy("b").agg(F.sum("n").alias("all"))
    edges = cut_lineage(pairs.join(received, "b").select("a", "b", (F.col("n") / F.col("all")).alias("share")))
    people = cut_lineage(
        edges.select(F.col("a").alias("person_id"), F.lit(1).alias("out"), F.lit(0).alias("into"))
        .unionByName(edges.select(F.col("b").alias("person_id"), F.lit(0).alias("out"), F.lit(1).alias("into")))
        .groupBy("person_id").agg(F.sum("out").alias("n_reached"), F.sum("into").alias("n_reached_by")))
    own = people.select("person_id", F.lit(1.0).alias("value"))

    def step(values: DataFrame) -> DataFrame:
        passed = edges.join(values, F.col("b") == F.col("person_id")).select(
            F.col("a").alias("person_id"), (passed_on * F.col("share") * F.col("value")).alias("value"))
        return own.unionByName(passed).groupBy("person_id").agg(F.sum("value").alias("value"))

    start = people.select("person_id", "n_reached", "n_reached_by", F.lit(1.0).alias("value"))
    while True:
        found = reduce(lambda values, _: step(values), range(STEPS), start.select("person_id", "value"))
        found = cut_lineage(start.withColumnRenamed("value", "before").join(found, "person_id"))
        ratio = F.col("value") / F.col("before")
        total = found.agg(F.count("*").alias("people"), F.sum("value").alias("all"), F.min(ratio).alias("low"), F.max(ratio).alias("high"),
                          F.sum(F.when(F.col("n_reached_by") > 0, F.col("value")).otherwise(0.0)).alias("passing")).first()
        if not total["people"] or total["high"] - total["low"] <= tolerance * total["low"]:
            return found.select("person_id", "n_reached", "n_reached_by", (F.col("value") / (total["all"] or 1.0)).alias("influence"))
        scale = total["people"] / (total["all"] - passed_on * total["passing"])
        start = found.select("person_id", "n_reached", "n_reached_by", (F.col("value") * scale).alias("value"))


def credit_rings(links: DataFrame) -> DataFrame:
    """Closed chains of links of one week through two to four people.

    Each ring is listed once, from its smallest ID on in link direction.
    ``weakest_link`` is the smallest number of facts behind one of its links,
    ``n_activities`` the number behind all. Longer rings meet in the middle:
    chains of two links away from the smallest person join those back to it.
    """
    edges = cut_lineage(links.where("week_key is not null").groupBy("week_key", "a", "b").agg(F.count("*").alias("n")))
    # People who aren't reached or reach nobody that week are in no ring.
    sources = edges.select("week_key", F.col("a").alias("b")).distinct()
    targets = edges.select("week_key", F.col("b").alias("a")).distinct()
    edges = cut_lineage(edges.join(sources, ["week_key", "b"], "left_semi").join(targets, ["week_key", "a"], "left_semi"))

    def link(start: str, end: str, n: str) -> DataFrame:
        return edges.select("week_key", F.col("a").alias(start), F.col("b").alias(end), F.col("n").alias(n))

    def ring(rows: DataFrame, people: list[str], counts: list[str]) -> DataFrame:
        ids = [F.col(p) if p else F.lit(None).cast("string") for p in (*people, None, None)[:4]]
        weakest: Column = F.least(*counts)
        return rows.select("week_key", *[c.alias(f"person_{i}") for i, c in enumerate(ids, 1)],
                           weakest.alias("weakest_link"), reduce(Column.__add__, map(F.col, counts)).alias("n_activities"))

    away = link("p1", "p2", "n1").where("p1 < p2")
    two = away.join(link("p2", "p1", "n2"), ["week_key", "p1", "p2"])
    chains = away.join(link("p2", "p3", "n2"), ["week_key", "p2"]).where("p1 < p3")
    three = chains.join(link("p3", "p1", "n3"), ["week_key", "p1", "p3"])
    back = link("p3", "p4", "n3").join(link("p4", "p1", "n4").where("p1 < p4"), ["week_key", "p4"]).where("p1 < p3")
    four = chains.join(back, ["week_key", "p1", "p3"]).where("p2 <> p4")
    return (ring(two, ["p1", "p2"], ["n1", "n2"]).unionByName(ring(three, ["p1", "p2", "p3"], ["n1", "n2", "n3"]))
            .unionByName(ring(four, ["p1", "p2", "p3", "p4"], ["n1", "n2", "n3", "n4"])))
