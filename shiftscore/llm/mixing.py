"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Slices of a source that are summed on their own, so that a source with most
# of the corpus spreads over as many tasks.
SLICES = 4096
# Slices of virtual time in which the words sent are summed.
TICKS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``(source, source_size, weight, target, finish_time)`` per source.

    Sources take the ``weights`` in turn, by code point with null last, and
    share the words of all documents in proportion. No target exceeds
    ``max_repeats`` times its source's size; the excess goes to the others by
    weight. That fixes one virtual time at which every source has sent its
    target: sources that run dry earlier count in full, and the rest share
    what is left. The windows here order one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    dry = Window.orderBy("dry_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (per_source.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(max_repeats))
              .withColumn("dry_at", F.col("most") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("spent", F.coalesce(F.sum("most").over(dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("left", F.sum("weight").over(dry.rowsBetween(0, Window.unboundedFollowing))))
    # The first source that doesn't run dry before the words are shared out sets the time.
    time = (F.col("total") - F.col("spent")) / F.col("left")
    timed = ranked.withColumn("finish_time", F.coalesce(
        F.max(F.when(time <= F.col("dry_at"), time)).over(everything), F.max("dry_at").over(everything)))
    return timed.select("source", "source_size", "weight", "finish_time",
                        F.least("most", F.col("weight") * F.col("finish_time")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], max_repeats: int, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``(doc_id, source, text_key, size, source_size, target, copies)``,
    one row per input row; ``size`` counts words and ``copies`` is 0 to
    ``max_repeats``. Documents are shuffled within their source by a seeded
    hash. Each copy finishes when the words its source has sent by then,
    divided by the source's weight, have passed; half of its own words count,
    which keeps sources with few long documents near their targets. Copies go
    in the order of these times until the words of the whole corpus are used
    up. Reruns give the same mix. Null texts and texts of white space have no
    words; they cost nothing and are taken once. Rows that are equal in id,
    text and source are told apart by their order only.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
        .withColumn("slice", F.pmod(F.shiftright("place", 20), F.lit(SLICES))))
    sources = cut_lineage(source_targets(sizes, weights, max_repeats))
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = slices.select("source", "slice", (F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")).alias("before"))
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "text_key")
    sent = sizes.withColumn("within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    queued = (sent.alias("s").join(before.alias("t"), same_source & (F.col("s.slice") == F.col("t.slice")))
              .select("s.*", (F.col("before") + F.col("within") - F.col("size") / 2).alias("sent")))
    queued = queued.alias("s").join(sources.alias("t"), same_source).select(
        "s.doc_id", "s.source", "text_key", "size", "source_size", "target", "finish_time",
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                    lambda i: (i * F.col("source_size") + F.col("sent")) / F.col("weight")).alias("times"))
    queued = cut_lineage(queued)
    tick = F.least(F.floor(F.col("time") / F.col("finish_time") * TICKS), F.lit(2 * TICKS))
    copies = (queued.where("size > 0").select("size", "finish_time", F.explode("times").alias("time"))
              .withColumn("tick", tick))
    last_time = budget_time(copies, sizes.agg(F.sum("size")).first()[0] or 0)
    return queued.select(
        "doc_id", "source", "text_key", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1).otherwise(
            F.size(F.filter("times", lambda t: t <= last_time))).cast("int").alias("copies"))


def budget_time(copies: DataFrame, budget: int) -> float:
    """The virtual time of the last copy that the budget holds.

    The words of each tick are summed first; only the tick in which the
    budget runs out is sorted copy by copy.
    """
    ticks = copies.groupBy("tick").agg(F.sum("size").alias("words"))
    full = (ticks.withColumn("until", F.sum("words").over(Window.orderBy("tick")))
            .where(F.col("until") > budget).orderBy("tick").first())
    if full is None:
        return float("inf")
    until = F.sum("size").over(Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0))
    sent = full["until"] - full["words"]
    last = (copies.where(F.col("tick") == full["tick"]).withColumn("until", until + sent)
            .agg(F.max(F.when(F.col("until") <= budget, F.col("time"))), F.min("time")).first())
    # Where nothing of that tick fits, the mix stops just before it.
    return last[0] if last[0] is not None else math.nextafter(last[1], 0.0)
