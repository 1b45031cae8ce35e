"""Distributed global ranking.

``Window.orderBy`` without a partition moves every row into one task. A
global rank is instead built from a range-partitioned sort: each sorted
partition counts its rows (one small row per partition), a running sum of
those counts gives every partition its offset, and a row's rank is its
partition's offset plus its position inside the partition. The sorted
rows are checkpointed to the shared folder first, so the count and the
numbering see exactly the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free rank over the whole frame in ``order``.

    ``order`` must be a total order (end with unique columns) for the rank
    to be deterministic.
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_rows = cut_lineage(sorted_rows)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    # One row per partition of the sort: a size bound known in advance.
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + position + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_part", "_mid", "_offset")
