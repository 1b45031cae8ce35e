"""Skew-proof change detection over ordered rows of a key.

"Where does a key's value change, in this row order?" needs each row's
predecessor. A window per key puts all rows of a key in one task, so a key
holding a third of the data would stall the job. Here the rows are instead
range-partitioned on (key, order): a hot key is spread over many
partitions, each a contiguous slice of the global order. Predecessors,
successors and numbering are computed inside each partition, and the only
cross-partition facts -- the last row before a partition, how many changes
of a key earlier partitions hold, where a key's next change lies -- come
from a summary with a few rows per partition. The sorted rows are
checkpointed so every step sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.session import cut_lineage


def change_points(rows: DataFrame, key: str, order: Sequence[str], value: str,
                  carry: str, partitions: int | None = None) -> DataFrame:
    """Rows where ``value`` differs from the previous row of the same key
    (NULL equals NULL; a key's first row always counts).

    Returns ``key``, the order columns, ``value``, ``carry``, ``seq`` (1-based
    per key) and ``next_carry``, the ``carry`` of the key's next change
    point (NULL for the last). ``rows`` must be unique on (key, order).
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    parts = (rows.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
             .withColumn("_pid", F.spark_partition_id()))
    parts = cut_lineage(parts)

    # Summary per partition: first key, last key and the last row's value.
    first = F.min_by(F.col(key), F.struct(*sort_cols)).alias("_fk")
    last = F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")),
                    F.struct(*sort_cols)).alias("_last")
    summary = parts.groupBy("_pid").agg(first, last)
    w_pid = Window.orderBy("_pid")
    summary = summary.select(
        "_pid", "_fk", F.col("_last.k").alias("_lk"),
        F.lag("_last").over(w_pid).alias("_prev"))

    # Local predecessor inside the partition, the boundary one from before it.
    local = Window.partitionBy("_pid", key).orderBy(*order)
    marked = parts.join(F.broadcast(summary), "_pid").withColumn(
        "_first_local", F.row_number().over(local) == 1).withColumn(
        "_lag", F.lag(value).over(local))
    continues = F.col("_first_local") & (F.col("_prev.k") == F.col(key))
    prev_value = F.when(continues, F.col("_prev.v")).otherwise(F.col("_lag"))
    is_start = (F.col("_first_local") & ~F.coalesce(continues, F.lit(False))) | (
        ~(F.col("_first_local") & ~F.coalesce(continues, F.lit(False)))
        & ~prev_value.eqNullSafe(F.col(value)))
    # Everything below is a deterministic function of the checkpointed rows.
    starts = marked.where(is_start).select("_pid", *sort_cols, value, carry)

    # Change points per partition: counts and first carry of its first and
    # last key, to number and link them across partitions.
    stats = starts.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(carry).alias("c")),
                 F.struct(*sort_cols)).alias("_fs"),
        F.max(F.col(key)).alias("_slk"))
    counts = starts.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"))
    per_last = counts.join(stats.select("_pid", F.col("_slk").alias(key)), ["_pid", key])
    w_key = Window.partitionBy(key).orderBy("_pid")
    per_last = per_last.withColumn("_run", F.sum("_n").over(
        w_key.rowsBetween(Window.unboundedPreceding, 0)))
    offsets = (per_last.select("_pid", F.col(key).alias("_ok"), "_run")
               .withColumn("_next_pid", F.lead("_pid").over(Window.orderBy("_pid")))
               .select(F.col("_next_pid").alias("_pid"), "_ok", "_run"))
    following = stats.select(
        "_pid", F.col("_fs.k").alias("_fk2"), F.col("_fs.c").alias("_fc"),
        F.lag("_slk").over(Window.orderBy("_pid")).alias("_plk"))
    following = following.select(
        F.lag("_pid").over(Window.orderBy("_pid")).alias("_pid"),
        F.when(F.col("_fk2") == F.col("_plk"), F.col("_fk2")).alias("_nk"), "_fc")

    local_s = Window.partitionBy("_pid", key).orderBy(*order)
    out = (starts.join(F.broadcast(offsets), "_pid", "left")
           .join(F.broadcast(following), "_pid", "left")
           .withColumn("_local_seq", F.row_number().over(local_s))
           .withColumn("_local_next", F.lead(F.struct(carry)).over(local_s)))
    seq = F.col("_local_seq") + F.when(F.col("_ok") == F.col(key), F.col("_run")).otherwise(0)
    # A next change whose carry is NULL is still the next change.
    next_carry = F.when(F.col("_local_next").isNotNull(), F.col("_local_next")[carry]).when(
        F.col("_nk") == F.col(key), F.col("_fc"))
    return out.select(key, *order, value, carry, seq.cast("int").alias("seq"),
                      next_carry.alias("next_carry"))
