"""Rows of a stream, kept in a plain Parquet folder.

Each micro-batch is reduced on its own and appended. Spark's checkpoint
remembers which files were read. A batch that is repeated after a crash
appends its rows again, so readers must take the last row of each key, for
which copies make no difference.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftscore.sources.storage import exists


def store_stream(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], root: str, name: str) -> DataFrame:
    """Store everything available of ``stream`` below ``root``, each batch
    reduced by ``reduce``, and return all rows stored so far."""
    spark, folder = stream.sparkSession, os.path.join(root, "rows")
    query = (stream.writeStream.foreachBatch(lambda batch, _: reduce(batch).write.mode("append").parquet(folder))
             .option("checkpointLocation", os.path.join(root, "checkpoint")).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not exists(spark, folder):
        return reduce(spark.createDataFrame([], stream.schema))
    return spark.read.parquet(folder)
