"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting), UTC so
# zone-less timestamps never shift, and ANSI semantics left on.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow is used only to hand archives and CSV members to the decoders;
    # one row can be a whole archive, so keep input batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shiftscore",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep restartable state only below this folder, so
    they survive the loss of any executor. It is never replaced by a
    machine-local folder; a session without the setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and job outputs")
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for the tables the daily job writes.

    ``spark.shiftscore.warehouse`` names it; otherwise a ``shiftscore``
    folder below the shared checkpoint folder is used.
    """
    configured = spark.conf.get("spark.shiftscore.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_root(spark), "shiftscore")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and continue from it.

    One write job, readable by every executor, so later stages neither
    recompute the lineage nor depend on executors that may be lost.
    Callers keep any partition numbers they need as columns.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
