"""What the corpus operators share: reading texts and storing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.session import checkpoint_root
from shiftscore.sources.tables import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the columns the operators read; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its copy in the shared
    checkpoint folder, which outlives lost executors. Spark removes the copy
    with the DataFrame where ``cleanCheckpoints`` is on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
