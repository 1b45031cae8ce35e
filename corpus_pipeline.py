"""Prepare a corpus for training: filter, deduplicate, sanitise, mix, pack.

Every stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.llm.disclosure import sanitise
from shiftscore.llm.documents import read_documents
from shiftscore.llm.jobs import (MAX_BITS, MAX_REPEATS, SEQUENCE_TOKENS, SHINGLE_WORDS,
                                 SOURCE_WEIGHTS, tokenizer_file)
from shiftscore.llm.mixing import mix_sources
from shiftscore.llm.packing import pack_documents
from shiftscore.llm.simhash import near_duplicates
from shiftscore.llm.toxicity import learn_toxicity, reject_toxic
from shiftscore.session import checkpoint_root
from shiftscore.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents below their language's toxicity threshold; the classifier
    learns from all labelled documents of the corpus."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return reject_toxic(docs, learn_toxicity(read_documents(spark, base_dir), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Rows without an id stay; of repeated rows, one stays.
    """
    found = near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data and disclosing terms replaced."""
    return sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = mix_sources(docs, SOURCE_WEIGHTS, MAX_REPEATS).select(
        "doc_id", "text_key", F.col("source").alias("mixed_source"), "copies").dropDuplicates(
        ["doc_id", "text_key", "mixed_source"])
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
            & F.col("row.source").eqNullSafe(F.col("mixed_source")))
    return (keyed.join(copies, same).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to the
    shared checkpoint folder and read again by the next."""
    docs, folder = read_documents(spark, base_dir), os.path.join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
