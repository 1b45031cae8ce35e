"""Corpus jobs: each runs one operator over its whole table.

They are functions ``(spark, base_dir) -> DataFrame``. Findings come as
digests and compact text, so that two runs can be compared cheaply; the
operators return them in full.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.llm import disclosure, secrets
from shiftscore.llm.codebooks import compress_vectors
from shiftscore.llm.documents import read_documents
from shiftscore.llm.languages import learn_languages, predict_language
from shiftscore.llm.licenses import find_licenses
from shiftscore.llm.mixing import mix_sources
from shiftscore.llm.packing import pack_documents
from shiftscore.llm.passages import repeated_passages
from shiftscore.llm.phrases import compare_with_edits
from shiftscore.llm.ranking import rank_documents
from shiftscore.llm.simhash import near_duplicates
from shiftscore.llm.toxicity import learn_toxicity, score_toxicity, threshold
from shiftscore.llm.vectors import near_duplicate_vectors
from shiftscore.sources.tables import table_path

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SHINGLE_WORDS = 3
MAX_BITS = 2
MIN_COSINE = 0.95
TOXIC_SCORE = 0.7


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for, in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_file() -> str:
    """The vocabulary that languages are told apart by, in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out_documents() -> Column:
    """Whether a document is in the third that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _digest(found: DataFrame, spans: str, kinds: tuple[str, ...], base: int) -> DataFrame:
    """Counts per kind and a digest of the first ``base`` kinds, then all spans."""
    known = F.filter(spans, lambda s: s["rank"] < base)
    ranks = F.transform(spans, lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(kinds)]
    return found.select("doc_id", *counts[:base], F.sha2(_listed(known, kinds), 256).alias("base_sha256"),
                        _listed(F.col(spans), kinds).alias("spans"), *counts[base:])


def licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License texts and notices in documents, with coverage and place."""
    return find_licenses(read_documents(spark, base_dir))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest and all spans."""
    return _digest(secrets.find_secrets(read_documents(spark, base_dir)), "secrets", secrets.KINDS, 3)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mix = mix_sources(read_documents(spark, base_dir), SOURCE_WEIGHTS, MAX_REPEATS)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def phrase_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of documents, and how they react to an edit."""
    return compare_with_edits(read_documents(spark, base_dir))


def passage_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that repeat across documents, and which copy stays."""
    return repeated_passages(read_documents(spark, base_dir))


def personal_data_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and disclosing terms: counts, a digest and all spans."""
    return _digest(disclosure.find_personal_data(read_documents(spark, base_dir)), "spans", disclosure.KINDS, 4)


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate documents by SimHash, each with its component."""
    found = near_duplicates(read_documents(spark, base_dir), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never learns from
    the third of the documents held out by ``crc32(doc_id) mod 3 = 1``."""
    docs = read_documents(spark, base_dir)
    held_out = held_out_documents()
    model = learn_toxicity(docs, spark.read.parquet(table_path(base_dir, "labels")).where(~held_out))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return score_toxicity(docs.select("doc_id", "text", lang.alias("lang")), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        (F.col("score") >= threshold(model, F.col("lang"))).alias("rejected"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate embeddings, each with its links and component."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(base_dir, "embeddings")), MIN_COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    return pack_documents(read_documents(spark, base_dir), tokenizer_file(), SEQUENCE_TOKENS)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by piece probabilities that are never
    learnt from the held-out third of the documents."""
    docs = read_documents(spark, base_dir)
    model = learn_languages(docs.where(~held_out_documents()), piece_file())
    return predict_language(docs.select("doc_id", "text"), model, "found").select(
        "doc_id", held_out_documents().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with the error this makes
    and that of all vectors with its label."""
    codes, books = compress_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    text = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
