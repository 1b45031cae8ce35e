"""The toxicity classifier on invented texts, and the whole pipeline."""

import random

import numpy as np

import corpus_pipeline
from shiftscore.llm import toxicity
from shiftscore.llm.toxicity import learn_toxicity, reject_toxic, score_toxicity
from tests.llm.corpus import ODD_ROWS, documents, prose

# Invented insults: two stems with changing endings.
STEMS = ("grumbo", "snarfle")


def corpus(n):
    rng, rows, labels = random.Random(8), [], []
    for i in range(n):
        words = prose(i, 60).split()
        if toxic := int(i % 4 == 0):
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(STEMS) + rng.choice(["", "s", "ed", "ish"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = corpus(900)
    docs = documents(spark, rows + [(9000, None), (9001, "")])
    model = learn_toxicity(docs, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == toxic for i, toxic in labels[600:]]) > 0.95
    assert scores[9000] == scores[9001] < 0.7
    kept = reject_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {i for i, s in scores.items() if s < 0.5}


def test_thresholds_come_from_all_clean_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 150)
    rows, labels = corpus(1600)
    scored = []
    monkeypatch.setattr(toxicity, "calibrate", lambda clean: scored.append(clean.count()) or ({}, 0.7))
    learn_toxicity(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert 1200 - 150 <= scored[0] < 1200


def test_one_high_score_sets_no_threshold(spark):
    scores = [("en", 0.6)] * 999 + [("en", 0.99)] + [("de", 0.55)] * 99 + [("de", 0.98)]
    own, default = toxicity.calibrate(spark.createDataFrame(scores, "lang string, score double"))
    assert set(own) == {"en"} and 0.6 < own["en"] < 0.601 and 0.6 < default < 0.601


def test_without_labels_nothing_is_rejected(spark):
    docs = documents(spark, ODD_ROWS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert reject_toxic(docs, learn_toxicity(docs, labels)).count() == len(ODD_ROWS)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows, labels = corpus(300)
    # A copy of a clean document, and one of its words' places shifted.
    rows += [(1001, rows[1][1]), *ODD_ROWS]
    docs = documents(spark, rows).drop("size", "score", "component", "row", "spans", "fp")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i, toxic in labels if not toxic}
    assert len(packed & clean) > 0.97 * len(clean)
    assert len(packed - clean - {None}) < 12 and 1001 not in packed


def test_stages_take_empty_tables(spark, tmp_path):
    docs = documents(spark, ODD_ROWS).select("doc_id", "text", "lang", "source", "n_chars")
    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
