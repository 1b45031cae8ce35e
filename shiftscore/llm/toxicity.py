"""Toxicity scores by a convolutional text classifier."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.filters import BITS, key_filter

# Most labelled documents of each class that the classifier learns from.
SAMPLE = 3000
# Hashed embeddings: one per word and one per word start, which words with
# different endings share.
WORD_ROWS, START_ROWS, START_LETTERS, SIZE = 1 << 16, 1 << 14, 4, 8
WIDTHS, FILTERS = (1, 2, 3), 8
# Steps of learning, at least two passes over the sample.
STEPS, BATCH, RATE = 300, 64, 0.05
# The languages' thresholds let through at most this share of clean documents.
FALSE_ALARMS = 0.002
DEFAULT_THRESHOLD = 0.7
# Clean documents that it takes to calibrate a threshold: with fewer, a single
# one that scores high would decide.
MIN_CALIBRATION = math.ceil(1 / FALSE_ALARMS)

_WORD = re.compile(r"\w+")


class WordRows(dict):
    """Embedding rows of words, packed in one number; bounded memory."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        code = word.encode("utf-8", "surrogatepass")
        start = word[:START_LETTERS].encode("utf-8", "surrogatepass")
        self[word] = rows = (xxhash.xxh32_intdigest(code) % WORD_ROWS * START_ROWS
                             + xxhash.xxh32_intdigest(start, 1) % START_ROWS)
        return rows

    def text(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class ToxicityModel:
    """Embeddings, filters of several widths, max pooling, logistic output."""

    words: np.ndarray
    starts: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    thresholds: dict[str, float]
    # For languages without a threshold of their own.
    default: float = DEFAULT_THRESHOLD

    @classmethod
    def new(cls, seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        return cls(draw(WORD_ROWS, SIZE), draw(START_ROWS, SIZE),
                   [draw(w, 2 * SIZE, FILTERS) * 3 for w in WIDTHS],
                   np.zeros(len(WIDTHS) * FILTERS, np.float32), np.append(draw(len(WIDTHS) * FILTERS) * 3, 0), {})

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest value over one text's words, and its place.

        The text is padded with zeros at its end, so that every filter fits.
        """
        pad = WIDTHS[-1] - 1
        x = np.zeros((len(rows) + pad, 2 * SIZE), np.float32)
        x[:len(rows), :SIZE] = self.words[rows // START_ROWS]
        x[:len(rows), SIZE:] = self.starts[rows % START_ROWS]
        best, at = [], []
        for width, weights in zip(WIDTHS, self.filters):
            values = sum(x[k:k + len(rows)] @ weights[k] for k in range(width))
            at.append(values.argmax(axis=0))
            best.append(values.max(axis=0))
        return np.concatenate(best) + self.biases, np.concatenate(at)

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Pooled features of a whole text, long ones in overlapping parts."""
        out, step = np.zeros(len(self.biases), np.float32), 1 << 16
        for at in range(0, len(rows), step):
            out = np.maximum(out, self.pool(rows[at:at + step + WIDTHS[-1] - 1])[0])
        return out

    def score(self, rows: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.features(rows) @ self.output[:-1] + self.output[-1]))))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Fit a model by gradient steps with per-weight rates. Only the words
    that set a filter's maximum get a gradient."""
    model, rng = ToxicityModel.new(seed), np.random.default_rng(seed)
    if not texts:
        return model
    state = {id(p): np.full_like(p, 1e-3) for p in (model.words, model.starts, *model.filters, model.biases, model.output)}
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))

    def step(p: np.ndarray, gradient: np.ndarray, rows=...) -> None:
        state[id(p)][rows] += gradient ** 2
        p[rows] -= RATE * gradient / np.sqrt(state[id(p)][rows])

    for _ in range(max(2, math.ceil(STEPS * BATCH / len(texts)))):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), BATCH):
            batch = [i for i in order[first:first + BATCH] if len(texts[i])]
            if not batch:
                continue
            pooled = [model.pool(texts[i]) for i in batch]
            values = np.stack([v for v, _ in pooled])
            hidden = np.maximum(values, 0)
            raw = hidden @ model.output[:-1] + model.output[-1]
            error = (weight[batch] * (1 / (1 + np.exp(-raw)) - labels[batch]) / len(batch)).astype(np.float32)
            down = error[:, None] * model.output[:-1] * (values > 0)
            grads = [np.zeros_like(f) for f in model.filters]
            touched = [[], [], []]
            for n, i in enumerate(batch):
                rows, at = texts[i], pooled[n][1]
                for f, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
                    own = slice(f * FILTERS, (f + 1) * FILTERS)
                    for k in range(width):
                        inside = at[own] + k < len(rows)
                        r = rows[(at[own] + k)[inside]]
                        x = np.hstack([model.words[r // START_ROWS], model.starts[r % START_ROWS]])
                        g = down[n, own][inside]
                        grads[f][k][:, inside] += x.T * g
                        touched[0].append(r)
                        touched[1].append(weights[k][:, inside].T * g[:, None])
            rows, deltas = np.concatenate(touched[0]), np.concatenate(touched[1])
            for table, index, part in ((model.words, rows // START_ROWS, deltas[:, :SIZE]),
                                       (model.starts, rows % START_ROWS, deltas[:, SIZE:])):
                used, inverse = np.unique(index, return_inverse=True)
                total = np.zeros((len(used), SIZE), np.float32)
                np.add.at(total, inverse, part)
                step(table, total, used)
            for p, g in zip(model.filters, grads):
                step(p, g)
            step(model.biases, down.sum(axis=0))
            step(model.output, np.append(error @ hidden, error.sum()))
    return model


def calibrate(clean: DataFrame) -> tuple[dict[str, float], float]:
    """Lowest threshold per language, of at least one half, that few clean
    documents (``lang``, ``score``) reach, and that of all languages together
    for those with too few documents."""
    found = (clean.rollup("lang").agg(F.grouping("lang").alias("all"), F.count("*").alias("n"),
                                      F.percentile_approx("score", 1 - FALSE_ALARMS, 100_000).alias("score"))
             .where(F.col("n") >= MIN_CALIBRATION).collect())
    values = {(r["all"], r["lang"]): float(max(0.5, np.nextafter(r["score"], 2))) for r in found}
    return {lang: v for (whole, lang), v in values.items() if not whole}, values.get((1, None), DEFAULT_THRESHOLD)


def _unseen_scores(docs: DataFrame, clean: DataFrame, seen: set[int], model: ToxicityModel) -> DataFrame:
    """``(lang, score)`` of the ``clean`` documents that the model didn't learn from."""
    wanted = key_filter(clean.select(F.col("doc_id").alias("key")))
    known = docs.sparkSession.sparkContext.broadcast((model, seen))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (learnt, used), words = known.value, WordRows()
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            batch = batch[(wanted.value[ids % BITS] > 0) & ~batch["doc_id"].isin(used).to_numpy()]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "score": [learnt.score(words.text(t)) for t in batch["text"]]}).astype({"score": "float64"})

    return (docs.where("doc_id is not null").mapInPandas(score, "doc_id long, lang string, score double")
            .join(clean, "doc_id", "left_semi").select("lang", "score"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A classifier learnt from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic``; it learns from at most 3,000
    documents of each class, picked by a hash of their ids, so reruns agree. All
    clean documents that it didn't learn from, a quarter of the sample among them,
    calibrate the languages' thresholds. Without any labels the model scores
    every text alike.
    """
    picked = F.xxhash64(F.lit("toxicity"), "doc_id")
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    some = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(picked, "doc_id").limit(SAMPLE)
        some = part if some is None else some.unionByName(part)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordRows()
        for batch in batches:
            batch["rows"] = [words.text(t).tobytes() for t in batch.pop("text")]
            yield batch

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lang.alias("lang"))
    sample = (docs.join(F.broadcast(some), "doc_id")
              .mapInPandas(rows, "doc_id long, lang string, toxic int, rows binary").toPandas())
    sample = sample.sort_values(["doc_id", "rows"], ignore_index=True)
    if sample.empty:
        return ToxicityModel.new(0)
    texts = [np.frombuffer(r, np.int32) for r in sample["rows"]]
    held = np.array([xxhash.xxh32_intdigest(str(i)) % 4 == 0 for i in sample["doc_id"]])
    model = train([t for t, h in zip(texts, held) if not h], sample["toxic"].to_numpy()[~held])
    clean = known.where("toxic = 0").select("doc_id")
    model.thresholds, model.default = calibrate(_unseen_scores(docs, clean, set(sample["doc_id"][~held].tolist()), model))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name``: the score of each whole text, from 0
    to 1. Only the text counts; null and empty texts score alike."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        words = WordRows()
        return pd.Series([known.value.score(words.text(t)) for t in texts], dtype="float64")

    return docs.select(*[docs[c] for c in docs.columns if c != name], score("text").alias(name))


def threshold(model: ToxicityModel, lang: F.Column) -> F.Column:
    """The score from which a document of this language is rejected."""
    out = F.lit(model.default)
    for name, value in model.thresholds.items():
        out = F.when(lang == name, value).otherwise(out)
    return out


def reject_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without those that reach their language's threshold."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    lang = F.col("row.lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return (scored.where(F.col("toxicity") < threshold(model, lang))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
