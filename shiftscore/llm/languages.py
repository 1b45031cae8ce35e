"""Which language a text is written in.

Each language gives every piece of a fixed public vocabulary a probability. A
word is as likely as all ways to build it from pieces together, so no single
segmentation has to be right. A text's language is the one that makes its
words likeliest.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.session import cut_lineage

# Documents per language that the probabilities are learnt from, about.
SAMPLE = 2000
ROUNDS = 3
UNKNOWN = "und"

# Runs of letters are read as words of at most this many letters. With the
# least probability of a piece this keeps all products within a double's range.
LETTERS = 20
LEAST = 1.2e-7
# Every piece's probability is raised by this factor a byte, again for range.
LIFT = np.exp(8.0)
WORD = regex.compile(rf"[\p{{L}}\p{{M}}]{{1,{LETTERS}}}")

LONGEST_PIECE = 16
# Words scored at a time, and tokens whose scores a task remembers.
CHUNK = 1 << 14
REMEMBERED = 1 << 18
# Tokens longer than this are remembered word by word.
LONG_TOKEN = 40
CHARACTERS = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(44)


def read_pieces(vocabulary_file: str) -> list[bytes]:
    """The pieces of a rank file (one base64 piece and its rank a line) that
    can be part of a lower-case word. A word starts with a space."""
    with open(vocabulary_file, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    letters = regex.compile(rb" ?[a-z\x80-\xff]*")
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and letters.fullmatch(p))


def _longer(key: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Hash of a piece that goes on with ``byte`` after one with hash ``key``."""
    return (key ^ (byte.astype(np.uint64) + np.uint64(1))) * _FACTOR


class Pieces:
    """Finds vocabulary pieces in many words at once."""

    def __init__(self, pieces: list[bytes]):
        lengths = np.array([len(p) for p in pieces])
        coded = np.frombuffer(b"".join(p.ljust(LONGEST_PIECE) for p in pieces), np.uint8).reshape(-1, LONGEST_PIECE)
        keys = np.zeros(len(pieces), np.uint64)
        for at in range(LONGEST_PIECE):
            keys = np.where(lengths > at, _longer(keys, coded[:, at]), keys)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.count = len(pieces)
        # Most keys are no piece; a flag for their first bits tells so quickly.
        self.flags = np.zeros(1 << 20, bool)
        self.flags[self.keys >> _FIRST] = True

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, words, pieces)`` by ascending start: the words with a
        piece from ``start`` to ``end``, and which one."""
        for start in range(words.shape[1]):
            key = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(start + LONGEST_PIECE, words.shape[1]) + 1):
                key = _longer(key, words[:, end - 1])
                some = np.flatnonzero(self.flags[key >> _FIRST])
                at = np.minimum(np.searchsorted(self.keys, key[some]), self.count - 1)
                same = self.keys[at] == key[some]
                if same.any():
                    yield start, end, some[same], self.order[at[same]]


def _chunks(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(places, bytes, lengths)`` of words of similar length; the bytes are
    filled up with zeros, which are in no piece."""
    coded = [b" " + w.encode() for w in words]
    lengths = np.array([len(c) for c in coded], np.int64)
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(order), CHUNK):
        places = order[at:at + CHUNK]
        width = int(lengths[places[-1]])
        joined = b"".join(coded[i].ljust(width, b"\0") for i in places)
        yield places, np.frombuffer(joined, np.uint8).reshape(-1, width), lengths[places]


def _lifted(chances: np.ndarray, steps: int) -> np.ndarray:
    return chances * LIFT ** steps


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language: the forward algorithm
    adds up all segmentations. ``chances`` has a row per piece."""
    out = np.zeros((len(words), chances.shape[1]))
    lifted = [_lifted(chances, n) for n in range(LONGEST_PIECE + 1)]
    for places, coded, lengths in _chunks(words):
        ways = np.zeros((coded.shape[1] + 1, len(places), chances.shape[1]))
        ways[0] = 1
        for start, end, some, piece in pieces.find(coded):
            ways[end, some] += ways[start, some] * lifted[end - start][piece]
        out[places] = np.log(ways[lengths, np.arange(len(places))]) - 8.0 * lengths[:, None]
    return out


def piece_counts(words: list[str], counts: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``counts`` copies of the words of
    one language, over all segmentations by their probability."""
    out = np.zeros(len(chances))
    lifted = [_lifted(chances, n) for n in range(LONGEST_PIECE + 1)]
    for places, coded, lengths in _chunks(words):
        found = list(pieces.find(coded))
        ways, after = (np.zeros((coded.shape[1] + 1, len(places))) for _ in range(2))
        ways[0] = 1
        after[lengths, np.arange(len(places))] = 1
        for start, end, some, piece in found:
            ways[end, some] += ways[start, some] * lifted[end - start][piece]
        share = counts[places] / ways[lengths, np.arange(len(places))]
        for start, end, some, piece in reversed(found):
            chance = lifted[end - start][piece] * after[end, some]
            after[start, some] += chance
            np.add.at(out, piece, ways[start, some] * chance * share[some])
    return out


@dataclass
class LanguageModel:
    pieces: Pieces
    languages: list[str]
    # A row per piece, a column per language.
    chances: np.ndarray
    # Log share of each language.
    prior: np.ndarray


def _word_counts(text: str) -> Counter:
    """Tokens of a text and how often they occur; long ones as their words."""
    found = Counter(text.lower().split())
    for token in [t for t in found if len(t) > LONG_TOKEN]:
        n = found.pop(token)
        for word, times in Counter(WORD.findall(token)).items():
            found[word] += n * times
    return found


def learn_languages(docs: DataFrame, vocabulary_file: str, sample: int = SAMPLE, rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities per language from documents with a ``lang``.

    About ``sample`` documents of each language are used, picked by a hash of
    their ids, so reruns agree. Their words are counted by Spark; in each round
    tasks find how often every piece is expected in them. The driver holds one
    number per piece and language. Documents without a language, an id or a
    letter teach nothing; without any others the model knows no language.
    """
    known = docs.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'").select(
        "doc_id", "text", F.col("lang").cast("string").alias("lang"))
    shares = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    least = F.create_map(*[F.lit(v) for lang, n in shares.items() for v in (lang, int(sample / n * (1 << 30)))])
    picked = F.pmod(F.xxhash64(F.lit("languages"), "doc_id"), F.lit(1 << 30)) < (F.element_at(least, F.col("lang")) if shares else 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = Counter()
                for text in texts:
                    for token, n in _word_counts(text).items():
                        for word in WORD.findall(token):
                            found[word] += n
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    words = cut_lineage(known.where(picked).select("lang", "text")
                        .mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(shares)
    pieces = Pieces(read_pieces(vocabulary_file))
    chances = np.full((pieces.count, len(languages)), 1 / pieces.count)
    context = docs.sparkSession.sparkContext
    for _ in range(rounds if languages else 0):
        now = context.broadcast((pieces, languages, chances))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder, langs, values = now.value
            total = np.zeros_like(values)
            for batch in batches:
                for lang, own in batch.groupby("lang"):
                    k = langs.index(lang)
                    total[:, k] += piece_counts(own["word"].tolist(), own["n"].to_numpy(np.float64), finder, values[:, k])
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

        counted = (words.mapInPandas(expect, "piece long, lang long, n double")
                   .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        total = np.full_like(chances, 0.1)
        total[counted["piece"], counted["lang"]] += counted["n"]
        chances = np.maximum(total / total.sum(axis=0), LEAST)
    sizes = np.array([shares[lang] for lang in languages], np.float64)
    return LanguageModel(pieces, languages, chances, np.log(sizes / max(sizes.sum(), 1)))


class _Scores:
    """Scores of the tokens a task has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.values = np.zeros((0, len(model.languages) + 1))

    def learn(self, tokens: list[str]) -> None:
        """Score new tokens; their last number counts letters."""
        if len(self.rows) + len(tokens) > len(self.values):
            more = np.zeros((len(self.rows) + 2 * len(tokens), self.values.shape[1]))
            more[:len(self.values)] = self.values
            self.values = more
        first, words, places = len(self.rows), [], []
        for i, token in enumerate(tokens, first):
            self.rows[token] = i
            found = WORD.findall(token)
            words += found
            places += [i] * len(found)
        if words:
            np.add.at(self.values[:, :-1], places, word_scores(words, self.model.pieces, self.model.chances))
            np.add.at(self.values[:, -1], places, [sum(map(str.isalpha, w)) for w in words])

    def texts(self, texts: list[str]) -> np.ndarray:
        """Sums over each text's tokens."""
        if len(self.rows) > REMEMBERED:
            self.rows, self.values = {}, self.values[:0]
        counted = [_word_counts(t) for t in texts]
        new = {token for found in counted for token in found if token not in self.rows}
        self.learn(sorted(new))
        out = np.zeros((len(texts), self.values.shape[1]))
        for i, found in enumerate(counted):
            if found:
                rows = np.fromiter(map(self.rows.__getitem__, found), np.int64, len(found))
                out[i] = np.fromiter(found.values(), np.float64, len(found)) @ self.values[rows]
        return out


def predict_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """``docs`` with a column ``name``: a struct of ``lang`` and ``score``.

    ``score`` is the language's probability given the whole text, next to the
    others learnt. Texts that are null or have no letter are ``und`` with
    score 0, as are all where no language was learnt. Only the text counts.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learnt = known.value
        scores = _Scores(learnt)
        for batch in batches:
            texts = [t or "" for t in batch]
            lang, score, at = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), 0
            while at < len(texts) and learnt.languages:
                end, size = at, 0
                while end < len(texts) and size < CHARACTERS:
                    size += len(texts[end])
                    end += 1
                sums = scores.texts(texts[at:end])
                values = sums[:, :-1] + learnt.prior
                best = values.argmax(axis=1)
                chance = 1 / np.exp(values - values.max(axis=1, keepdims=True)).sum(axis=1)
                some = sums[:, -1] > 0
                lang[at:end][some] = np.array(learnt.languages, object)[best[some]]
                score[at:end][some] = chance[some]
                at = end
            yield pd.DataFrame({"lang": lang, "score": score})

    return docs.select(*[docs[c] for c in docs.columns if c != name], predict("text").alias(name))
