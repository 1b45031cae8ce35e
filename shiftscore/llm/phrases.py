"""Document fingerprints by locally consistent parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.documents import id_and_text

# Phrase names kept per fingerprint: likeness is right to about 0.06.
SKETCH = 64
# Phrases from this level on, about ten characters and longer, are compared.
FIRST_LEVEL = 2
# Characters parsed at a time; a longer text is parsed on its own.
_BATCH_CHARS = 1 << 19
# First and last place of an id, for rows without one and the end of the order.
_NO_ID = -(1 << 63)

_ODD = np.random.default_rng(20).integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _toss(labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One round of deterministic coin tossing: a symbol's new label is the
    lowest bit in which it differs from its left neighbour, and that bit.
    A text's first symbol counts as differing in bit 0."""
    one = labels.dtype.type(1)
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[starts] = labels[starts] ^ one
    differ = labels ^ left
    lowest = differ & (~differ + one)
    at = np.bitwise_count(lowest - one).astype(np.uint8)
    return at * np.uint8(2) + ((labels & lowest) != 0)


def _name_phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut every text's symbols into phrases and name these.

    A run of one symbol is a phrase first. Where neighbours differ, three
    coin-tossing rounds leave eight labels, and phrases begin at their local
    maxima: every few symbols, at places that depend on a few neighbours only.
    """
    new = np.empty(len(names), bool)
    new[0], new[1:] = True, names[1:] != names[:-1]
    new[starts] = True
    at = np.flatnonzero(new)
    if len(at) < len(names):
        run = np.diff(at, append=len(names)).astype(np.uint64)
        names = np.where(run > 1, _mix(names[at] + run * _ODD[0]), names[at])
        starts = np.searchsorted(at, starts)
    labels = names
    for _ in range(3):
        labels = _toss(labels, starts)
    begin = np.zeros(len(names), bool)
    begin[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # A text's first phrase has two symbols at least, so every level is shorter.
    begin[np.minimum(starts + 1, len(names) - 1)] = False
    begin[starts - 1] = False
    begin[starts] = True
    at = np.flatnonzero(begin)
    place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    named = _mix(np.add.reduceat(names * _ODD[place % len(_ODD)], at))
    return named, np.searchsorted(at, starts)


def phrase_fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint per text: the name of the whole text and the smallest
    names among its phrases, in hexadecimal. Equal texts have equal
    fingerprints; an empty text has an empty one."""
    out = [""] * len(texts)
    batch, chars = [], 0
    for i, text in enumerate(texts):
        if text:
            batch.append(i)
            chars += len(text)
        if batch and (chars >= _BATCH_CHARS or i == len(texts) - 1):
            for k, fingerprint in zip(batch, _fingerprints([texts[k] for k in batch])):
                out[k] = fingerprint
            batch, chars = [], 0
    return out


def _fingerprints(texts: list[str]) -> Iterator[str]:
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1]))
    owners, names = np.arange(len(texts)), _mix(symbols.astype(np.uint64) * _ODD[1])
    roots = np.zeros(len(texts), np.uint64)
    kept_names, kept_owners, level = [], [], 0
    while len(owners):
        sizes = np.diff(starts, append=len(names))
        if level >= FIRST_LEVEL:
            kept_names.append(names)
            kept_owners.append(np.repeat(owners, sizes))
        done = sizes == 1
        if done.any():
            roots[owners[done]] = names[starts[done]]
            names = names[np.repeat(~done, sizes)]
            owners, sizes = owners[~done], sizes[~done]
            starts = np.cumsum(sizes) - sizes
        if len(owners):
            names, starts = _name_phrases(names, starts)
        level += 1
    kept, of = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (kept_names, kept_owners))
    order = np.lexsort((kept, of))
    kept, of = kept[order] >> np.uint64(32), of[order]
    fresh = np.ones(len(kept), bool)
    fresh[1:] = (kept[1:] != kept[:-1]) | (of[1:] != of[:-1])
    kept, of = kept[fresh], of[fresh]
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    for i, root in enumerate(roots):
        sketch = kept[bounds[i]:min(bounds[i + 1], bounds[i] + SKETCH)].astype(">u4")
        yield f"{root:016x}{sketch.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of the phrases of two texts (0 to 1)."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), ">u4") for f in (a, b))
    both = np.union1d(x, y)[:SKETCH]
    return float(np.isin(both, np.intersect1d(x, y, assume_unique=True)).mean()) if len(both) else 0.0


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in ascending order within ranges of ids, each range followed
    by a copy of the document after it (``follows``).

    The first id of every range comes from the ids alone, so that texts are
    shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(_NO_ID)))
    quantiles = [i / (4 * parts) for i in range(1, 4 * parts)]
    low, cuts = docs.agg(F.min("place"), F.percentile_approx("place", quantiles, 100 * parts)).first()
    firsts = np.unique(np.array([low or 0, *(cuts or [])], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(places: pd.Series) -> pd.Series:
        at = np.searchsorted(firsts, places.to_numpy(np.int64), side="right") - 1
        leads = firsts[at] == places
        return pd.Series([[r, -1 - (r - 1) % len(firsts)] if lead else [r] for r, lead in zip(at.tolist(), leads)])

    # A range's first document also goes to the range before it, as -1 - range.
    return (docs.withColumn("range", F.explode(ranges("place")))
            .withColumn("follows", F.col("range") < 0)
            .withColumn("range", F.when(F.col("follows"), -1 - F.col("range")).otherwise(F.col("range")))
            .repartition(parts, "range").sortWithinPartitions("range", "follows", "place", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare.

    The edited text's last quarter (rounded down, in code points) is replaced
    by as much of the start of the next document by ascending ``doc_id``; the
    first follows the last. Returns ``(doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next)``, one row per
    input row. Null texts count as empty. Two empty texts are alike (1), an
    empty and another one are not (0). Rows without an id come first; rows of
    one id are in the order of their texts.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = list(zip(batch["doc_id"], batch["text"], batch["follows"], batch["range"]))
            rows, last = ([last] if last else []) + rows, rows[-1]
            pairs = [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:]) if not a[2]]
            if not pairs:
                continue
            edited = []
            for _, text, following in pairs:
                cut = len(text) // 4
                edited.append(text[:len(text) - cut] + following[:cut])
            prints = phrase_fingerprints([p[1] for p in pairs] + [pairs[-1][2]] + edited)
            own, after, new = prints[:len(pairs)], prints[1:len(pairs) + 1], prints[len(pairs) + 1:]
            # Where a range ends within the batch, the next text isn't the next row's.
            for i in np.flatnonzero([a[2] is not b[1] for a, b in zip(pairs, pairs[1:])]).tolist():
                after[i] = phrase_fingerprints([pairs[i][2]])[0]
            yield pd.DataFrame({
                "doc_id": pd.array([p[0] for p in pairs], "Int64"), "n_chars": [len(p[1]) for p in pairs],
                "edited_sha256": [hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited],
                "fingerprint": own, "edited_fingerprint": new,
                "near_edited": [likeness(a, b) for a, b in zip(own, new)],
                "near_next": [likeness(a, b) for a, b in zip(own, after)]})

    return _with_next(id_and_text(docs)).select("doc_id", "text", "follows", "range").mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
