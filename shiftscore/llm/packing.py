"""Packing tokenized documents into training sequences by best fit."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.llm.documents import id_and_text
from shiftscore.session import cut_lineage

END_ID = 1
# Slices of the pieces of one length that are numbered on their own.
SLICES = 64
# Words whose ids a task remembers.
VOCABULARY = 400_000


class WordIds(dict):
    """Token ids of words as bytes, learnt from the tokenizer on first use.

    The tokenizer never joins characters across a space, so a text's ids are
    those of its words in a row. Plain words go to the tokenizer's model
    directly, which gives the same ids in a quarter of the time.
    """

    _PLAIN = re.compile(r"([A-Za-zß-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def _encode(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = self._PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1].lower()] + self[plain[2]]
        elif plain:
            low = word.lower()
            if low != word:
                return self[low]
            spelled = low if low.isascii() else self._to_bytes(low)[0][0]
            ids = np.array([t.id for t in self._model.tokenize(spelled)], "<u4").tobytes()
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if len(self) > VOCABULARY:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's token
    ids and an end token, cut every ``capacity`` tokens."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = WordIds(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return id_and_text(docs).mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Bins by remaining capacity, under a segment tree that finds the
    smallest remaining capacity that still holds a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = np.zeros(2 * self.leaves, bool)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, room: int, first: int, last: int) -> None:
        """Add the bins ``first`` to ``last`` (exclusive) with this room."""
        if not self.ranges[room]:
            self._mark(room, True)
        self.ranges[room].append((first, last))

    def take(self, room: int) -> tuple[int, int]:
        first_last = self.ranges[room].pop()
        if not self.ranges[room]:
            self._mark(room, False)
        return first_last

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` with an open bin."""
        node = length + self.leaves
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Pieces of one length are alike, and so are bins with the same room, so
    whole ranges of pieces go to ranges of bins at once: the plan has
    thousands of rows however many pieces there are. Its rows are ``(length,
    rank, sequence, offset, each)``: from its ``rank`` on, every ``each``
    pieces of a length share the next sequence, side by side from ``offset``.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room, first, last = capacity, opened, opened - -left // (capacity // length)
                opened = last
            else:
                first, last = bins.take(room)
            each = room // length
            whole = min(last - first, left // each)
            if whole:
                plan.append((length, rank, first, capacity - room, each))
                rank, left = rank + whole * each, left - whole * each
                if room - each * length:
                    bins.put(room - each * length, first, first + whole)
                first += whole
            if first < last and left < each:
                if left:
                    plan.append((length, rank, first, capacity - room, each))
                    if room - left * length:
                        bins.put(room - left * length, first, first + 1)
                    first, left = first + 1, 0
                if first < last:
                    bins.put(room, first, last)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    Every document is tokenized whole and ended by an end token. Only longer
    ones are cut, into pieces of ``capacity`` tokens; the last piece may be
    shorter. Pieces are packed by best-fit decreasing over the whole corpus:
    their lengths are counted, the plan is made from the counts (at most
    ``capacity`` lengths), and each piece finds its place by its number among
    those of its length. Null and empty texts are one end token; repeated
    rows are packed each.
    """
    slices = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SLICES)).cast("int")
    pieces = cut_lineage(tokenize_pieces(docs, tokenizer_path, capacity).withColumn("slice", slices))
    counted = pieces.groupBy("length", "slice").count().toPandas().sort_values(["length", "slice"])
    before = np.zeros((capacity + 1, SLICES), np.int64)
    before[counted["length"], counted["slice"]] = counted["count"]
    totals = before.sum(axis=1)
    before = before.cumsum(axis=1) - before
    plan = best_fit_plan({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    known = docs.sparkSession.sparkContext.broadcast((before, plan))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, plan = known.value
        firsts = plan[:, 0] * (1 << 48) + plan[:, 1]
        for batch in batches:
            length = batch["length"].to_numpy(np.int64)
            rank = before[length, batch.pop("slice")] + batch.pop("number").to_numpy(np.int64) - 1
            row = plan[np.searchsorted(firsts, length * (1 << 48) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), sequence_id=row[:, 2] + nth // row[:, 4],
                               offset=row[:, 3] + nth % row[:, 4] * length)

    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32"))
    return pieces.withColumn("number", number).mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
