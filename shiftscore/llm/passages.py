"""Passages that repeat across documents.

Paragraphs that share a MinHash band are compared by exact Jaccard similarity;
those that only share a stretch of words with another, word by word and together
with the words around them. Equal paragraphs count as one in both comparisons,
so that copies add no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.blocks import (BLOCK_KEYS, bucket_blocks, deal_blocks, index_pairs,
                                   spanning_links, whole_groups)
from shiftscore.llm.components import connected_components
from shiftscore.llm.documents import id_and_text
from shiftscore.llm.filters import BITS, key_filter
from shiftscore.session import cut_lineage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Six bands of three minima find 98.6 % of the pairs at similarity 0.8.
BANDS, ROWS = 6, 3
# Least words of a repeated passage: what lies in a row counts together.
MIN_PASSAGE_WORDS = 50
# Of every REACH grams in a row the least is picked, so that equal stretches of
# 24 words share a picked gram. A passage of 50 words is found even if a word in
# its middle was changed.
GRAM, REACH = 12, 13
MIN_STRETCH = GRAM + REACH - 1
# Words hashed at once.
WORDS_AT_ONCE = 1 << 17
# Most words that may differ between two repeated stretches of one passage.
MAX_CHANGED = 3

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 1 << 63, GRAM, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashed(plain: bytes) -> np.ndarray:
    words = plain.split(b" ")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _runs(hashed: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of all words if there are fewer."""
    n = max(len(hashed) - size + 1, 1)
    mixed = sum(hashed[k:k + n] * _PLACES[k] for k in range(min(size, len(hashed))))
    return (mixed ^ (mixed >> np.uint64(29))) * _PLACES[0]


def _windowed(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``REACH`` values in a row."""
    for step in (1, 2, 4, REACH - 8):
        values = pick(values[:-step], values[step:])
    return values


def _bands(hashed: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per band of minima over the shingles of each paragraph; these
    have ``SHINGLE_WORDS`` words or more and lie at ``starts`` in ``hashed``."""
    if not len(starts):
        return np.zeros((0, BANDS), np.int32)
    # Runs that reach into the next paragraph are left out.
    shingles = np.append(_runs(hashed, SHINGLE_WORDS), np.uint64(0))
    bounds = np.column_stack([starts, starts + sizes - SHINGLE_WORDS + 1]).ravel()
    least = np.column_stack([np.minimum.reduceat(shingles * f, bounds)[::2] for f in _FACTORS])
    bands = (least.reshape(-1, BANDS, ROWS) * _FACTORS[:ROWS]).sum(axis=2) >> np.uint64(32)
    return bands.astype(np.uint32).view(np.int32)


def _picked_grams(hashed: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the least of ``REACH`` in a row.
    ``ends`` tells for each word where its text ends; no gram goes beyond."""
    if len(hashed) < MIN_STRETCH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _runs(hashed, GRAM)
    least = _windowed(grams, np.minimum)
    least[np.arange(len(least)) + MIN_STRETCH > ends[:len(least)]] = 0
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(_windowed(np.concatenate([edge, least, edge]), np.maximum) == grams)
    return at, grams[at].view(np.int64)


def _lines(text: str) -> Iterator[tuple[int, int, int, int, bytes]]:
    """``(start, end, words, id, normal form)`` of lines with words: words in
    lower case (ASCII), one space between them.

    Ids begin with the magnitude of the length: of several lines, that with the
    least id is one of the shortest.
    """
    start = 0
    for line in text.split("\n"):
        plain = b" ".join(line.encode("utf-8", "surrogatepass").lower().split())
        if plain:
            words = plain.count(b" ") + 1
            yield start, start + len(line), words, words.bit_length() << 58 | xxhash.xxh3_64_intdigest(plain) >> 6, plain
        start += len(line) + 1


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[tuple]]]]:
    """Some texts at a time, with their lines."""
    for batch in batches:
        first, found, size = 0, [], 0
        for at, text in enumerate(batch["text"], 1):
            found.append(list(_lines(text)))
            size += sum(line[2] for line in found[-1])
            if size >= WORDS_AT_ONCE or at == len(batch):
                if size:
                    yield batch.iloc[first:at], found
                first, found, size = at, [], 0


class _Units:
    """The lines of some texts, each with the words around it.

    Words are counted over all these texts. A unit is a line with up to
    ``MIN_STRETCH - 1`` words of its text before and after it, so that every
    stretch of ``MIN_STRETCH`` words that begins in a line lies in its unit,
    whatever line breaks it spans.
    """

    def __init__(self, found: list[list[tuple]]):
        self.lines = [line for lines in found for line in lines]
        self.joined = b" ".join([line[4] for line in self.lines])
        self.sizes = np.array([line[2] for line in self.lines])
        self.starts = np.cumsum(self.sizes) - self.sizes
        counts = [len(lines) for lines in found]
        lengths = np.array([sum(line[2] for line in lines) for lines in found])
        self.text_ends = np.repeat(np.cumsum(lengths), counts)
        self.text_starts = self.text_ends - np.repeat(lengths, counts)
        self.lows = np.maximum(self.starts - MIN_STRETCH + 1, self.text_starts)
        self.highs = np.minimum(self.starts + self.sizes + MIN_STRETCH - 1, self.text_ends)
        gaps = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 32)
        self._from, self._to = np.append(0, gaps + 1)[self.lows].tolist(), np.append(gaps, len(self.joined))[
            self.highs - 1].tolist()
        # Units with the same words and line have the same id.
        self._seeds = ((self.starts - self.lows) << 32 | self.sizes).tolist()
        self._magnitudes = [int(n).bit_length() << 58 for n in self.highs - self.lows]

    def plain(self, k: int) -> bytes:
        return self.joined[self._from[k]:self._to[k]]

    def key(self, k: int) -> int:
        return self._magnitudes[k] | xxhash.xxh3_64_intdigest(self.plain(k), self._seeds[k]) >> 6


_PARAGRAPHS = ("row long, doc_id long, line int, place int, start long, end long, words int, id long, bands array<int>, "
               "unit long, unit_place int, unit_start long, grams array<long>, starts array<int>, ends array<int>, "
               "breaks array<int>")


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (codes == 32) | (codes - np.uint32(9) < 5)
    steps = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
    return np.flatnonzero(steps < 0), np.flatnonzero(steps > 0)


def _paragraphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines with words: ``place`` counts the words before them in the text.
    Those in which a picked gram begins list these and their unit. Only units with other
    white space than single characters list their words' places."""
    for batch, found in _portions(batches):
        units = _Units(found)
        hashed = _hashed(units.joined)
        long = np.flatnonzero(units.sizes >= MIN_STRETCH)
        bands = dict(zip(long.tolist(), _bands(hashed, units.starts[long], units.sizes[long])))
        at, grams = _picked_grams(hashed, np.repeat(units.text_ends, units.sizes))
        # Equal grams in a row count once in each line.
        line_of = np.searchsorted(units.starts, at, side="right")
        fresh = np.append(True, (grams[1:] != grams[:-1]) | (line_of[1:] != line_of[:-1]))[:len(at)]
        at, grams = at[fresh], grams[fresh]
        bounds = np.searchsorted(at, np.append(units.starts, len(hashed))).tolist()
        spans = [_word_spans(text) for text in batch["text"]]
        starts, ends = (np.concatenate(side) for side in zip(*spans))
        wide = np.cumsum(np.append(0, starts[1:] - ends[:-1] != 1))
        wide = (wide[units.highs - 1] > wide[units.lows]).tolist()
        places, origins = (units.starts - units.text_starts).tolist(), starts[units.lows].tolist()
        lows, highs, bases = units.lows.tolist(), units.highs.tolist(), units.text_starts.tolist()
        breaks = list(zip(*(np.searchsorted(units.starts, side).tolist() for side in (units.lows, units.highs))))
        rows, k = [], 0
        for row, doc_id, lines in zip(batch["row"], batch["doc_id"], found):
            for line, (start, end, words, key, _) in enumerate(lines):
                unit = [0, 0, 0, None, None, None, None]
                if bounds[k] < bounds[k + 1]:
                    listed = (side[lows[k]:highs[k]] - origins[k] if wide[k] else None for side in (starts, ends))
                    unit = [units.key(k), lows[k] - bases[k], origins[k], grams[bounds[k]:bounds[k + 1]], *listed,
                            units.starts[slice(*breaks[k])] - bases[k]]
                rows.append((row, doc_id, line, places[k], start, end, words, key, bands.get(k), *unit))
                k += 1
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PARAGRAPHS.split(", ")]).astype({"doc_id": "Int64"})


def _numbered_grams(plains: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its paragraph's number and the gram it begins, and whether
    that ends within the paragraph."""
    sizes = np.array([plain.count(b" ") + 1 for plain in plains])
    number = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    grams = np.append(_runs(_hashed(b" ".join(plains)), GRAM), np.zeros(GRAM - 1, np.uint64))
    return number, grams, np.append(number[GRAM - 1:] == number[:1 - GRAM], np.zeros(GRAM - 1, bool))


def _same_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of words that two paragraphs share, for both of them; named
    by their least gram, which begins at word ``at``; places as if single spaces
    parted the words."""
    for batch in batches:
        rows = []
        for at in range(0, len(batch), 256):
            part = batch.iloc[at:at + 256]
            sides = [_numbered_grams(part[c]) for c in ("plain", "other_plain")]
            # A gram counts only where the same pair's other side has it.
            marked = [grams ^ (number + np.uint64(1)) * _FACTORS[0] for number, grams, _ in sides]
            for side, (ids, plains) in enumerate((("id", "plain"), ("other", "other_plain"))):
                number, grams, fits = sides[side]
                same = np.isin(marked[side], marked[1 - side][sides[1 - side][2]]) & fits
                steps = np.diff(np.concatenate([[False], same, [False]]).astype(np.int8))
                lows, highs = np.flatnonzero(steps > 0), np.flatnonzero(steps < 0)
                long = highs - lows >= REACH
                keys, texts = part[ids].to_numpy(), part[plains].to_numpy()
                first = np.searchsorted(number, np.arange(len(part), dtype=np.uint64))
                for low, high in zip(lows[long].tolist(), highs[long].tolist()):
                    pair = int(number[low])
                    words = texts[pair].decode("utf-8", "surrogatepass").split(" ")
                    begin, last = low - int(first[pair]), high + GRAM - 2 - int(first[pair])
                    start = sum(map(len, words[:begin])) + begin
                    rows.append((keys[pair], begin, last, start, start + sum(map(len, words[begin:last + 1])) + last - begin,
                                 begin + int(grams[low:high].argmin()), int(grams[low:high].min().view(np.int64))))
        yield pd.DataFrame(rows, columns=["id", "low", "last", "from", "to", "at", "gram"])


_COVERED = ["row", "doc_id", "place", "start", "end", "words", "own", "class_id", "whole", "breaks"]


def _join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages: what repeats in a row, but for a few changed words."""
    for rows, bounds in whole_groups(batches, ["row"]):
        out = []
        place, words, start, end, own, class_id, whole = (rows[c].to_numpy() for c in (
            "place", "words", "start", "end", "own", "class_id", "whole"))
        stop, breaks, doc_ids = place + words, rows["breaks"].to_numpy(), rows["doc_id"]
        for first, last in zip(bounds[:-1], bounds[1:]):
            base = place[first:last].min()
            # 0: occurs once, 1: a copy, 2: the first occurrence. Whole
            # sentences decide over stretches, and copies over the first.
            state = np.zeros(stop[first:last].max() - base, np.int8)
            inside = np.zeros(len(state), bool)
            rank = np.where(whole[first:last], 2, 0) + ~own[first:last].astype(bool)
            for i in (first + np.argsort(rank, kind="stable")).tolist():
                span = slice(place[i] - base, stop[i] - base)
                # Stretches name a class only where they reach beyond sentences.
                state[span] = 2 if own[i] else 1
                inside[span] |= whole[i]
            at = np.flatnonzero(state)
            cuts = np.flatnonzero(np.diff(at) > 1 + MAX_CHANGED)
            lows, highs = at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)] + 1
            run = np.searchsorted(lows, place[first:last] - base, side="right") - 1
            for k in np.flatnonzero(highs - lows >= MIN_PASSAGE_WORDS).tolist():
                low, high = int(lows[k]), int(highs[k])
                members = (first + np.flatnonzero(run == k)).tolist()
                found = {b for i in members for b in breaks[i] if low < b - base < high}
                classes = {int(class_id[i]) for i in members
                           if whole[i] or not inside[place[i] - base:stop[i] - base].all()}
                part = state[low:high]
                out.append((doc_ids.iloc[first], min(start[i] for i in members), max(end[i] for i in members),
                            high - low, 1 + len(found), sorted(classes), bool(2 * (part == 2).sum() >= (part > 0).sum())))
        yield pd.DataFrame(out, columns=["doc_id", "start", "end", "words", "paragraphs", "class_ids", "kept"]).astype(
            {"doc_id": "Int64"})


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, plain, bands)`` of the paragraphs and units in ``wanted``
    (``id``): only they are shuffled. Units have no bands."""
    known = key_filter(wanted.select(F.col("id").alias("key")))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags = known.value
        for _, found in _portions(batches):
            units = _Units(found)
            rows = {key: (plain, None) for key, plain in ((units.key(k), units.plain(k)) for k in range(len(units.lines)))
                    if flags[key % BITS]}
            lines = {key: plain for _, _, words, key, plain in units.lines if words >= MIN_STRETCH and flags[key % BITS]}
            if lines:
                sizes = np.array([plain.count(b" ") + 1 for plain in lines.values()])
                bands = _bands(_hashed(b" ".join(lines.values())), np.cumsum(sizes) - sizes, sizes)
                rows |= zip(lines, zip(lines.values(), bands))
            yield pd.DataFrame([(key, *row) for key, row in rows.items()], columns=["id", "plain", "bands"])

    return cut_lineage(docs.select("text").mapInPandas(pick, "id long, plain binary, bands array<int>")
                       .join(wanted, "id", "left_semi").dropDuplicates(["id"]))


def _link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the paragraphs that share a band by exact Jaccard similarity,
    once per pair."""
    for rows, bounds in whole_groups(batches, BLOCK_KEYS):
        ids = rows["id"].to_numpy(np.int64)
        table = rows["table"].to_numpy(np.int64)
        own, left, right = (rows[c].to_numpy() for c in ("own", "left", "right"))
        bands, sets = np.stack(rows["bands"].to_numpy()), {}
        for plain in rows["plain"]:
            if plain not in sets:
                sets[plain] = frozenset(_runs(_hashed(plain), SHINGLE_WORDS).tolist())
        members = [sets[plain] for plain in rows["plain"]]
        sizes = np.array([len(m) for m in members])
        near_i, near_j = [], []
        for first, last in zip(bounds[:-1], bounds[1:]):
            for i, j in index_pairs(first, last, own, left, right):
                fresh = (np.minimum(sizes[i], sizes[j]) >= MIN_SIMILARITY * np.maximum(sizes[i], sizes[j]))
                i, j = i[fresh], j[fresh]
                met = (bands[i] == bands[j]) & (np.arange(BANDS) < table[i][:, None])
                fresh = ~met.any(axis=1)
                for a, b in zip(i[fresh].tolist(), j[fresh].tolist()):
                    shared = len(members[a] & members[b])
                    if shared >= MIN_SIMILARITY * (len(members[a]) + len(members[b]) - shared):
                        near_i.append(a)
                        near_j.append(b)
        moved, low = spanning_links(np.array(near_i, np.int64), np.array(near_j, np.int64), len(ids))
        yield pd.DataFrame({"a": ids[moved], "b": ids[low]})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that occur in more than one document.

    Returns ``(doc_id, start, end, words, paragraphs, class_ids, kept)``, one
    row per occurrence; places are code points, ends exclusive. Paragraphs are
    lines with words. Two of them are alike if they are equal but for ASCII
    case and white space, or if their shingles of five words have a Jaccard
    similarity of 0.8; what is connected by likeness is one class. Elsewhere
    stretches of 24 equal words or more count, from their first to their last
    word, whatever line breaks they span. A passage is what has its like in
    another document in a row, with at most three other words between two parts.
    ``kept`` marks passages of which at least half the words occur there first
    (by ``doc_id`` and place); the others can be removed. Documents without such
    passages, null and empty texts have no rows. Repeated rows count as documents
    of their own.
    """
    docs = id_and_text(docs)
    lines = cut_lineage(docs.withColumn("row", F.monotonically_increasing_id()).mapInPandas(_paragraphs, _PARAGRAPHS))
    entries = (lines.where("bands is not null").groupBy("id").agg(F.any_value("bands").alias("bands"))
               .select("id", F.posexplode("bands").alias("table", "bucket")))
    shared = cut_lineage(entries.join(bucket_blocks(entries), ["table", "bucket"]))
    # Each unit meets one of the shortest that have its gram, however many do.
    grams = lines.select(F.col("unit").alias("id"), F.explode("grams").alias("gram"))
    least = grams.groupBy("gram").agg(F.min("id").alias("other"), F.max("id").alias("most")).where("other < most")
    overlaps = cut_lineage(grams.join(least.drop("most"), "gram").where("id <> other").select("id", "other").distinct())
    texts = _texts(docs, shared.select("id").union(overlaps.select("id")).union(overlaps.select("other")).distinct())

    pairs = deal_blocks(shared.join(texts, "id")).mapInPandas(_link, "a long, b long")
    classes = connected_components(cut_lineage(pairs))
    # Equal lines are reduced to one row each before they meet their class.
    place = F.struct("doc_id", "row", "line")
    distinct = lines.groupBy("id").agg(F.min(place).alias("line_first"), F.max(place).alias("line_last"))
    classed = cut_lineage(distinct.join(classes, F.col("id") == F.col("node"), "left").where(
        "line_first.row <> line_last.row or node is not null").select(
        "id", "line_first", "line_last", F.coalesce("component", "id").alias("class_id")))
    firsts = classed.groupBy("class_id").agg(F.min("line_first").alias("first"), F.max("line_last").alias("last")).where(
        "first.row <> last.row").drop("last")
    whole = (lines.select("id", "row", "doc_id", "line", "place", "start", "end", "words")
             .join(classed.select("id", "class_id").join(firsts, "class_id"), "id")
             .withColumns({"own": F.col("first").eqNullSafe(place), "whole": F.lit(True), "breaks": F.array("place")}))

    plain = texts.select("id", "plain")
    stretches = cut_lineage(
        overlaps.join(plain, "id").join(plain.toDF("other", "other_plain"), "other")
        .mapInPandas(_same_stretches, "id long, low int, last int, from int, to int, at int, gram long").distinct())
    around = lines.where("grams is not null").select(
        F.col("unit").alias("id"), "row", "doc_id", "unit_place", "unit_start", "starts", "ends", "breaks")
    # Where the least gram of a stretch begins tells its occurrences apart.
    spot = F.struct("doc_id", "row", "unit_place")
    ranges = around.groupBy("id").agg(F.min(spot).alias("low_spot"), F.max(spot).alias("high_spot"))

    def gram_place(spot: str) -> Column:
        return F.struct(F.col(f"{spot}doc_id"), F.col(f"{spot}row"), (F.col(f"{spot}unit_place") + F.col("at")).alias("place"))

    owners = stretches.join(ranges, "id").groupBy("gram").agg(
        F.min(gram_place("low_spot.")).alias("first"), F.max(gram_place("high_spot.")).alias("final")).where(
        "first.row <> final.row").drop("final")
    inner = around.join(stretches.join(owners, "gram"), "id").select(
        "row", "doc_id", (F.col("unit_place") + F.col("low")).alias("place"),
        (F.col("unit_start") + F.coalesce(F.get("starts", "low"), "from")).alias("start"),
        (F.col("unit_start") + F.coalesce(F.get("ends", "last"), "to")).alias("end"),
        (F.col("last") - F.col("low") + 1).alias("words"), F.col("first").eqNullSafe(gram_place("")).alias("own"),
        F.col("gram").alias("class_id"), F.lit(False).alias("whole"), "breaks")
    return (whole.select(_COVERED).unionByName(inner).repartition("row").sortWithinPartitions("row").mapInPandas(
        _join_up, "doc_id long, start long, end long, words int, paragraphs int, class_ids array<long>, kept boolean"))
