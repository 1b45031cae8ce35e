"""License texts and notices in documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shiftscore.llm.documents import id_and_text
from shiftscore.llm.license_templates import TEMPLATES

# A template shares a fingerprint with any text that repeats five of its
# words in a row: grams of three words, the least of every three kept.
GRAM, WINDOW = 3, 3
# Words that may be added or missing around a candidate's diagonal.
BAND = 8
MIN_COVERAGE = 0.7

_WORD = re.compile(r"[A-Za-z0-9]+")


class TemplateIndex:
    """Inverted index from winnowed fingerprints to places in templates."""

    def __init__(self, templates: dict[str, tuple[str, str]]):
        self.names = list(templates)
        words = [[w.lower() for w in _WORD.findall(templates[n][1])] for n in self.names]
        self.ids = {w: i + 1 for i, w in enumerate(sorted({w for t in words for w in t}))}
        self.templates = [np.array([self.ids[w] for w in t]) for t in words]
        self.places = defaultdict(list)
        for t, ids in enumerate(self.templates):
            grams = self.grams(ids)
            order = grams * np.int64(0x9E3779B97F4A7C15 - (1 << 64))
            for at in range(max(1, len(grams) - WINDOW + 1)):
                least = at + int(np.argmin(order[at:at + WINDOW]))
                if (t, least) not in self.places[int(grams[least])]:
                    self.places[int(grams[least])].append((t, least))
        self.keys = np.array(sorted(self.places))

    def grams(self, ids: np.ndarray) -> np.ndarray:
        """Each gram as a number; distinct for distinct words."""
        n, base = len(ids) - GRAM + 1, len(self.ids) + 1
        return sum(ids[k:k + n].astype(np.int64) * base ** k for k in range(GRAM)) if n > 0 else np.zeros(0, np.int64)

    def candidates(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """(template, diagonal) pairs with a shared fingerprint; diagonals
        close to one another count once."""
        grams, found = self.grams(ids), set()
        for at in np.flatnonzero(np.isin(grams, self.keys)).tolist():
            for t, place in self.places[int(grams[at])]:
                if not any((t, at - place + d) in found for d in range(-BAND // 2, BAND // 2 + 1)):
                    found.add((t, at - place))
        return found

    def align(self, ids: np.ndarray, t: int, diagonal: int) -> tuple[int, int, int]:
        """Best local alignment within the band: (matched words, first word,
        last word + 1). A match scores 1; other steps cost 1."""
        template, best = self.templates[t], (0, 0, 0, 0)
        above = {}
        for i, word in enumerate(template.tolist()):
            row = {}
            for j in range(max(0, i + diagonal - BAND), min(len(ids), i + diagonal + BAND + 1)):
                score, matched, first = above.get(j - 1, (0, 0, j))
                if score <= 0:
                    score, matched, first = 0, 0, j
                cell = (score + 1, matched + 1, first) if ids[j] == word else (score - 1, matched, first)
                for score, matched, first in filter(None, (above.get(j), row.get(j - 1))):
                    if score - 1 > cell[0]:
                        cell = (score - 1, matched, first)
                row[j] = cell
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
            above = row
        return best[1:]


def _scan(index: TemplateIndex, text: str) -> list[tuple[str, float, int, int, int]]:
    ids = np.array([index.ids.get(w, 0) for w in map(str.lower, _WORD.findall(text))])
    found = []
    for t, diagonal in index.candidates(ids):
        matched, first, last = index.align(ids, t, diagonal)
        if matched >= MIN_COVERAGE * len(index.templates[t]):
            found.append((-matched, first, last, t))
    if not found:
        return []
    places, taken, out = [m.span() for m in _WORD.finditer(text)], [], []
    for matched, first, last, t in sorted(found):
        if all(last <= a or b <= first for a, b in taken):
            taken.append((first, last))
            out.append((index.names[t], -matched / len(index.templates[t]), -matched, places[first][0], places[last - 1][1]))
    return sorted(out, key=lambda m: m[3])


def find_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, template, license, coverage, matched_words, start, end)``:
    one row per license text or notice found.

    ``coverage`` is the matched share of the template's words, ``start`` and
    ``end`` (exclusive) are places in code points. Fingerprints shared with a
    template pick candidates, and an alignment in a band around each of them
    measures the match; of overlapping matches the one with most words stays.
    Documents without a license, null and empty texts have no rows; repeated
    rows have theirs each.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(TEMPLATES)
        for batch in batches:
            rows = [(doc_id, name, TEMPLATES[name][0], *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for name, *match in _scan(index, text)]
            out = pd.DataFrame(rows, columns=["doc_id", "template", "license", "coverage", "matched_words", "start", "end"])
            yield out.astype({"doc_id": "Int64"})

    return id_and_text(docs).mapInPandas(scan, "doc_id long, template string, license string, coverage double, "
                                               "matched_words int, start long, end long")
