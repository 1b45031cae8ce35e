"""Ranked search against scoring every document; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from shiftscore.llm import ranking
from shiftscore.llm.ranking import rank_documents, text_terms
from tests.llm.corpus import ODD_ROWS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def plain_ranks(docs, items, best=10):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    documents_with = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, terms in held:
            length = 10 + 90 * terms.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents_with[t] + 1)))
                        * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * length))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in terms)
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def ranks(spark, docs, items, best=10):
    table = spark.createDataFrame([(i, t, 0, 1, "x") for i, t in items], "item_id long, text string, rank int, score int, term string")
    found = rank_documents(documents(spark, docs), table, best).collect()
    return sorted(((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found), key=str)


def test_terms_equal_the_pattern():
    text = "".join(map(chr, range(0x250))) + " Äb-C3  中文 é \U0001f600x\x7fy"
    assert [t.decode() for t in text_terms(text)] == TERM.findall(text.translate(LOWER))
    assert text_terms(None) == []


@pytest.mark.parametrize("size, items_at_once", [(ranking.SLICE, ranking.ITEMS), (60, 5)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, size, items_at_once):
    monkeypatch.setattr(ranking, "SLICE", size)
    monkeypatch.setattr(ranking, "ITEMS", items_at_once)
    rng = random.Random(4)
    words = ["Wort%d" % i for i in range(300)]
    shares = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, shares, k=rng.randint(1, 90)))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]
    items = [(i, " ".join(rng.choices(words, k=12)) + " wort0, wort1 unseen") for i in range(15)] + [(50, docs[3][1])]
    assert ranks(spark, docs, items) == plain_ranks(docs, items)


def test_odd_documents_and_items(spark):
    docs = ODD_ROWS + [(9, "one two"), (-3, "ONE")]
    items = [(1, "one no"), (2, None), (3, ""), (None, "two"), (4, "é🎉"), (5, "absent")]
    assert ranks(spark, docs, items) == plain_ranks(docs, items)
    assert ranks(spark, [(1, None)], items) == []
    assert ranks(spark, docs, [(2, None)]) == []
    assert rank_documents(documents(spark, docs).limit(0), documents(spark, docs).withColumnRenamed("doc_id", "item_id")).count() == 0
