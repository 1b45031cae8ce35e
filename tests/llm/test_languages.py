"""Language identification; all texts are made up."""

import base64
import itertools
import random

import numpy as np
import pytest

from shiftscore.llm.languages import Pieces, learn_languages, piece_counts, predict_language, read_pieces, word_scores
from tests.llm.corpus import ODD_ROWS, documents

SYLLABLES = {"aa": "ka to mi re su no".split(), "bb": "sch ber ung ein lich ver".split(), "cc": "ção lhe nho ões que são".split()}


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """All single bytes and some longer pieces."""
    pieces = [bytes([b]) for b in range(256)] + [s.encode() for own in SYLLABLES.values() for s in own]
    pieces += [b" " + p for p in pieces[256:]] + [b"kato", b"berung", b"Not lower", b"12"]
    path = tmp_path_factory.mktemp("pieces") / "ranks.txt"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    return str(path)


def segmentations(word):
    """All ways to cut a word, each as its pieces."""
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        at = [0, *[i for i, cut in enumerate(cuts, 1) if cut], len(word)]
        yield [word[a:b] for a, b in zip(at, at[1:])]


def test_scores_sum_over_all_segmentations(vocabulary):
    names = read_pieces(vocabulary)
    pieces, rng = Pieces(names), np.random.default_rng(1)
    chances = rng.dirichlet(np.ones(len(names)), 2).T
    words = ["katokato", "berung", "são", "x", "a" * 9]
    found = word_scores(words, pieces, chances)
    counts = np.zeros(len(names))
    for word, score in zip(words, found):
        total, expected = np.zeros(2), np.zeros(len(names))
        for cut in segmentations(b" " + word.encode()):
            if all(p in names for p in cut):
                rows = [names.index(p) for p in cut]
                chance = chances[rows].prod(axis=0)
                total += chance
                np.add.at(expected, rows, chance[0])
        assert score == pytest.approx(np.log(total))
        counts += 3 * expected / total[0]
    assert piece_counts(words, np.full(len(words), 3.0), pieces, chances[:, 0]) == pytest.approx(counts)


def test_longest_words_stay_in_range(vocabulary):
    names = read_pieces(vocabulary)
    for chance in (1.2e-7, 1.0):
        assert np.isfinite(word_scores(["\U00010330" * 20, "a" * 20], Pieces(names), np.full((len(names), 1), chance))).all()


def written(lang, seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words)).capitalize() + "."


def test_unseen_texts_get_their_language(spark, vocabulary):
    rows = [(i, lang, written(lang, i, 1 + i % 30)) for i in range(300) for lang in [("aa", "bb", "cc")[i % 3]]]
    docs = documents(spark, [(i, t) for i, _, t in rows]).drop("lang").join(
        spark.createDataFrame([(i, lang) for i, lang, _ in rows], "doc_id long, lang string"), "doc_id")
    model = learn_languages(docs.where("doc_id < 150"), vocabulary)
    assert model.languages == ["aa", "bb", "cc"]
    found = predict_language(docs.where("doc_id >= 150").drop("lang"), model, "score").collect()
    right = sum(r["score"]["lang"] == rows[r["doc_id"]][1] for r in found)
    assert len(found) == 150 and right >= 147
    assert all(0 < r["score"]["score"] <= 1 for r in found)


def test_odd_texts(spark, vocabulary):
    rows = ODD_ROWS + [(10, "12 34 !?"), (11, "ka" * 300_000), (12, "²½ Ⅷ"), (13, "́")]
    model = learn_languages(documents(spark, rows + [(20, "katomi")]), vocabulary)
    assert model.languages == ["en"]
    found = {r["doc_id"]: r["language"] for r in predict_language(documents(spark, rows), model).collect()}
    assert {i for i, r in found.items() if r["lang"] == "und"} == {1, 2, 3, 10, 12, 13}
    assert all(r["score"] == (r["lang"] != "und") for r in found.values())
    nothing = learn_languages(documents(spark, rows).limit(0), vocabulary)
    assert {r["language"]["lang"] for r in predict_language(documents(spark, rows), nothing).collect()} == {"und"}
