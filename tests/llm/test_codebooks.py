"""Vector codes against plain k-means; all vectors are made up."""

import numpy as np
import pytest

from shiftscore.llm.codebooks import BLOCK, Tree, assign, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, points string, code string, error double"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "p", "c", 0.5) for i, v, label in rows], SCHEMA).repartition(3)


def plain_codes(x, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    codes, errors, books = [], 0, []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            if step < rounds:
                for k in set(own.tolist()):
                    book[k] = part[own == k].sum(axis=0) // (own == k).sum()
        codes.append(own)
        errors = errors + away.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("n, spread", [(700, 1.0), (3 * BLOCK, 0.02), (40, 0.0)])
def test_codes_equal_plain_k_means(spark, n, spread):
    rng = np.random.default_rng(n)
    groups = rng.normal(size=(12, 24))
    x = (groups[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, 24))).astype(np.float32)
    x[n // 2:n // 2 + 9] = x[0]
    rows = [(i, x[i].tolist(), i % 3 or None) for i in range(n)]
    found, books = compress_vectors(vectors(spark, rows), parts=4, entries=8, rounds=3)
    found = sorted(found.collect())
    codes, errors, expected = plain_codes(np.floor(x.astype(np.float64) * 4096).astype(np.int64), 4, 8, 3)
    assert (books == expected).all()
    assert [r["code"] for r in found] == codes.tolist()
    assert [r["error"] for r in found] == errors.tolist()
    assert [(r["vec_id"], r["label"]) for r in found] == [(i, label) for i, _, label in rows]


def test_balls_hold_their_points_and_ties_go_to_the_lower_entry():
    rng = np.random.default_rng(2)
    points = rng.integers(-6, 7, (1500, 3))
    tree = Tree.build(points)
    assert sorted(tree.order.tolist()) == list(range(1500))
    for first, last, total, radius in zip(tree.first, tree.last, tree.sums, tree.radius):
        inside = points[tree.order[first:last]]
        assert (inside.sum(axis=0) == total).all()
        assert np.sqrt(((inside - total / len(inside)) ** 2).sum(axis=1)).max() <= radius + 1e-9
    # Small whole numbers give many ties, and the last entry repeats the first.
    book = np.concatenate([points[:15], points[:1]])
    sums, counts, own = assign(tree, points, book, each=True)
    expected = ((points[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (own == expected).all()
    assert (counts == np.bincount(expected, minlength=16)).all()
    assert all((sums[k] == points[expected == k].sum(axis=0)).all() for k in range(16))


def test_odd_vectors(spark):
    rows = [(1, None, 1), (2, [], 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1),
            (6, [1.0, 2.0], 2), (6, [1.0, 2.0], 2), (None, [0.5, 0.5], None), (7, [1.0, 2.0, 3.0], 2), (8, [1e30, -1e30], 3)]
    found, books = compress_vectors(vectors(spark, rows), parts=2, entries=4)
    found = found.collect()
    assert sorted(r["vec_id"] or 0 for r in found) == [0, 6, 6, 7, 8]
    assert books.shape == (2, 4, 2)
    assert len({tuple(r["code"]) for r in found if r["vec_id"] == 6}) == 1
    none, books = compress_vectors(vectors(spark, rows[:5]), parts=2)
    assert none.count() == 0 and books.size == 0
