"""Compressing vectors to short codes: each part of a vector becomes the
number of its nearest codebook entry.

The codebooks are fitted by k-means on whole numbers, so results are exact
and the same on every cluster. Vectors are stored in blocks. For each part
position a block keeps a metric tree built middle-out: anchors gather the
points around them, and are then merged into larger balls. Every ball caches
the sum and the number of its points. In each round a ball inherits the entries
that may still win somewhere in it; once one entry is left, the whole ball is
counted at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.session import cut_lineage

# Vectors that share their trees, and points in a ball that isn't split further.
BLOCK = 2048
LEAF = 48


class Tree:
    """Balls over one part of a block's vectors.

    ``order`` lists the points so that each ball's lie together, from
    ``first`` to ``last``; ``left`` is -1 in leaves.
    """

    def __init__(self, order: np.ndarray, nodes: np.ndarray, sums: np.ndarray, radius: np.ndarray):
        self.order, self.sums, self.radius = order, sums, radius
        self.first, self.last, self.left, self.right = nodes.T
        self.size = self.last - self.first

    @classmethod
    def build(cls, points: np.ndarray) -> Tree:
        children: list[tuple[int, int]] = []
        rows_of: list[np.ndarray | None] = []
        x = points.astype(np.float64)

        def add(left: int, right: int, rows: np.ndarray | None) -> int:
            children.append((left, right))
            rows_of.append(rows)
            return len(children) - 1

        def grow(rows: np.ndarray) -> int:
            owned = _anchors(x[rows], math.isqrt(len(rows))) if len(rows) > LEAF else [np.arange(len(rows))]
            if len(owned) == 1:
                return add(-1, -1, rows)
            return _merge([grow(rows[o]) for o in owned], [x[rows[o]] for o in owned], lambda a, b: add(a, b, None))

        root = grow(np.arange(len(x)))
        nodes, order, at = np.zeros((len(children), 4), np.int32), [], 0
        stack = [(root, False)]
        # The root comes first in the stored nodes.
        number = {root: 0}
        while stack:
            node, done = stack.pop()
            left, right = children[node]
            own = number[node]
            if done:
                nodes[own, 1] = at
            elif rows_of[node] is not None:
                order.append(rows_of[node])
                nodes[own] = at, at + len(rows_of[node]), -1, -1
                at += len(rows_of[node])
            else:
                for child in (left, right):
                    number[child] = len(number)
                nodes[own] = at, 0, number[left], number[right]
                stack += [(node, True), (right, False), (left, False)]
        order = np.concatenate(order).astype(np.int32)
        moved = points[order]
        totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(moved, axis=0, dtype=np.int64)])
        sums = totals[nodes[:, 1]] - totals[nodes[:, 0]]
        centers = sums / (nodes[:, 1] - nodes[:, 0])[:, None]
        radius = np.array([math.sqrt(((moved[a:b] - c) ** 2).sum(axis=1).max())
                           for (a, b), c in zip(nodes[:, :2], centers)])
        return cls(order, nodes, sums, radius)


def _anchors(x: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Points by the nearest of up to ``wanted`` anchors. Each new anchor is
    the point farthest from its own one; it can only take points that are
    nearer to it than half the distance between the anchors allows."""
    pivots, owner = [0], np.zeros(len(x), np.int64)
    away = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    while len(pivots) < wanted and away.max() > 0:
        new = int(away.argmax())
        between = np.sqrt(((x[pivots] - x[new]) ** 2).sum(axis=1))
        may = np.flatnonzero(away > between[owner] / 2)
        there = np.sqrt(((x[may] - x[new]) ** 2).sum(axis=1))
        nearer = there < away[may]
        owner[may[nearer]], away[may[nearer]] = len(pivots), there[nearer]
        pivots.append(new)
    found = [np.flatnonzero(owner == k) for k in range(len(pivots))]
    return [f for f in found if len(f)]


def _merge(nodes: list[int], groups: list[np.ndarray], join) -> int:
    """Join the two balls with the smallest common ball, until one is left."""
    count = np.array([len(g) for g in groups], np.float64)
    center = np.stack([g.mean(axis=0) for g in groups])
    radius = np.array([math.sqrt(((g - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, center)])
    nodes = list(nodes)

    def around(i: int) -> np.ndarray:
        apart = np.sqrt(((center - center[i]) ** 2).sum(axis=1))
        return np.maximum(np.maximum(radius, radius[i]), (apart + radius + radius[i]) / 2)

    size = np.stack([around(i) for i in range(len(nodes))])
    np.fill_diagonal(size, np.inf)
    for _ in range(len(nodes) - 1):
        i, j = np.unravel_index(size.argmin(), size.shape)
        joined = size[i, j]
        nodes[i] = join(nodes[i], nodes[j])
        center[i] = (center[i] * count[i] + center[j] * count[j]) / (count[i] + count[j])
        count[i], radius[i] = count[i] + count[j], joined
        size[j], size[:, j] = np.inf, np.inf
        gone = np.isinf(size[i])
        row = around(i)
        row[gone] = np.inf
        row[i] = np.inf
        size[i], size[:, i] = row, row
    return nodes[i] if len(nodes) > 1 else nodes[0]


def assign(tree: Tree, points: np.ndarray, book: np.ndarray,
           each: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Sums and numbers of the points by their nearest entry of ``book``, and
    with ``each`` every point's entry. Ties go to the lower entry."""
    entries = book.astype(np.float64)
    norms = (entries ** 2).sum(axis=1)
    apart = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=2))
    sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
    own = np.zeros(len(points), np.int64) if each else None
    front = np.zeros(1, np.int64)
    # Of equal entries only the first can win.
    may = np.array([[not (apart[j, :j] == 0).any() for j in range(len(book))]])
    left: list[np.ndarray] = []
    left_may: list[np.ndarray] = []
    while len(front):
        centers = tree.sums[front] / tree.size[front][:, None]
        value = np.where(may, norms - 2 * centers @ entries.T, np.inf)
        best = value.argmin(axis=1)
        # An entry that stays farther than the best one anywhere in the ball is
        # out; the slack covers rounding, so a tie never drops one.
        slack = 1e-9 * (1 + norms.max() + (centers ** 2).sum(axis=1))
        reach = 2 * tree.radius[front][:, None] * apart[best] + slack[:, None]
        may = may & (value - value[np.arange(len(front)), best][:, None] <= reach)
        whole = may.sum(axis=1) == 1
        winner = may[whole].argmax(axis=1)
        np.add.at(sums, winner, tree.sums[front[whole]])
        np.add.at(counts, winner, tree.size[front[whole]])
        if each:
            for node, entry in zip(front[whole], winner):
                own[tree.order[tree.first[node]:tree.last[node]]] = entry
        leaf = ~whole & (tree.left[front] < 0)
        left.append(front[leaf])
        left_may.append(may[leaf])
        inner = ~whole & ~leaf
        front, may = np.concatenate([tree.left[front[inner]], tree.right[front[inner]]]), np.tile(may[inner], (2, 1))
    nodes, allowed = np.concatenate(left), np.concatenate(left_may)
    if len(nodes):
        sizes = tree.size[nodes]
        skip = np.repeat(tree.first[nodes] - np.cumsum(sizes) + sizes, sizes)
        rows = tree.order[np.arange(sizes.sum()) + skip]
        x = points[rows]
        # Whole numbers below 2 ** 53 are exact in doubles.
        value = norms - 2 * (x.astype(np.float64) @ entries.T)
        entry = np.where(np.repeat(allowed, sizes, axis=0), value, np.inf).argmin(axis=1)
        np.add.at(sums, entry, x)
        counts += np.bincount(entry, minlength=len(book))
        if each:
            own[rows] = entry
    return sums, counts, own


def _quantise(values: np.ndarray, scale: int, parts: int) -> np.ndarray:
    """Whole numbers, limited so that every distance is exact in doubles."""
    limit = math.isqrt((1 << 53) // (4 * max(values.shape[-1] // parts, 1)))
    return np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)


def _blocks(width: int, parts: int, scale: int):
    """Packs a task's vectors into blocks with their trees."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(table: pa.Table) -> pa.RecordBatch:
            vectors = table["vector"].combine_chunks()
            sizes = np.diff(vectors.offsets.to_numpy())
            padded = np.zeros((len(sizes), width))
            padded[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
            points = _quantise(padded, scale, parts)
            trees = [Tree.build(p) for p in np.split(points, parts, axis=1)]
            nodes = np.concatenate([np.stack([t.first, t.last, t.left, t.right], axis=1) for t in trees])
            binary = {"points": points, "orders": np.stack([t.order for t in trees]), "nodes": nodes.astype(np.int32),
                      "sums": np.concatenate([t.sums for t in trees]), "radius": np.concatenate([t.radius for t in trees]),
                      "sizes": np.array([len(t.first) for t in trees], np.int64)}
            return pa.RecordBatch.from_pydict(
                {c: pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[c].combine_chunks())
                 for c in ("vec_id", "label")} | {name: pa.array([b.tobytes()], pa.binary()) for name, b in binary.items()})

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            while rows >= BLOCK:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, BLOCK))
                waiting, rows = table.slice(BLOCK).to_batches(), rows - BLOCK
        if rows:
            yield block(pa.Table.from_batches(waiting))
    return pack


def _open(row: dict, parts: int) -> tuple[list[np.ndarray], list[Tree]]:
    """The points and the tree of each part of a stored block."""
    n = len(row["vec_id"])
    points = np.frombuffer(row["points"], np.int64).reshape(n, -1)
    ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))[:-1]
    nodes = np.split(np.frombuffer(row["nodes"], np.int32).reshape(-1, 4), ends)
    sums = np.split(np.frombuffer(row["sums"], np.int64).reshape(-1, points.shape[1] // parts), ends)
    radius = np.split(np.frombuffer(row["radius"], np.float64), ends)
    order = np.frombuffer(row["orders"], np.int32).reshape(parts, n)
    return np.split(points, parts, axis=1), [Tree(*t) for t in zip(order, nodes, sums, radius)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` per vector, and the codebooks.

    ``code`` lists the nearest entry of each part, ``error`` is the sum of the
    squared distances to them, in units of ``1 / scale``. ``codebooks`` has
    the shape (parts, entries, part length). They start as the first vectors
    by ``vec_id``; with fewer vectors there are fewer entries.

    Vectors that are null, empty, or hold null or non-finite components are
    left out. Where lengths differ or aren't a multiple of ``parts``, vectors
    are filled up with zeros. Very large components (beyond 4,096 for parts of
    eight numbers) count as that limit. Rows with one ``vec_id`` stay apart.
    """
    values = F.col("embedding").cast("array<double>")
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), values.alias("vector")).where(
        F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & (F.size("vector") > 0))
    kind = dict(kept.dtypes)["label"]
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return kept.select("vec_id", "label", F.array().cast("array<int>").alias("code"),
                           F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    width = -(-longest // parts) * parts
    first = np.zeros((entries, width))
    rows = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    for i, row in enumerate(rows):
        first[i, :len(row["vector"])] = row["vector"]
    books = np.stack(np.split(_quantise(first[:len(rows)], scale, parts), parts, axis=1))

    stored = (f"vec_id array<long>, label array<{kind}>, points binary, orders binary, nodes binary, "
              "sums binary, radius binary, sizes binary")
    blocks = cut_lineage(kept.mapInArrow(_blocks(width, parts, scale), stored))

    def totals(books: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for row in _rows(batches):
                for p, (x, tree) in enumerate(zip(*_open(row, parts))):
                    sums, counts, _ = assign(tree, x, books[p])
                    out[p, :, :-1] += sums
                    out[p, :, -1] += counts
            yield pa.RecordBatch.from_pydict({"place": np.arange(out.size), "total": out.ravel()})
        return add

    for _ in range(rounds):
        found = blocks.mapInArrow(totals(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        # One row for each number of the codebooks, however many vectors there are.
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in found.collect():
            total.flat[row["place"]] = row["total"]
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.select([n for n in one.schema.names if n != "label"]).to_pylist()[0]
                codes, error = [], 0
                for p, (x, tree) in enumerate(zip(*_open(row, parts))):
                    own = assign(tree, x, books[p], each=True)[2]
                    codes.append(own)
                    error = error + ((x - books[p][own]) ** 2).sum(axis=1)
                n = len(row["vec_id"])
                code = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * parts, pa.int32()),
                                                pa.array(np.stack(codes, axis=1).ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [one.column("vec_id").flatten(), one.column("label").flatten(), code, pa.array(error, pa.int64())],
                    names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, f"vec_id long, label {kind}, code array<int>, error long"), books
