"""Near-duplicate embeddings by p-stable hashing and exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.blocks import (BLOCK_KEYS, PAIRS_AT_ONCE, bucket_blocks, deal_blocks,
                                   index_pairs, spanning_links, whole_groups)
from shiftscore.llm.components import connected_components
from shiftscore.session import cut_lineage

# Width of a hash cell, for vectors of length 1.
CELL = 2.0
# Share of the links at exactly the least cosine that the tables must find;
# closer pairs are found more surely.
RECALL = 0.99
# Hash tables whose buckets are shuffled at a time.
TABLES_A_PASS = 8


def _same_cell(distance: float) -> float:
    """Chance that two vectors this far apart share a cell of one projection."""
    x = CELL / distance
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def table_plan(n_vectors: int, min_cosine: float) -> tuple[int, int]:
    """(projections per table, tables) for a collection of this size.

    Unrelated vectors are about a right angle apart. With more of them, more
    projections keep the number of chance meetings in a bucket level, and more
    tables keep the recall.
    """
    near, far = _same_cell(math.sqrt(2 * (1 - min_cosine)) or 1e-9), _same_cell(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(n_vectors, 1) / 8) / -math.log(far)))
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - near ** projections))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Double-precision vectors of norm 1, shorter ones filled up with zeros;
    scaled first, so that squares neither overflow nor vanish."""
    sizes = vectors.map(len).to_numpy()
    x = np.zeros((len(sizes), sizes.max()))
    x[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(vectors.to_numpy())
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _linker(min_cosine: float):
    """Compares the vectors that share a block, once per pair: a pair that
    also met in an earlier table was counted there."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, BLOCK_KEYS):
            sizes = np.diff(bounds)
            if (sizes < 2).all():
                continue
            keep = np.repeat(sizes > 1, sizes)
            rows, sizes = rows[keep], sizes[sizes > 1]
            ends = np.cumsum(sizes)
            x, ids = _unit(rows["vector"]), rows["id"].to_numpy(np.int64)
            copies, table = rows["copies"].to_numpy(np.int64), rows["table"].to_numpy(np.int64)
            own, left, right = (rows[c].to_numpy() for c in ("own", "left", "right"))
            met, lengths = np.stack(rows["buckets"].to_numpy()), rows["vector"].map(len).to_numpy()
            near_i, near_j = [], []
            waiting, count = [], 0

            def check() -> None:
                i, j = (np.concatenate(w) for w in zip(*waiting))
                near = (lengths[i] == lengths[j]) & (np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine)
                i, j = i[near], j[near]
                earlier = (met[i] == met[j]) & (np.arange(met.shape[1]) < table[i][:, None])
                fresh = ~earlier.any(axis=1)
                near_i.append(i[fresh])
                near_j.append(j[fresh])

            for first, last in zip(ends - sizes, ends):
                for pair in index_pairs(first, last, own, left, right):
                    waiting.append(pair)
                    count += len(pair[0])
                    if count >= PAIRS_AT_ONCE:
                        check()
                        waiting, count = [], 0
            if waiting:
                check()
            if not near_i:
                continue
            i, j = np.concatenate(near_i), np.concatenate(near_j)
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            moved, low = spanning_links(i, j, len(ids))
            to = ids.copy()
            to[moved] = ids[low]
            some = links > 0
            yield pd.DataFrame({"a": ids[some], "b": to[some], "links": links[some].astype(np.int64)})
    return link


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float, seed: int = 5) -> DataFrame:
    """``(vec_id, n_links, component_id)``, one row per input row.

    Vectors are linked where their cosine, in double precision, is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest ``vec_id`` reachable by links. Quantised
    random projections put vectors into buckets of several tables, and those
    that share a bucket are compared exactly. Equal vectors are compared once
    and counted as often as they occur; buckets with very many vectors are
    compared block by block in as many tasks. Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(parts, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          usable.alias("usable"))
    # Adding 0 turns -0.0 into 0.0, so that equal vectors hash alike.
    key = F.sha2(F.concat_ws(",", F.transform("vector", lambda v: (v.cast("double") + F.lit(0.0)).cast("string"))), 256)
    keyed = cut_lineage(rows.select("vec_id", F.when(F.col("usable"), key).alias("key"),
                                    F.when(F.col("usable"), F.col("vector")).alias("vector")))
    classes = cut_lineage(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .where("id is not null"))
    n_projections, n_tables = table_plan(classes.count(), min_cosine)

    @F.pandas_udf("array<long>")
    def buckets(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column))
        for size, group in column.groupby(column.map(len)):
            rng = np.random.default_rng([seed, size])
            lines = rng.standard_normal((size, n_tables * n_projections))
            shifts = rng.uniform(0, CELL, n_tables * n_projections)
            odd = rng.integers(0, 1 << 62, (n_tables, n_projections)) * 2 + 1
            cells = np.floor((_unit(group) @ lines + shifts) / CELL).astype(np.int64)
            cells = cells.reshape(-1, n_tables, n_projections) + (1 << 20)
            hashed = (cells * odd).sum(axis=2) ^ size
            for row, value in zip(group.index, hashed):
                out[row] = value
        return out

    hashed = cut_lineage(classes.select("id", "copies", "vector", buckets("vector").alias("buckets")))
    found = None
    for first in range(0, n_tables, TABLES_A_PASS):
        tables = F.sequence(F.lit(first), F.lit(min(first + TABLES_A_PASS, n_tables) - 1))
        entries = (hashed.withColumn("table", F.explode(tables))
                   .withColumn("bucket", F.element_at("buckets", F.col("table") + 1)))
        linked = cut_lineage(deal_blocks(entries.join(bucket_blocks(entries), ["table", "bucket"]))
                             .mapInPandas(_linker(min_cosine), "a long, b long, links long"))
        found = linked if found is None else found.unionByName(linked)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    component = connected_components(found.select("a", "b"))
    classes = (classes.drop("vector").join(counts, "id", "left")
               .join(component, F.col("id") == F.col("node"), "left")
               .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return keyed.drop("vector").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
