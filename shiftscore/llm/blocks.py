"""Comparing the members of buckets in blocks of bounded size.

A bucket with more than ``BLOCK`` members is split into blocks, and each pair
of blocks is compared on its own, so that no task has to hold a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048
PAIRS_AT_ONCE = 1 << 16
BLOCK_KEYS = ["table", "bucket", "left", "right"]


def bucket_blocks(entries: DataFrame) -> DataFrame:
    """``(table, bucket, blocks)`` for buckets with two members or more."""
    return (entries.groupBy("table", "bucket").count().where("count > 1")
            .select("table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))


def deal_blocks(entries: DataFrame) -> DataFrame:
    """Give each entry (with ``id`` and its bucket's ``blocks``) to all pairs
    of blocks that its own block is in, sorted so that these lie together."""
    dealt = (entries.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
             .drop("blocks", "other"))
    return dealt.repartition(*BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by ``keys`` in chunks that hold whole groups, with the
    bounds of the groups."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        bounds = np.flatnonzero(new)
        rest = batch.iloc[bounds[-1]:]
        if len(bounds) > 1:
            yield batch.iloc[:bounds[-1]], bounds
    if rest is not None:
        yield rest.reset_index(drop=True), np.array([0, len(rest)])


def index_pairs(first: int, last: int, own: np.ndarray, left: np.ndarray,
                right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the group from ``first`` to ``last`` (exclusive): all,
    or those between two blocks of a larger bucket."""
    a = np.arange(first, last)
    if left[first] != right[first]:
        side = own[first:last] == right[first]
        a, b = a[~side], a[side]
        step = max(1, PAIRS_AT_ONCE // max(len(b), 1))
        for at in range(0, len(a), step):
            yield np.repeat(a[at:at + step], len(b)), np.tile(b, len(a[at:at + step]))
        return
    at = 0
    while at < len(a) - 1:
        rows = max(1, PAIRS_AT_ONCE // (len(a) - at))
        i, j = np.meshgrid(np.arange(at, min(at + rows, len(a))), np.arange(at, len(a)), indexing="ij")
        keep = i < j
        yield a[i[keep]], a[j[keep]]
        at += rows


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the smallest node they reach; one each at most."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == low).all():
            moved = np.flatnonzero(low != np.arange(n))
            return moved, low[moved]
        low = new
