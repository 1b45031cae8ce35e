"""Ranked search: the best documents for each of a set of items.

The index is split by term. Terms are owned by stages, rare terms first, and
the items travel through the stages in bundles: a bundle holds an item's terms
and its accumulators, the scores so far of documents in one slice of the
collection. At each stage it meets the postings of that stage's terms and adds
their contributions. Documents that can no longer reach the best of their
slice leave the bundle, which loses nothing and keeps it small when the
frequent terms come.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.llm.filters import BITS, key_filter
from shiftscore.session import cut_lineage

# Share of the documents that hold a term, up to which each stage owns it.
STAGES = (0.001, 0.02, 0.2, 1.0)
# Documents in a slice of the collection, and items searched for together.
SLICE = 8192
ITEMS = 1024
# Terms whose place in the filter a task remembers.
REMEMBERED = 1 << 20
# Stands for documents without an id, which rank behind equal ones.
NO_ID = (1 << 63) - 1

# An item's terms, as its bundles hold them.
TERMS = pa.list_(pa.struct({"term": pa.int64(), "stage": pa.int32(), "weight": pa.int64(), "most": pa.int64()}))

# Terms are runs of letters and digits; every character beyond ASCII counts as
# a letter. In UTF-8 those are the bytes from 128, so bytes can be mapped.
_LOWER = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z as a-z, as UTF-8."""
    return (text or "").encode().translate(_LOWER).split()


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)`` without repeats."""
    @F.pandas_udf("array<string>")
    def terms(texts):
        return texts.map(lambda t: sorted({term.decode() for term in text_terms(t)}))

    return items.select("item_id", F.explode(terms("text")).alias("term")).distinct()


def _index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc, id, n, terms, times)`` per document: how many terms it has, and
    how often it holds those that may be in ``terms``."""
    wanted = key_filter(terms.select(F.xxhash64("term").alias("key")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, known = wanted.value, {}
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                held = Counter(text_terms(text.as_py()))
                sizes.append(held.total())
                for term, n in held.items():
                    use = known.get(term)
                    if use is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        use = known[term] = bool(flags[xxhash.xxh64_intdigest(term, 42) % BITS])
                    if use:
                        found.append(term)
                        times.append(n)
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(found, pa.binary()).cast(pa.string())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], names=["doc", "id", "n", "terms", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("doc"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    return cut_lineage(rows.mapInArrow(count, "doc long, id long, n long, terms array<string>, times array<long>"))


def _stage(stage: int, best: int):
    """Adds one stage's contributions to the bundles of a slice."""
    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        term, doc, ids, impact = (postings[c].to_numpy() for c in ("term", "doc", "id", "impact"))
        order = np.argsort(term, kind="stable")
        starts = np.flatnonzero(np.r_[True, term[order][1:] != term[order][:-1]]) if len(term) else np.zeros(0, int)
        lists = dict(zip(term[order][starts].tolist(), np.split(order, starts[1:])))
        held = [bundles[c].combine_chunks() for c in ("docs", "ids", "scores")]
        every, places = np.unique(np.concatenate([doc, held[0].flatten().to_numpy()]), return_inverse=True)
        own, carried = places[:len(doc)], places[len(doc):]
        id_of = np.zeros(len(every), np.int64)
        id_of[own], id_of[carried] = ids, held[1].flatten().to_numpy()
        old, bounds = held[2].flatten().to_numpy(), np.r_[0, np.cumsum(np.diff(held[0].offsets.to_numpy()))]
        docs, scores, ends = [], [], [0]
        for i, terms in enumerate(bundles["terms"].to_pylist()):
            score = np.zeros(len(every), np.int64)
            score[carried[bounds[i]:bounds[i + 1]]] = old[bounds[i]:bounds[i + 1]]
            for t in terms:
                if t["stage"] == stage and t["term"] in lists:
                    rows = lists[t["term"]]
                    score[own[rows]] += t["weight"] * impact[rows]
            rest = sum(t["most"] for t in terms if t["stage"] > stage)
            found = np.flatnonzero(score)
            if len(found) > best:
                # The last of the best so far can only rise.
                found = found[score[found] + rest >= np.partition(score[found], -best)[-best]]
            if rest == 0:
                found = found[np.lexsort((id_of[found], -score[found]))][:best]
            docs.append(found)
            scores.append(score[found])
            ends.append(ends[-1] + len(found))
        found, offsets = np.concatenate(docs) if docs else np.zeros(0, int), pa.array(ends, pa.int32())
        values = (every[found], id_of[found], np.concatenate(scores) if docs else np.zeros(0, np.int64))
        for name, column in zip(("docs", "ids", "scores"), values):
            at = bundles.schema.get_field_index(name)
            bundles = bundles.set_column(at, name, pa.ListArray.from_arrays(offsets, pa.array(column, pa.int64())))
        return bundles.set_column(bundles.schema.get_field_index("terms"), "terms", bundles["terms"].cast(TERMS))
    return visit


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each item's ``best`` documents.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``. Rare terms weigh more, repeats count less and less, and long
    documents need more of them; all contributions are whole numbers. Only
    documents with a score above 0 are listed, equal scores by ascending id.

    Null and empty texts have no terms. Items that share an id are one item
    with the terms of all; documents that share an id are ranked apart, and
    those without one come last among equal scores. The frequencies cover all
    documents, and every document is scored.
    """
    wanted = cut_lineage(_item_terms(items))
    index = _index(docs, wanted.select("term").distinct())
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms"), F.count("*").alias("rows")).first()
    n_docs, n_terms, slices = total["docs"], total["terms"] or 1, max(1, -(-total["rows"] // SLICE))
    long = F.lit(10) + F.expr(f"({90 * n_docs}L * n) div {max(n_terms, 1)}L")
    postings = (index.select("doc", "id", long.alias("length"), F.explode(F.arrays_zip("terms", "times")).alias("t"))
                .select("doc", "id", F.col("t.terms").alias("word"),
                        F.expr("(1000000000L * t.times) div (1000L * t.times + 8L * length)").alias("impact")))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("held") + 1))).cast("long")
    share, stage = F.col("held") / F.lit(float(max(n_docs, 1))), F.lit(len(STAGES) - 1)
    for i, most in reversed(list(enumerate(STAGES[:-1]))):
        stage = F.when(share <= most, i).otherwise(stage)
    known = cut_lineage(postings.groupBy("word").agg(F.count("*").alias("held"), F.max("impact").alias("impact"))
                        .join(wanted.select(F.col("term").alias("word")).distinct(), "word", "left_semi")
                        .select("word", F.xxhash64("word").alias("term"), stage.alias("stage"), weight.alias("weight"),
                                (weight * F.col("impact")).alias("most")))

    blocks = max(1, -(-wanted.select("item_id").distinct().count() // ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    used = wanted.select(F.col("term").alias("word"), "item_id", block.alias("block")).join(known, "word")
    empty = F.array().cast("array<long>")
    bundles = (used.groupBy("block", "item_id").agg(F.collect_list(F.struct("term", "stage", "weight", "most")).alias("terms"))
               .select("block", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "item_id", "terms",
                       empty.alias("docs"), empty.alias("ids"), empty.alias("scores")))
    kind = dict(wanted.dtypes)["item_id"]
    schema = (f"block int, slice int, item_id {kind}, terms array<struct<term: long, stage: int, weight: long, most: long>>, "
              "docs array<long>, ids array<long>, scores array<long>")
    places = used.select("word", "term", "stage", "block").distinct().toDF("word", "term", "stage", "block")
    owned = postings.join(places, "word").select(
        "block", F.pmod(F.xxhash64("doc"), F.lit(slices)).cast("int").alias("slice"), "stage", "term", "doc", "id", "impact")
    for i in range(len(STAGES)):
        bundles = (bundles.groupBy("block", "slice").cogroup(owned.where(F.col("stage") == i).drop("stage").groupBy("block", "slice"))
                   .applyInArrow(_stage(i, best), schema))
    found = bundles.select("item_id", F.explode(F.arrays_zip("ids", "scores")).alias("d")).select(
        "item_id", F.col("d.ids").alias("id"), F.col("d.scores").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score"))
