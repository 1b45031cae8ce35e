"""Personal data in texts, and terms that give it away."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.documents import id_and_text
from shiftscore.llm.filters import BITS, key_filter
from shiftscore.session import cut_lineage

# Kinds in the order in which findings at the same place are listed.
KINDS = ("email", "ip", "card", "phone", "term")
# A run that can start an address is passed over as a whole where none follows,
# so that long runs take no more than linear time; group 1 tells addresses.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Words and codes, such as names or customer numbers. Those of two or three
# letters count if they have a capital or a digit, so that "and" is no name.
_TERM = re.compile(r"[^\W_]{2,}")
LONG_TERM = 4

# A term discloses an entity if it reveals this share of the entity's
# information content and occurs with it in so many different texts.
MIN_DISCLOSURE = 0.8
MIN_TEXTS = 3

_SPANS = "array<struct<start: long, rank: int, end: long>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _byte(digits: str) -> bool:
    """Whether a number is at most 255; it may have any number of zeros in front."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """``(start, rank, end)`` of e-mail addresses, IP addresses, card and
    phone numbers; ``rank`` is the place in ``KINDS``."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and all(map(_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode("utf-8", "surrogatepass")) - (1 << 63)


def _terms(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Terms outside personal data in lower case, with their places."""
    parts, at = [], 0
    for start, _, end in base:
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    for m in _TERM.finditer("".join(parts) + text[at:]):
        term = m[0].lower()
        if len(m[0]) >= LONG_TERM or term != m[0] or _DIGIT.search(term):
            yield term, m.start(), m.end()


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Personal data of each text: places, and hashes of what is mentioned with
    those of the terms in the same text."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            base = personal_data(text)
            values = {f"{rank}:" + (text[start:end].lower() if rank == 0 else "".join(_DIGIT.findall(text[start:end])))
                      for start, rank, end in base}
            terms = {term for term, _, _ in _terms(text, base)} if base else ()
            rows.append((doc_id, _hash(text), [{"start": s, "rank": r, "end": e} for s, r, e in base],
                         [_hash(v) for v in values], [_hash(t) for t in terms]))
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "base", "entities", "terms"]).astype({"doc_id": "Int64"})


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, documents)``: how many documents hold each of ``terms``.

    A filter of fixed size says which words can be among the terms, so that
    few others are shuffled; those that slip through join with nothing.
    """
    known = key_filter(terms.select(F.col("term").alias("key")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = known.value
        if not wanted.any():
            return
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch["text"]:
                words = {term for term, _, _ in _terms(text, personal_data(text))}
                hashed = np.fromiter(map(_hash, words), np.int64, len(words))
                found.append(hashed[wanted[hashed % BITS] > 0])
            terms, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"term": terms, "documents": counts})

    return (docs.select("text").mapInPandas(count, "term long, documents long")
            .groupBy("term").agg(F.sum("documents").alias("documents")).join(terms, "term"))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_id, text_key, start, end)`` of every occurrence of ``terms``."""
    known = key_filter(terms.select(F.col("term").alias("key")))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = known.value
        if not wanted.any():
            return
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for term, start, end in _terms(text, personal_data(text)):
                    if wanted[(key := _hash(term)) % BITS]:
                        rows.append((doc_id, _hash(text), key, start, end))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "term", "start", "end"]).astype({"doc_id": "Int64"})

    return docs.mapInPandas(find, "doc_id long, text_key long, term long, start long, end long").join(terms, "term", "left_semi")


def disclosing_terms(docs: DataFrame, mentions: DataFrame, n_docs: int) -> DataFrame:
    """``(entity, term, disclosure)`` for terms that reveal an entity.

    ``disclosure`` is the pointwise mutual information of term and entity
    over all documents, as a share of the entity's information content: 1 if
    the term occurs with the entity only, 0 if it says nothing about it.
    """
    named = mentions.select("text_key", "terms", F.explode("entities").alias("entity"))
    entities = (named.groupBy("entity", "text_key").agg(F.count("*").alias("documents"))
                .groupBy("entity").agg(F.count("*").alias("texts"), F.sum("documents").alias("mentioned"))
                .where(F.col("texts") >= MIN_TEXTS).select("entity", "mentioned"))
    near = named.join(entities, "entity", "left_semi").select("entity", "text_key", F.explode("terms").alias("term"))
    # Copies of a text are one piece of evidence, but count as documents.
    texts = near.groupBy("entity", "term", "text_key").agg(F.count("*").alias("documents"))
    joint = cut_lineage(texts.groupBy("entity", "term").agg(
        F.count("*").alias("texts"), F.sum("documents").alias("together")).where(F.col("texts") >= MIN_TEXTS))
    terms = _document_counts(docs, joint.select("term").distinct())
    shared = F.log(F.col("together") * float(n_docs) / F.col("mentioned") / F.col("documents"))
    content = F.log(F.lit(float(n_docs)) / F.col("mentioned"))
    return (joint.join(entities, "entity").join(terms, "term").where(F.col("mentioned") < n_docs)
            .select("entity", "term", (shared / content).alias("disclosure"))
            .where(F.col("disclosure") >= MIN_DISCLOSURE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, spans)``, with ``spans`` as ``array<struct<start,
    rank, end>>`` in order; one row per input row.

    Ranks name the ``KINDS``. ``term`` marks words that give an address or
    number away even when it is removed, as measured over the whole corpus,
    wherever they occur. Places are code points, ends exclusive. Null and
    empty texts have no spans.
    """
    docs = id_and_text(docs)
    mentions = cut_lineage(docs.mapInPandas(
        _mentions, f"doc_id long, text_key long, base {_SPANS}, "
                   "entities array<long>, terms array<long>"))
    flagged = cut_lineage(disclosing_terms(docs, mentions, mentions.count()).select("term").distinct())
    terms = (_occurrences(docs, flagged)
             .groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("rank"), "end")).alias("terms")))
    same = F.col("m.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("m.text_key") == F.col("t.text_key"))
    return mentions.drop("terms").alias("m").join(terms.alias("t"), same, "left").select(
        "m.doc_id", "m.text_key",
        F.array_sort(F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", "terms"))).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in angle
    brackets, and disclosing terms by ``<term>``.

    All columns and rows stay; texts without findings are unchanged, null
    ones included.
    """
    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for s in found:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"<{KINDS[s['rank']]}>"]
                at = max(at, s["end"])
            out.append("".join(parts) + text[at:])
        return pd.Series(out)

    @F.pandas_udf("long")
    def text_key(texts: pd.Series) -> pd.Series:
        return texts.map(_hash)

    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                        text_key(F.coalesce("text", F.lit(""))).alias("key"))
    same = F.col("id").eqNullSafe(found["doc_id"]) & (F.col("key") == found["text_key"])
    joined = keyed.join(found, same, "left").select("row", "spans")
    changed = replace(F.coalesce("row.text", F.lit("")), F.coalesce("spans", F.expr(f"CAST(array() AS {_SPANS})")))
    return joined.withColumn("changed", F.when(F.size("spans") > 0, changed).otherwise(F.col("row.text"))).select(
        *[F.col("changed").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
