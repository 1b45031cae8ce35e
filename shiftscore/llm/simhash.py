"""Near-duplicate documents by SimHash and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.components import connected_components
from shiftscore.llm.documents import id_and_text
from shiftscore.session import cut_lineage

SHINGLE_SEED = 42
# Hashes unpacked to bits at a time, so a very long text needs little memory.
_BLOCK = 1 << 16


def shingle_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; repeated shingles count each time. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    A bit is set when more than half of the shingle hashes (XXH64) set it.
    """
    # bytes.lower() and bytes.split() touch exactly A-Z and ASCII white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SHINGLE_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest, seed = xxhash.xxh64_intdigest, SHINGLE_SEED
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())),
        np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


# A segment value shared by more fingerprints than this is searched by whole
# fingerprints instead, so that no bucket is compared pair by pair.
CROWD = 256


def _segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of the segments to search.

    With two segments, fingerprints within two bits of each other differ by
    one bit at most in the first or not at all in the second.
    """
    first = 1 if max_bits == 2 else 0
    return [(32, 32, first), (0, 32, 0)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints at most ``max_bits`` (0 to 2)
    apart, enough to connect all that belong together.

    ``prints`` has one row per distinct fingerprint (long ``fp``). Each
    fingerprint looks up the Hamming ball around its segments in a table of
    segment values, and matches are verified on all 64 bits. Only bits that
    are 0 are flipped: of two segments one bit apart, one finds the other.
    Where a segment value is crowded, fingerprints meet in the strings one
    bit away from them: two of them share one exactly if they are at most
    two bits apart.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    segments = _segments(max_bits)
    value = {s: f"(shiftrightunsigned(fp, {shift}) & {(1 << width) - 1}L)"
             for s, (shift, width, _) in enumerate(segments)}
    table = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.expr(v).alias("value")) for s, v in value.items()])).alias("k")
    ).select("fp", "k.segment", "k.value")
    balls = []
    for s, (_, width, radius) in enumerate(segments):
        ball = f"array({value[s]})"
        if radius:
            ball = (f"concat({ball}, filter(transform(sequence(0, {width - 1}), "
                    f"i -> {value[s]} | shiftleft(1L, i)), v -> v <> {value[s]}))")
        balls.append(f"transform({ball}, v -> struct({s} AS segment, v AS value))")
    probes = (prints.select("fp", F.explode(F.expr(f"concat({', '.join(balls)})")).alias("k"))
              .select(F.col("fp").alias("probe"), "k.segment", "k.value"))
    keys = ["segment", "value"]
    crowded = table.groupBy(*keys).count().where(F.col("count") > CROWD).drop("count")
    found = (probes.join(crowded, keys, "left_anti").join(table, keys)
             .where(F.expr(f"probe <> fp AND bit_count(probe ^ fp) <= {max_bits}"))
             .select(F.col("probe").alias("a"), F.col("fp").alias("b")))
    # A link of one bit joins a fingerprint with a string that is itself one.
    near = "concat(array(probe), transform(sequence(0, 63), i -> probe ^ shiftleft(1L, i)))"
    met = (probes.join(crowded, keys, "left_semi").select("probe").distinct()
           .select("probe", F.explode(F.expr(near)).alias("point")))
    if max_bits == 2:
        hub = met.groupBy("point").agg(F.min("probe").alias("b"))
    else:
        hub = prints.select(F.col("fp").alias("point"), F.col("fp").alias("b"))
        met = met if max_bits == 1 else met.where("point = probe")
    meeting = met.join(hub, "point").where("probe <> b").select(F.col("probe").alias("a"), "b")
    return found.unionByName(meeting)


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Fingerprints (long) at most ``max_bits`` apart are linked; ``component_id``
    is the smallest ``doc_id`` among all documents reachable by links. Equal
    fingerprints are handled once, however many documents share them. Null
    texts count as empty; empty texts share fingerprint 0; repeated rows stay.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((shingle_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    prints = cut_lineage(id_and_text(docs).select("doc_id", fingerprint("text").alias("fp")))
    classes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("class_id")))
    links = fingerprint_links(classes.select("fp"), max_bits)
    ends = [classes.select(F.col("fp").alias(x), F.col("class_id").alias(f"{x}_id")) for x in "ab"]
    named = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    found = connected_components(named)
    reached = classes.join(found, F.col("class_id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "class_id").alias("component_id"))
    return prints.join(reached, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
