"""Secrets in texts: known formats, and strings of high entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftscore.llm.documents import id_and_text

# Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "entropy")
# Either case includes letters beyond ASCII that are a case of one in it, such as
# the Kelvin sign of k.
ASSIGN = r"""(?iu)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Strings that look random and are harmless: placeholders and alphabets.
ALLOWED = (r"(?i)example|sample|placeholder|changeme|your[_-]|x{6,}|0123456789|abcdefghij"
           r"|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
WINDOW = 20
# Least entropy in bits per character of some window, by character class.
HEX_BITS, MIXED_BITS, LETTER_BITS = 3.0, 3.7, 4.1


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, text>>``,
    with starts in code points: what lies between the matches and the matches
    themselves are added up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, m: F.struct(
        F.length(gap).cast("long").alias("gap"), m.alias("text")))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.expr("CAST(array() AS array<struct<start: bigint, text: string>>)").alias("found"))
    placed = F.aggregate(steps, start, lambda s, m: F.struct(
        (s["at"] + m["gap"] + F.length(m["text"])).alias("at"),
        F.concat(s["found"], F.array(F.struct((s["at"] + m["gap"]).alias("start"), m["text"].alias("text")))).alias("found")),
        lambda s: s["found"])
    return F.when(text.rlike(pattern), placed).otherwise(start["found"])


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
        (m["start"] + F.length(m["text"])).alias("end")))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window``
    characters in a row (0 for shorter strings).

    The window moves one character at a time; only the counts of the
    characters that enter and leave it change, and with them the sum of
    n log n.
    """
    chars = F.split(text, "")
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    letters = F.array_distinct(chars)
    codes = F.transform(chars, lambda c: F.array_position(letters, c).cast("int"))
    start = F.struct(F.array_repeat(F.lit(0), F.size(letters)).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))

    def slide(s: Column, i: Column) -> Column:
        new = F.element_at(codes, i)
        old = F.when(i > window, F.element_at(codes, F.greatest(i - window, F.lit(1)))).otherwise(0)
        n_new = F.element_at(s["counts"], new)
        n_old = F.element_at(s["counts"], F.greatest(old, F.lit(1)))
        gain = F.element_at(terms, n_new + 2) - F.element_at(terms, n_new + 1)
        loss = F.when(old > 0, F.element_at(terms, n_old + 1) - F.element_at(terms, F.greatest(n_old, F.lit(1)))).otherwise(0.0)
        total = s["sum"] + F.when(new == old, 0.0).otherwise(gain - loss)
        counts = F.transform(s["counts"], lambda n, k: n + (k + 1 == new).cast("int") - (k + 1 == old).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(i >= window, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

    best = F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, slide,
                       lambda s: math.log2(window) - s["least"] / window)
    return F.when(F.length(text) >= window, best).otherwise(0.0)


def _is_random(text: Column) -> Column:
    """Whether some window reaches the entropy of its character class."""
    digits = text.rlike("[0-9]")
    least = (F.when(digits & text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
             .when(digits & text.rlike("[A-Za-z]"), MIXED_BITS).otherwise(LETTER_BITS))
    return ~text.rlike(ALLOWED) & (window_entropy(text) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)``, with ``secrets`` as ``array<struct<start, rank,
    kind, end>>`` in order of ``start`` and then kind; one row per input row.

    Known formats are ``assign`` (a value given to a password, token or key),
    ``access`` (cloud access keys) and ``hex`` (long hexadecimal strings);
    all of them are reported. ``entropy`` adds other strings that look random
    and aren't on the allow-list. Places are code points, ends exclusive. Null
    and empty texts have no secrets.
    """
    text = F.col("text")
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 2)) >= 6)
    known = F.concat(_spans(assigned, "assign"), _spans(_matches(text, ACCESS), "access"),
                     _spans(_matches(text, HEX), "hex"))
    found = id_and_text(docs).select("doc_id", known.alias("known"), _matches(text, CANDIDATE).alias("candidates"))
    fresh = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (
        k["start"] < c["start"] + F.length(c["text"])) & (c["start"] < k["end"])) & _is_random(c["text"]))
    return found.select("doc_id", F.array_sort(F.concat("known", _spans(fresh, "entropy"))).alias("secrets"))
