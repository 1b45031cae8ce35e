"""Scores for outsiders, without the people behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftscore.operators.roster import layer_number
from shiftscore.operators.scoring import INDICATORS

# Least people of a week who share department and tier where these are named.
MIN_PEOPLE = 5
_BLOCK_BYTES = 64


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in hex. Without the secret it can't be worked out
    from a known text."""
    import hashlib
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret).ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def anonymous_scores(card: DataFrame, secret: bytes, min_people: int = MIN_PEOPLE) -> DataFrame:
    """Scorecard rows with a pseudonym for the person and without IDs, names,
    job titles and blocks.

    A pseudonym is the same wherever the person and the secret are. The
    department is given only where at least ``min_people`` people share it and
    the tier in that week.
    """
    card = card.withColumn("layer_num", layer_number("layer")) if "layer_num" not in card.columns else card
    group = ["week_key", "department", "layer_num"]
    crowds = (card.groupBy(*group).agg(F.count_distinct("person_id").alias("people")).where(F.col("people") >= min_people)
              .select(*[F.col(c).alias(f"_{c}") for c in group]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return card.join(crowds, same, "left").select(
        keyed_digest(F.col("person_id"), secret).alias("pseudonym"), "week_key", F.col("_department").alias("department"),
        "layer_num", "total_ach", *[f"{name}_ach" for name in INDICATORS])
