"""People whose names differ by typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftscore.functions.text import name_key


def _piece(length: Column, pieces: int, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the ``i``-th of even pieces of a name."""
    start = F.floor(length * i / pieces).cast("int")
    return start, F.floor(length * (i + 1) / pieces).cast("int") - start


def similar_names(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """``(reporter, name, edits)``: all pairs at most ``edits`` apart.

    ``left`` holds distinct ``reporter``, ``right`` distinct ``name``. A name
    is cut into one piece more than there are edits, so one piece at least
    survives them, moved by ``edits`` places at most. Names that share such a
    piece are compared exactly; no other pairs are formed.
    """
    pieces = edits + 1
    size = F.length("name")
    stored = F.array(*[F.struct(size.alias("size"), F.lit(i).alias("i"), F.substring("name", start + 1, length).alias("piece"))
                       for i in range(pieces) for start, length in [_piece(size, pieces, i)]])
    sought = []
    for more in range(-edits, edits + 1):
        size = F.length("reporter") + more
        for i in range(pieces):
            start, length = _piece(size, pieces, i)
            for moved in range(-edits, edits + 1):
                fits = (size > 0) & (start + moved >= 0) & (start + moved + length <= F.length("reporter"))
                sought.append(F.when(fits, F.struct(size.alias("size"), F.lit(i).alias("i"), F.substring(
                    "reporter", start + moved + 1, length).alias("piece"))))
    indexed = right.select("name", F.inline(stored))
    wanted = left.select("reporter", F.inline(F.array_distinct(F.array_compact(F.array(*sought)))))
    pairs = wanted.join(indexed, ["size", "i", "piece"]).select("reporter", "name").distinct()
    return pairs.withColumn("edits", F.levenshtein("reporter", "name")).where(F.col("edits") <= edits)


def reporter_name_match(findings: DataFrame, roster: DataFrame, edits: int = 2) -> DataFrame:
    """Reporter names and the rostered people whose names are at most
    ``edits`` typing errors away, with the number of findings concerned.

    Case and spacing don't count. For people rostered under several names the
    nearest is given, then the smallest. Names are compared once, however
    many findings or roster rows carry them.
    """
    reported = (findings.select(name_key("reporter").alias("reporter")).where("reporter <> ''")
                .groupBy("reporter").agg(F.count("*").alias("n_findings")))
    rostered = roster.select("person_id", name_key("name").alias("name")).where("name <> ''").distinct()
    near = similar_names(reported.select("reporter"), rostered.select("name").distinct(), edits)
    best = F.min(F.struct("edits", "name")).alias("best")
    return (near.join(rostered, "name").groupBy("reporter", "person_id").agg(best).join(reported, "reporter")
            .select("reporter", "person_id", "best.name", "best.edits", "n_findings"))
