"""What became of each delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftscore.operators.exports import member_layout
from shiftscore.sources.archives import route_dataset

PLACE = ["archive", "member"]


def delivery_receipts(members: DataFrame, records: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per CSV member, and per archive without a readable one.

    ``members`` come from ``unpacked_members``, ``records`` are their decoded
    records and ``changes`` the rows they bring into staging. ``status`` names
    the first fault: ``bad_archive``, ``no_csv``, ``bad_member``,
    ``no_dialect`` or ``no_key`` (the dataset's key column is missing), else
    ``loaded``. ``n_rows`` counts data records, ``n_loaded`` distinct keys.
    """
    read = records.groupBy(*PLACE).agg(
        F.count_if(F.col("row_ord") > 0).alias("n_rows"), F.bool_or(F.col("header").isNotNull()).alias("readable"))
    keyed = member_layout(records).select(*PLACE, (F.col("_pos_key") > 0).alias("keyed"))
    loaded = changes.groupBy(*PLACE, "record_key").agg(F.lit(1)).groupBy(*PLACE).agg(F.count("*").alias("n_loaded"))
    status = F.coalesce(F.col("fault"), F.when(~F.coalesce("readable", F.lit(False)), "no_dialect"),
                        F.when(~F.coalesce("keyed", F.lit(False)), "no_key"), F.lit("loaded"))
    zero = F.lit(0).cast("long")
    return (members.select(*PLACE, "fault").join(read, PLACE, "left").join(keyed, PLACE, "left").join(loaded, PLACE, "left")
            .select(*PLACE, route_dataset("archive").alias("dataset"), status.alias("status"),
                    F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_loaded", zero).alias("n_loaded")))
