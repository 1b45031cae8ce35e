"""A filter of fixed size for joins with few matches."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One megabyte, whatever the number of keys.
BITS = 1 << 23


def key_filter(keys: DataFrame) -> Broadcast[np.ndarray]:
    """One flag for each remainder of the long column ``key`` modulo ``BITS``.

    Rows whose flag is unset match no key and needn't be shuffled. With very
    many keys the filter lets more through; the join after it decides.
    """
    # Spark's bitmap functions count bits from 1.
    bits = keys.select((F.pmod("key", F.lit(BITS)) + 1).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    flags = np.zeros(BITS // 8, np.uint8)
    for row in parts:
        at = (row["part"] - 1) * len(row["bits"])
        flags[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(np.unpackbits(flags, bitorder="little"))
