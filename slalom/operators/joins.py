"""Join helper for lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a large table to a lookup table.

    Spark compares the lookup side's size in bytes with its broadcast threshold, before and while the query
    runs.  A larger lookup side is shuffled, and adaptive execution splits partitions with a hot key.
    """
    return big.join(small, on, how)
