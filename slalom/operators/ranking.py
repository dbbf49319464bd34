"""Exact ranks inside buckets that may be very large.

``row_number() OVER (PARTITION BY bucket ORDER BY ...)`` sends a whole bucket to
one task.  Lesson data is skewed (one school party, one file or one program can
hold a large share of all rows), so :func:`rank_within` first measures the
largest bucket.  Buckets below ``split_threshold`` use the plain window.  Above
it, rows are range-partitioned on (bucket, order), which splits a hot bucket
over many tasks in sort order; each range is ranked locally, per-range counts
give exact offsets, and the offsets are added back.  Both paths give the same
ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Buckets larger than this many rows are ranked by the split path.
DEFAULT_SPLIT_THRESHOLD = 2_000_000


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def largest_bucket(df: DataFrame, partition_by: list[str]) -> int:
    """Row count of the largest bucket (one small aggregate)."""
    if not partition_by:
        return df.count()
    row = df.groupBy(*partition_by).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0)


def rank_within(df: DataFrame, partition_by: list[str], order_by: list, out: str = "rn",
                split_threshold: int | None = DEFAULT_SPLIT_THRESHOLD,
                num_ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based row number of each row within its bucket.

    ``order_by`` must make the order total (end it with a unique column) so the
    result is repeatable.  ``split_threshold=None`` always takes the plain window;
    0 always takes the split path.
    """
    order = _cols(order_by)
    if split_threshold is None or (split_threshold > 0 and
                                   largest_bucket(df, partition_by) <= split_threshold):
        w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by \
            else Window.orderBy(*order)
        return df.withColumn(out, F.row_number().over(w))
    return _rank_split(df, partition_by, order, out, num_ranges)


def _rank_split(df: DataFrame, partition_by: list[str], order: list[Column], out: str,
                num_ranges: int | None) -> DataFrame:
    spark = df.sparkSession
    n = num_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort_keys = [F.col(c).asc_nulls_first() for c in partition_by] + order
    # Materialise the range assignment once so every later use sees the same ranges.
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *sort_keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    keys = ["_range"] + list(partition_by)
    local_w = Window.partitionBy(*keys).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1) if partition_by else \
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n")
    renamed = offsets
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_o_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_o_{k}"))
        cond = term if cond is None else cond & term
    joined = local.join(renamed, cond, "inner").drop(*[f"_o_{k}" for k in keys])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_range", "_local", "_offset")


def chunk_number(rank_col: str, k) -> Column:
    """Group number of a 1-based rank when a bucket is cut every ``k`` rows."""
    return (F.floor((F.col(rank_col) - 1) / F.lit(k)) + 1).cast("int")
