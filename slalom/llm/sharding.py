"""Shards of bounded size by extendible hashing.

A document's shard is the leading bits of its hash.  All documents begin in one bucket; a bucket above the
byte limit, and only that, splits on its next bit, until every shard fits.  The directory lists the final
prefixes.  Each pass looks at the next eight bits of the open buckets from one small aggregate.

The hash covers id and text.  A text larger than the limit, or rows that repeat one document, cannot be split;
they make a shard of their own that is larger than the limit.  A null text has no bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import saved, text_of, whole_row

STEP = 8


def _prefix(bits: int):
    """The first ``bits`` bits of the hash, as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(hashed: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """For each pass, its number of bits and the cells ``cell, depth, shard_bytes`` that it settled."""
    found, rows, bits = [], hashed, 0
    while True:
        cells = rows.groupBy(_prefix(bits + STEP).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        # The size of every bucket that holds a cell, from the open bucket down to the cell itself.
        levels = cells.select("cell", "bytes", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(STEP))).alias("up")) \
            .withColumn("bucket", F.expr("shiftright(cell, up)"))
        sizes = levels.groupBy("up", "bucket").agg(
            F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))
        settled = levels.select("cell", "up", "bucket").join(sizes, ["up", "bucket"]).groupBy("cell") \
            .agg(F.max(F.when(fits, F.struct("up", "shard_bytes"))).alias("best"))
        settled = saved(settled.select("cell", (F.lit(bits + STEP) - F.col("best.up")).alias("depth"),
                                       F.col("best.shard_bytes").alias("shard_bytes")), "shard-directory")
        bits += STEP
        found.append((bits, settled.filter(F.col("depth").isNotNull())))
        open_cells = settled.filter(F.col("depth").isNull()).select("cell")
        if bits == 64 or open_cells.isEmpty():
            return found
        rows = rows.withColumn("cell", _prefix(bits)).join(open_cells, "cell", "left_semi").drop("cell")


def _assign(rows: DataFrame, directory: list[tuple[int, DataFrame]]) -> DataFrame:
    for bits, cells in directory:
        rows = rows.withColumn("cell", _prefix(bits)).join(
            cells.select("cell", F.struct("depth", "shard_bytes").alias(f"at_{bits}")), "cell", "left").drop("cell")
    return rows.withColumn("at", F.coalesce(*[F.col(f"at_{bits}") for bits, _ in directory])) \
        .withColumn("shard", F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.col("at.depth")))


def _hashed(docs: DataFrame, id_col: str, text_col: str, *more) -> DataFrame:
    return docs.select(F.xxhash64(F.col(id_col), text_of(text_col)).alias("hash"),
                       F.octet_length(text_of(text_col)).cast("long").alias("bytes"), *more)


def assign_shards(docs: DataFrame, limit: int = 64 << 20, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, bytes, shard, shard_bytes``; the shard's name is its hash prefix in bits.

    One shard that holds everything has the empty name.
    """
    hashed = saved(_hashed(docs, id_col, text_col, F.col(id_col).alias("doc_id")), "shard-hashes")
    return _assign(hashed, _directory(hashed, limit)).select("doc_id", "bytes", "shard", "at.shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the documents as Parquet, one folder ``shard=b<bits>`` for each shard; the path must be new.

    Where the documents have a column ``shard`` of their own, the folders' name gets an underscore at its end.
    """
    directory = _directory(saved(_hashed(docs, id_col, text_col), "shard-hashes"), limit)
    rows = _assign(_hashed(docs, id_col, text_col, whole_row(docs).alias("row")), directory)
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    rows.select(F.concat(F.lit("b"), "shard").alias(name), "row.*").repartition(name).write.partitionBy(name).parquet(path)
