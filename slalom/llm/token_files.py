"""Token counts of the documents in flat token files.

A flat file is a run of fixed-size token ids with a separator id after each document and no index.  Files are
cut into blocks of equal size, blocks are searched for separators in parallel with numpy, and a prefix scan over
the blocks' last separators gives the documents that cross block boundaries their true start.

Paths are anything that both Spark and ``pyarrow.fs`` open (local and HDFS paths, S3, GCS).  Tokens after a
file's last separator are a document too.  An empty file has no documents, two separators in a row enclose an
empty one.  A file whose size is not a whole number of tokens is refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .columns import saved

BLOCK_TOKENS = 1 << 21


def _separators(separator: int, dtype: str, block_tokens: int):
    """Find the ends of documents in blocks ``path, length, block``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = np.dtype(dtype).itemsize
        for blocks in batches:
            for path, length, block in zip(blocks["path"], blocks["length"], blocks["block"]):
                if length % size:
                    raise ValueError(f"{path} has {length} bytes, which is no whole number of {dtype} tokens")
                store, name = fs.FileSystem.from_uri(path)
                first = block * block_tokens
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(block_tokens * size, first * size), dtype)
                ends = first + np.flatnonzero(tokens == separator)
                if (first + len(tokens)) * size == length and tokens[-1] != separator:
                    ends = np.append(ends, first + len(tokens))
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends]})

    return scan


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path, document`` (from 0 in its file), ``start, n_tokens``, without separators."""
    size = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / (block_tokens * size)))).alias("block"))
    found = saved(blocks.repartition("path", "block").mapInPandas(
        _separators(separator, dtype, block_tokens), "path string, block long, ends array<long>")
        .filter(F.size("ends") > 0), "token-separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("path", "block", F.element_at("ends", -1).alias("last"), F.size("ends").alias("n")).select(
        "path", "block", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("start"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
    ends = found.join(before, ["path", "block"]).select(
        "path", "documents", "start", "ends", F.posexplode("ends").alias("place", "end"))
    start = F.when(F.col("place") == 0, F.col("start")).otherwise(F.get("ends", F.col("place") - 1) + 1)
    return ends.select("path", (F.col("documents") + F.col("place")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"))
