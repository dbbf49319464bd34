"""Headed CSV booking exports read as all-text rows, keeping file and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_ws
from ..tables import REPORT_COLUMNS

BOM = "﻿"
MAX_COLUMNS = 100


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_roster_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a folder (or glob) of CSV exports by the header names of each file.

    Files may have their columns in any order, lack some (null) or hold further
    ones (left out).  Every column is text (so ``1001.0`` and leading zeros
    survive), a byte-order mark before the header is ignored, quoted fields may hold
    commas, quotes and line breaks, and empty fields are null.  ``multiLine`` keeps
    each file in one task in file order, which gives ``row_in_file``.
    """
    cols = columns or REPORT_COLUMNS
    places = [f"c{i}" for i in range(MAX_COLUMNS)]
    raw = (spark.read.option("header", False).option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").option("mode", "PERMISSIVE").schema(text_schema(places)).csv(path))
    # Cells after a line's last value are left out, as most lines are far shorter than the widest allowed.
    width = F.coalesce(F.greatest(*[F.when(F.col(c).isNotNull(), i) for i, c in enumerate(places, 1)]), F.lit(0))
    in_file = Window.partitionBy("source_file").orderBy("_read_order")
    lines = raw.select(F.col("_metadata.file_path").alias("source_file"),
                       F.monotonically_increasing_id().alias("_read_order"),
                       F.slice(F.array(*places), F.lit(1), width).alias("cells")) \
        .withColumn("line", F.row_number().over(in_file))
    names = F.transform("cells", lambda c: strip_ws(F.regexp_replace(c, f"^{BOM}", "")))
    rows = lines.withColumn("header", F.first(F.when(F.col("line") == 1, names)).over(in_file)).filter("line > 1")
    return rows.select("source_file", (F.col("line") - 1).cast("bigint").alias("row_in_file"),
                       *[F.get("cells", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in cols])
