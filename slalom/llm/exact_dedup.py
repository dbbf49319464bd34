"""Exact duplicates: equal texts grouped by a 128-bit hash and by their bytes.

Texts are equal when they are the same after each run of white space became one space.  The grouping
key is the hash followed by the text itself: the hash spreads the groups, the key comparison looks at
the bytes, so two texts with one hash stay apart.  Counts and smallest ids are combined before the
shuffle, so a text that fills a third of the corpus sends one row per task.

A null text is an empty text.  A null id is larger than all others.  Rows that repeat both id and text
are copies of one document: ``label_copies`` marks them alike, ``drop_copies`` returns one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import WHITE, text_of, whole_row


def normal_text(column: str) -> Column:
    return F.regexp_replace(text_of(column), WHITE, " ")


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normal_text(text_col).alias("text")) \
        .withColumn("hash", F.md5("text"))
    groups = texts.groupBy("hash", "text") \
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")) \
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    # Two texts with one 128-bit hash are separate groups; the second digest tells their rows apart.
    return texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")) \
        .join(groups, ["hash", "text_sha256"]) \
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies: of equal texts, the row with the smallest id stays, unchanged."""
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    rows = docs.select(F.md5(normal_text(text_col)).alias("hash"), normal_text(text_col).alias("text"),
                       F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(*hashable)).alias("order"),
                       whole_row(docs).alias("row"))
    return rows.groupBy("hash", "text").agg(F.min_by("row", "order").alias("row")).select("row.*")
