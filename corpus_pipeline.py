"""From raw documents to token ids: drop toxic texts, exact copies and near copies, mix the sources, encode.

Every stage takes ``(spark, docs, base)`` and works on all documents that the stage before it kept.  ``base`` is the
folder of tables; the toxicity stage reads its labels there.  All stages but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slalom.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from slalom.llm.columns import saved, text_of
from slalom.session import ship_package
from slalom.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    ship_package(spark)
    return toxicity.drop_toxic(docs, read_table(spark, base, "labels"), queries.TOXICITY_CHAIN)


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    ship_package(spark)
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """A document that the mix takes several times is several rows."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids``, and whether the ids decode to the text again."""
    ship_package(spark)
    rows = docs.select("doc_id", "source", text_of("text").alias("text")) \
        .withColumn("coded", bpe.round_trip(F.col("text"), queries.rank_file()))
    return rows.select("doc_id", "source", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids",
                       (F.col("coded.decoded") == F.col("text").cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
