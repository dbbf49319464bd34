"""Corpus jobs over a folder of tables: one function per job, ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from . import bpe, collocations, earlier_text, exact_dedup, mixing, near_dedup, personal_data, repeated_text, sharding, toxicity, whitening

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_CHAIN = ("quality", "toxic")
RANK_FILE = "byte_bpe_50k.tiktoken"

EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents),
groups AS (SELECT text, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts JOIN groups USING (text)
"""


def rank_file(folder: str | None = None) -> bytes:
    """The content of the tokenizer's rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How often the mix of sources at weights 5, 2, 1 takes each document."""
    return mixing.plan_mix(read_table(spark, base, "documents"), SOURCE_WEIGHTS)


def shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard, of at most 64 MiB of text, of each document."""
    return sharding.assign_shards(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur again."""
    ship_package(spark)
    found = repeated_text.remove_repeats(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest id."""
    ship_package(spark)
    return near_dedup.label_near_copies(read_table(spark, base, "documents"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the copy that stays of all with its text."""
    return exact_dedup.label_copies(read_table(spark, base, "documents"))


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ship_package(spark)
    coded = read_table(spark, base, "documents").select("doc_id", bpe.round_trip(F.col("text"), rank_file()).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity chain's probabilities for each document, and whether it is rejected."""
    ship_package(spark)
    docs = read_table(spark, base, "documents")
    chain = toxicity.fit_chain(docs, read_table(spark, base, "labels"), TOXICITY_CHAIN)
    scored = toxicity.score(docs.select("doc_id", "text"), chain)
    p = [F.get("probabilities", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(TOXICITY_CHAIN)]
    return scored.select("doc_id", *p, (F.element_at("probabilities", -1) >= chain.threshold if chain else F.lit(False)).alias("rejected"))


def _only(kind: str):
    return lambda found: F.when(found == kind, found)


def personal_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    ship_package(spark)
    docs = read_table(spark, base, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base_spans = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base_spans, lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _only(kind)))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    ship_package(spark)
    return collocations.find_collocations(read_table(spark, base, "documents"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that stand earlier."""
    ship_package(spark)
    found = earlier_text.remove_earlier_text(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    ship_package(spark)
    found = whitening.whiten(read_table(spark, base, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))
