"""Near duplicates by Order MinHash, verified by a banded alignment.

A text is its sequence of five-word runs; the k-th occurrence of a run is labelled k, so repeats count.  Each of 16
sketches takes the three labelled runs of lowest hash and keeps them in text order: texts that differ by few edits
share sketches, texts with the same words in another order do not.  Texts that share a sketch are compared: the runs
they have in common, in order and within the band that the threshold allows, over all runs of both.  From 0.8 on they
are linked, and a class is everything that links connect.

Equal texts are collapsed first, so thousands of copies are compared once.  A set of texts with one sketch is never
paired in full: its members are compared with one centre, but for those whose length alone rules the threshold out.  Texts of sets
that then still hold several classes can only be linked if they differ from the centre in the same runs.  So they are joined on
these differences, rare ones first: once with the text closest to the centre, then, for classes that are still apart, with all.

A text of one to four words is one run.  A null text is empty; empty texts are one class.  A document is
its id and its words: texts that share an id, or have none, are documents of their own.  A null id is larger than others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import WHITE, in_parts, saved, text_of
from .runs import mixed, run_hashes, word_hashes

RUN, SKETCHES, LOWEST, SIMILARITY = 5, 16, 3, 0.8
_SEEDS = np.random.default_rng(11).integers(1, 2 ** 64, SKETCHES, np.uint64)


def labelled_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The five-word runs of a text in order: their hashes, and the hashes labelled with the occurrence."""
    words = word_hashes(text.encode())[1]
    runs = run_hashes(words, min(RUN, len(words))) if len(words) else words
    order = np.argsort(runs, kind="stable")
    first = np.flatnonzero(np.diff(runs[order], prepend=runs[order][:1] + np.uint64(1)) != 0)
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(first, np.diff(first, append=len(runs)))
    return runs, mixed(runs + occurrence * np.uint64(0x9E3779B97F4A7C15))


def sketches(runs: np.ndarray, labelled: np.ndarray) -> np.ndarray:
    if len(runs) <= LOWEST:
        places = np.tile(np.arange(len(runs)), (SKETCHES, 1))
    else:
        places = np.sort([np.argpartition(mixed(labelled ^ seed), LOWEST - 1)[:LOWEST] for seed in _SEEDS], axis=1)
    key = _SEEDS.copy()
    for place in places.T:
        key = mixed(key * np.uint64(0xC2B2AE3D27D4EB4F) + runs[place])
    return key.view(np.int64)


def _sketch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_parts(batches):
        runs = [labelled_runs(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "hash": batch["hash"], "size": [len(r[0]) for r in runs],
                            "keys": [sketches(*r) for r in runs]})


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that an alignment of two labelled sequences matches, over all runs of both; 0 when below ``least``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    needed = least / (1 + least) * (len(a) + len(b)) - 1e-9
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # With that many matches, at most `band` runs stay unmatched, so no match is further off the diagonal.
    band = len(a) + len(b) - 2 * needed
    near = np.abs(i - j) <= band
    if near.sum() < needed:
        return 0.0
    places = j[near][np.argsort(i[near])]
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    else:
        matched = len(places)
    return matched / (len(a) + len(b) - matched) if matched >= needed else 0.0


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_parts(batches):
        centre, runs, similar = None, None, []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != centre:
                centre, runs = a, labelled_runs(text_a)[1]
            similar.append(aligned_similarity(runs, labelled_runs(text_b)[1]) >= SIMILARITY)
        yield batch.loc[similar, ["a", "b"]]


def _difference_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The labelled runs that either a text or its centre has; runs that the text lacks are marked by other hashes."""
    for batch in in_parts(batches):
        centre, base, sizes, differences = None, None, [], []
        for other, text_c, text in zip(batch["centre"], batch["text_c"], batch["text"]):
            if other != centre:
                centre, base = other, labelled_runs(text_c)[1]
            runs = labelled_runs(text)[1]
            found = np.concatenate((np.setdiff1d(runs, base, True), mixed(~np.setdiff1d(base, runs, True))))
            close = len(found) <= (1 - SIMILARITY) / (1 + SIMILARITY) * (len(runs) + len(base)) + 1e-9
            sizes.append((len(runs), len(found)))
            differences.append(np.append(found, np.zeros(int(close), np.uint64)).view(np.int64))
        n, differing = np.array(sizes, np.int32).reshape(-1, 2).T
        yield pd.DataFrame({"id": batch["id"], "centre": batch["centre"], "n": n, "differing": differing, "runs": differences})


def _marks(differences: DataFrame, classes: DataFrame) -> DataFrame:
    """The differences by which a text can find one of another class: ``centre, run, id, class, lack, rest``.

    Two texts reach the threshold only if they share at least the sum of their ``lack`` differences to their centre.
    All texts order them alike, from rare to frequent; ``rest`` counts those from this one on, without any that only one class has.
    """
    runs = differences.join(classes, "id").select("centre", "id", "class", "n", "differing", F.explode("runs").alias("run"))
    holders, own = Window.partitionBy("centre", "run"), Window.partitionBy("centre", "id")
    common = runs.select("*", F.count(F.lit(1)).over(holders).alias("among"), F.min("class").over(holders).alias("low"),
                         F.max("class").over(holders).alias("high")).filter("low < high")
    # The mark 0 says that a text differs little from its centre; it is no difference and comes last.
    rest = F.row_number().over(own.orderBy(F.col("run") != 0, F.desc("among"), F.desc("run"))) - F.max((F.col("run") == 0).cast("int")).over(own)
    lack = (F.col("differing") - (1 - SIMILARITY) / (1 + SIMILARITY) * F.col("n")) / 2
    return saved(common.select("centre", "run", "id", "class", lack.alias("lack"), rest.alias("rest"), "n", "differing")
                 .filter((F.col("run") == 0) | (F.col("rest") >= F.col("differing") - (1 / SIMILARITY - 1) * F.col("n") - 1e-9))
                 .drop("n", "differing"), "near-marks")


def _can_reach(a: str, b: str) -> Column:
    needed = F.col(f"{a}lack") + F.col(f"{b}lack") - 1e-9
    return (F.col(f"{a}class") != F.col(f"{b}class")) & F.when(F.col("run") == 0, needed <= 0).otherwise(
        F.least(F.col(f"{a}rest"), F.col(f"{b}rest")) >= needed)


def _pairs_with_closest(marks: DataFrame) -> DataFrame:
    """``a, b``: each text with the one closest to the centre, for each difference that they share."""
    closest = marks.groupBy("centre", "run").agg(F.min_by(F.struct("id", "class", "lack", "rest"), F.struct("lack", "id")).alias("a"))
    return marks.join(closest, ["centre", "run"]).filter(_can_reach("a.", "")).select(F.col("a.id").alias("a"), F.col("id").alias("b")).distinct()


def _all_pairs(marks: DataFrame) -> DataFrame:
    """``a, b``: every pair of texts from two classes of one centre that can reach the threshold."""
    sides = [marks.select("centre", "run", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "class", "lack", "rest")]) for side in "ab"]
    return sides[0].join(sides[1], ["centre", "run"]).filter((F.col("a_id") < F.col("b_id")) & _can_reach("a_", "b_")) \
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()


def _lowest_labels(links: DataFrame) -> DataFrame:
    """``id, label``: the smallest id that links ``a, b`` connect each id with."""
    both = saved(links.union(links.select("b", "a")).toDF("id", "other"), "near-links")
    labels = saved(both.groupBy("id").agg(F.min("other").alias("label"))
                   .select("id", F.least("id", "label").alias("label")), "near-labels")
    while True:
        around = both.join(labels.select(F.col("id").alias("other"), "label"), "other").groupBy("id").agg(F.min("label").alias("low"))
        ahead = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = saved(labels.join(around, "id").join(ahead, "label").select(
            "id", F.least("label", "low", "next").alias("label"), F.col("label").alias("before")), "near-labels")
        labels = moved.select("id", "label")
        if moved.filter("label < before").isEmpty():
            return labels


def _words_hash(text_col: str) -> Column:
    return F.md5(F.trim(F.regexp_replace(text_of(text_col), WHITE, " ")))


def _labelled(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, hash, first`` of each row; ``first`` has the id and the hash of the document that its class keeps."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"), _words_hash(text_col).alias("hash"))
    rows = saved(texts.mapInPandas(_sketch_batches, "doc_id long, hash string, size int, keys array<long>"), "near-sketches")
    # Ids of documents can be null or stand for several texts, so each distinct text gets a number of its own.
    distinct = saved(rows.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("keys").alias("keys"))
                     .withColumn("id", F.monotonically_increasing_id()), "near-distinct")
    keyed = distinct.select("id", "size", F.posexplode("keys").alias("sketch", "key"))
    shared = keyed.groupBy("sketch", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = saved(keyed.join(shared, ["sketch", "key"]), "near-members")
    classes = saved(members.select("id").distinct().withColumn("class", F.col("id")), "near-classes")
    wanted = distinct.join(classes, "id", "left_semi").select("id", F.col("doc_id").alias("first_id"), F.col("hash").alias("first_hash"))
    compared = saved(texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_id"]) & (texts["hash"] == wanted["first_hash"]))
                     .select("id", "text").dropDuplicates(["id"]), "near-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(compared.toDF("a", "text_a"), "a").join(compared.toDF("b", "text_b"), "b")
        return saved(sides.mapInPandas(_verify, "a long, b long"), "near-verified")

    def joined(links: DataFrame) -> DataFrame:
        named = links.join(classes.toDF("a", "class_a"), "a").join(classes.toDF("b", "class_b"), "b")
        lower = _lowest_labels(named.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct())
        return saved(classes.join(lower.toDF("class", "label"), "class", "left")
                     .select("id", F.coalesce("label", "class").alias("class")), "near-classes")

    # The centre of a set is the text with the most company in all its sketches: the one that its copies differ least from.
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("sketch", "key") \
        .agg(F.max_by(F.struct("id", "size"), F.struct("company", -F.col("id"))).alias("centre"))
    around = saved(members.join(centres, ["sketch", "key"]).select("sketch", "key", "id", "size", "centre"), "near-centres")
    alike = F.least("size", "centre.size") >= SIMILARITY * F.greatest("size", "centre.size") - 1e-9
    links = verified(around.filter((F.col("centre.id") != F.col("id")) & alike).select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct())
    if not links.isEmpty():
        classes = joined(links)
    # Of three or more texts with one sketch, some pairs have not been compared.
    partly = around.join(classes, "id").groupBy("sketch", "key") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).filter("n > 2 and low < high")
    left = saved(around.join(partly.select("sketch", "key"), ["sketch", "key"]).select("id", F.col("centre.id").alias("centre")).distinct(), "near-left")
    if not left.isEmpty():
        sides = left.join(compared, "id").join(compared.toDF("centre", "text_c"), "centre")
        differences = saved(sides.mapInPandas(_difference_batches, "id long, centre long, n int, differing int, runs array<long>"), "near-differences")
        for pairs in (_pairs_with_closest, _all_pairs):
            links = verified(pairs(_marks(differences, classes)))
            if not links.isEmpty():
                classes = joined(links)
    named = distinct.join(classes, "id", "left").select(
        "hash", F.coalesce("class", "id").alias("class"), F.struct(F.col("doc_id").isNull(), "doc_id", "hash").alias("order"))
    first = named.groupBy("class").agg(F.min("order").alias("first"))
    return rows.select("doc_id", "hash").join(named.join(first, "class").select("hash", "first"), "hash")


def label_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id, kept``; a class is named by its smallest id, which is kept."""
    return _labelled(docs, id_col, text_col).select(
        "doc_id", F.col("first.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("hash") == F.col("first.hash"))).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, unchanged, with one row left of each class."""
    kept = _labelled(docs, id_col, text_col).select(F.col("first.doc_id").alias("_kept_id"), F.col("first.hash").alias("_kept_hash")).distinct()
    rows = docs.withColumn("_hash", _words_hash(text_col))
    return rows.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")), "left_semi") \
        .dropDuplicates([id_col, "_hash"]).drop("_hash")
