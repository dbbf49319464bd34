"""Remove passages that occur more than once: a count-min filter, then exact grouping.

A window is 35 consecutive words of one text.  A word goes when a window that covers it starts, word for word,
anywhere else too.

Counting every window would shuffle several times the corpus.  Each window therefore counts under one of its
eight-word runs, the one with the lowest hash: equal windows share that run, so the count of its cell in the
sketch is never below the window's own.  The sketch has 2^48 cells and keeps only those in use; each task adds up
its block of texts, and the partial sketches are merged by cell.  A second pass groups only the windows whose cell
holds two or more, by a 96-bit hash of all 35 words.

Both passes send one row per distinct key and block.  What repeats inside a block is decided there, so a passage
that stands in a third of all texts makes at most one row per block, not one per text.

A null text has no words.  Places are kept by a hash of id and text, so texts that share an id, or have none, stay apart.
Rows that repeat a document are copies of each other and lose their long passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import text_of
from .runs import lowest, mixed, run_hashes, text_blocks

WINDOW, ANCHOR = 35, 8
SPAN = WINDOW - ANCHOR + 1
TOP = np.uint64(2 ** 64 - 1)


def _windows(texts: np.ndarray, words: np.ndarray):
    """Eight-word run hashes, the lowest of each window, and which windows lie inside one text."""
    anchors = np.minimum(run_hashes(words, ANCHOR), TOP - np.uint64(1))
    inside = texts[:len(texts) - WINDOW + 1] == texts[WINDOW - 1:]
    return anchors, lowest(anchors, SPAN), inside


def _once(key: np.ndarray, *places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine equal keys of a block: ``key, n``.

    A key found once counts 1.  Of a repeated key the first row counts 2; the others, which are known to be
    repeated, get a key of their own that counts 2 as well.
    """
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    again, followed = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = True
    followed[order[:-1][same]] = True
    own = key.copy()
    for place in places:
        own = mixed(own + place.astype(np.uint64) + np.uint64(1))
    return np.where(again, own, key), 1 + (again | followed).astype(np.int32)


def _blocks(batches: Iterator[pd.DataFrame]):
    """Blocks of texts long enough for a window: ids, hot places, text number, place in the text and hash of each word."""
    for batch in batches:
        done = 0
        for count, texts, words in text_blocks(batch["text"]):
            rows = batch.iloc[done:done + count]
            done += count
            if len(words) >= WINDOW:
                first = np.searchsorted(texts, np.arange(count))
                yield rows, texts, np.arange(len(words)) - first[texts], first, words


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, texts, places, _, words in _blocks(batches):
        anchors, least, inside = _windows(texts, words)
        # A run is counted if it is the lowest of a window: the highest of those lowest values is its own.
        held = np.concatenate((np.zeros(SPAN - 1, np.uint64), np.where(inside, least, 0), np.zeros(SPAN - 1, np.uint64)))
        at = np.flatnonzero(TOP - lowest(TOP - held, SPAN)[:len(anchors)] == anchors)
        places = places[at]
        cell, n = _once(anchors[at] >> np.uint64(16), texts[at], places)
        yield pd.DataFrame({"cell": (cell & np.uint64(2 ** 63 - 1)).astype(np.int64), "key": rows["key"].to_numpy()[texts[at]], "place": places, "n": n})


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, texts, places, first, words in _blocks(batches):
        anchors, least, inside = _windows(texts, words)
        hot = np.full(len(anchors), TOP)
        for start, end, found in zip(first, np.append(first[1:], len(words)), rows["places"]):
            at = start + np.asarray(found, np.int64)
            at = at[at < min(end, len(hot))]
            hot[at] = anchors[at]
        at = np.flatnonzero(inside & (lowest(hot, SPAN) == least))
        windows = run_hashes(words, WINDOW)[at]
        check = run_hashes(mixed(words + np.uint64(1)), WINDOW)[at]
        window, n = _once(windows, texts[at], places[at])
        # One number for check, place and whether the window is known to repeat: these rows are most of what is shuffled.
        spot = (check >> np.uint64(32) << np.uint64(32)) | (places[at].astype(np.uint64) << np.uint64(1)) | (n > 1)
        yield pd.DataFrame({"window": window.view(np.int64), "key": rows["key"].to_numpy()[texts[at]], "spot": spot.view(np.int64)})


def _repeated(rows: DataFrame, *same: str) -> DataFrame:
    """``key, places`` of all rows whose columns ``same`` count two or more."""
    total = F.sum("n").over(Window.partitionBy(*same))
    return rows.withColumn("total", total).filter("total > 1").groupBy("key").agg(F.collect_list("place").alias("places"))


def _kept(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, found in columns:
        kept, n_words, n_removed = [], [], []
        for text, places in zip(texts, found):
            words = text.encode().split()
            n_words.append(len(words))
            if places is not None and len(places):
                edges = np.zeros(len(words) + WINDOW + 1, np.int64)
                places = np.unique(places)
                places = places[places + WINDOW <= len(words)]
                edges[places] += 1
                edges[places + WINDOW] -= 1
                stays = np.cumsum(edges)[:len(words)] == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pd.DataFrame({"n_words": n_words, "n_removed": n_removed, "kept_text": kept})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text`` (the words left, joined by one space)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    hot = _repeated(texts.select("key", "text").mapInPandas(_sketch, "cell long, key long, place int, n int"), "cell")
    # With the same columns in both joins, Spark shuffles the texts once.
    suspects = texts.join(hot, "key").select("doc_id", "key", "text", "places") \
        .mapInPandas(_suspects, "window long, key long, spot long").repartition("window") \
        .selectExpr("window", "key", "shiftright(spot, 32) as check", "cast((spot & 4294967295) >> 1 as int) as place", "(spot & 1) + 1 as n")
    kept = F.pandas_udf(_kept, "n_words long, n_removed long, kept_text string")
    return texts.join(_repeated(suspects, "window", "check"), "key", "left") \
        .withColumn("left", kept("text", "places")).select("doc_id", "left.*")
