"""Word sequences that belong together, found by dynamic itemset counting.

Texts are cut into pieces at punctuation and line ends; a phrase is 1 to 5 consecutive words of one piece, A-Z read as
a-z, counted separately for each language.  A phrase can only be frequent if the two phrases without its last and
without its first word are.  The corpus is dealt into shards that are scanned in turn, again and again.  Each scan
counts phrases of all lengths: single words from the first shard on, longer phrases from the shard after both of their
parts were frequent in one.  Every phrase is counted in one full cycle of shards and then left alone; the scans end when no phrase
is open.  A phrase that reaches the threshold overall reaches its share of it in at least one shard, so none is missed.

What was frequent so far is a table of 2^26 bits, the same size for any corpus.  Phrases that share a bit with a
frequent one are counted needlessly and change nothing.  Since bits are never cleared, the tables of this scan and of one cycle
earlier tell which phrases are open.  The last pass looks up the words of the frequent phrases and counts them by those words, so
that phrases with equal hashes stay apart.

A null text has no words; a null language is ``und``.  Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .columns import saved, text_of
from .runs import mixed, run_hashes, word_hashes

LONGEST, LEAST = 5, 100
SHARDS = 4
BITS_LOG2 = 26
BLOCK_BYTES = 1 << 22
HELD = 200_000
HANDED_ON = 20_000
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes, np.ndarray, Iterator[np.ndarray]]]:
    """Blocks of texts of one language: language, text, byte offset of each word, and the phrases of each length.

    Phrases are hashes by the place of their first word; those that a break would cut are 0.  Each length is made when
    it is asked for, as all of them together take many times the text's own memory.
    """
    def block(lang: str, texts: list[bytes]):
        text = b"\n".join(texts)
        starts, words = word_hashes(text)
        piece = np.cumsum(np.frombuffer(text, np.uint8) == 10, dtype=np.int32)[starts]
        words = mixed(words + np.uint64(int.from_bytes(hashlib.md5(lang.encode()).digest()[:8], "little")))

        def phrases() -> Iterator[np.ndarray]:
            for n in range(LONGEST):
                runs = run_hashes(words, n + 1)
                yield np.where(piece[:len(runs)] == piece[n:], runs, 0)

        return lang, text, starts, phrases()

    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            waiting, size = [], 0
            for text in rows["text"]:
                waiting.append(text.encode().translate(_PLAIN))
                size += len(waiting[-1])
                if size >= BLOCK_BYTES:
                    yield block(lang, waiting)
                    waiting, size = [], 0
            if waiting:
                yield block(lang, waiting)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(64 - BITS_LOG2)
    return (bits[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) != 0


def _bits(frequent: DataFrame, more: bytes | None = None) -> bytes:
    """The packed bit table of ``phrase long`` and of the table ``more``; rows are combined before they reach Spark's driver."""
    cells = frequent.select(F.shiftrightunsigned("phrase", 64 - BITS_LOG2).alias("cell"))
    rows = cells.groupBy(F.shiftright("cell", 6).alias("at")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")).toArrow()
    table = _unpacked(more).copy() if more else np.zeros(1 << BITS_LOG2 - 6, np.uint64)
    table[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return zlib.compress(table, 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint64)


def _scan(words: bool, *tables: bytes):
    """Count the open phrases of a shard: both parts frequent by the first table, but not yet one cycle before, by the second."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, before = map(_unpacked, tables)

        def counted(found: np.ndarray) -> pd.DataFrame:
            hashes, n = np.unique(found, return_counts=True)
            return pd.DataFrame({"phrase": hashes.view(np.int64), "n": n})

        for _, _, _, phrases in _blocks(batches):
            shorter = next(phrases)
            if words:
                yield counted(shorter)
            for longer in phrases:
                known, old = _has(now, shorter), _has(before, shorter)
                yield counted(longer[known[:-1] & known[1:] & ~(old[:-1] & old[1:]) & (longer != 0)])
                shorter = longer

    return count


def _marked_twice(frequent: DataFrame) -> DataFrame:
    """Each ``phrase long`` by its first bits and by the ones after them, so that few others share both cells of the table."""
    return frequent.select(F.explode(F.array("phrase", F.shiftleft("phrase", BITS_LOG2))).alias("phrase"))


def _look_up(table: bytes):
    """The frequent phrases in words, and the number of all words under the empty phrase.

    The table has two cells of each frequent phrase.  A phrase also needs both of its parts to be frequent; without these
    checks, the infrequent ones that share a cell would be more and more as the corpus grows.
    Counts are put together over a whole partition; only those of more than ``HELD`` phrases are handed on before its end.
    """
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, held = _unpacked(table), Counter()

        def counted() -> Iterator[pd.DataFrame]:
            while held:
                rows = [(*key, n) for key, n in (held.popitem() for _ in range(min(len(held), HANDED_ON)))]
                yield pd.DataFrame(rows, columns=["lang", "words", "phrase", "n"])[["lang", "phrase", "words", "n"]]

        for lang, text, starts, phrases in _blocks(batches):
            held[lang, 0, ""] += len(starts)
            ends = np.append(starts[1:], len(text))
            known = np.ones(len(starts) + 1, bool)
            for k, hashes in enumerate(phrases):
                known = known[:-1] & known[1:] & (hashes != 0) & _has(frequent, hashes) & _has(frequent, hashes << np.uint64(BITS_LOG2))
                at = np.flatnonzero(known)
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                for i, times in zip(at[first].tolist(), n.tolist()):
                    held[lang, k + 1, b" ".join(text[starts[i]:ends[i + k]].split()).decode()] += times
            if len(held) > HELD:
                yield from counted()
        yield from counted()

    return look_up


def count_phrases(docs: DataFrame, least: int = LEAST, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, words, n`` of all phrases found ``least`` times or more; the empty phrase has the number of all words."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "phrase-shards")
    docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text_of(text_col).alias("text"),
                (F.monotonically_increasing_id() % SHARDS).alias("shard")).write.partitionBy("shard").parquet(path)
    corpus = spark.read.schema("lang string, text string, shard long").parquet(path)
    tables, scans, share = [zlib.compress(bytes(1 << BITS_LOG2 - 3))], [], -(-least // SHARDS)
    while True:
        turn = len(scans)
        before = tables[max(turn - SHARDS, 0)]
        if turn >= SHARDS and _unpacked(tables[-1]).tobytes() == _unpacked(before).tobytes():
            break
        shard = corpus.filter(F.col("shard") == turn % SHARDS).select("lang", "text")
        counted = shard.mapInPandas(_scan(turn < SHARDS, tables[-1], before), "phrase long, n long")
        scans.append(saved(counted.groupBy("phrase").agg(F.sum("n").alias("n")), "phrase-counts"))
        tables.append(_bits(scans[-1].filter(F.col("n") >= share), tables[-1]))
    counts = reduce(DataFrame.union, scans)
    reached = counts.filter(F.col("n") >= share).select("phrase").distinct()
    frequent = counts.join(reached, "phrase", "left_semi").groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    # Most frequent phrases are in every partition, and each partition hands them on: one for each core is enough.
    found = corpus.select("lang", "text").coalesce(spark.sparkContext.defaultParallelism) \
        .mapInPandas(_look_up(_bits(_marked_twice(frequent))), "lang string, phrase string, words int, n long")
    return saved(found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0)), "phrases")


def _parts(first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def find_collocations(docs: DataFrame, top: int = 2000, least: int = LEAST, absorbed: int = 100, lang_col: str = "lang",
                      text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of two to five words: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times, cut in two parts found ``l`` and ``r`` times among ``n`` words, scores
    ``floor(1000 a n / (l r))`` at its weakest cut.  A phrase is left out if a longer one that contains it makes up
    ``absorbed`` percent of its occurrences.
    """
    found = count_phrases(docs, least, lang_col, text_col)
    sizes = found.filter("words = 0").select("lang", F.col("n").cast("decimal(19,0)").alias("total"))
    # The tables of phrases grow with the corpus, so they are merged where they lie and not sent to every executor.
    known, phrases = found.filter("words > 0").select("lang", "phrase", "n").hint("merge"), found.filter("words > 1")
    inner = phrases.filter("words > 2").select("lang", "phrase", "n", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")) \
        .select("lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first")) \
        .select("lang", _parts(F.col("first"), F.col("size")).alias("phrase"), "n") \
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(inner.hint("merge"), ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("n"), F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .withColumn("left", _parts(F.lit(1), F.col("k"))).withColumn("right", _parts(F.col("k") + 1, F.col("words")))
    scored = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]) \
        .join(F.broadcast(sizes), "lang") \
        .withColumn("score", F.expr("(1000 * cast(a as decimal(16,0)) * total) div (cast(l as decimal(19,0)) * r)"))
    weakest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").cast("long").alias("n"), "cut.score")
