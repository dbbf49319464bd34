"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words.  A document's expected number of copies is its source's
target over its source's size.  The whole part is given to every document; the fraction is an inclusion
probability p.  Documents are ranked by the odds of a random draw u divided by the odds of p,
``(u / (1 - u)) / (p / (1 - p))``, and taken in that order until the source's words reach its target.

The place where a source's ranking is cut is found from two histograms of ranks, the second over the one
bin that holds the cut, and an exact pass over what is left: one document in 16 million.  So no source has to
be sorted, however large.  A document is then taken or not by comparing its own rank with its source's cut:
texts are never shuffled.

The draw depends on the id and the seed alone, so a rerun gives the same mix; rows that repeat an id
share a draw and are taken or left together; without an id the text takes its place.  A null text has no words, a null source is a source of its
own.  Documents without words are never repeated or dropped by size; they follow their rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import saved, text_of, whole_row, word_count

BINS = 4096


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the distinct sources, by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``.

    The targets share the total size by weight.  No target passes ``max_repeats`` times its source's size;
    what is cut off there is shared by weight among the others.  A source without a weight gets no words.
    One row per source, so one small task.
    """
    joined = sizes.join(weights.withColumnRenamed("source", "weighted"),
                        F.col("source").eqNullSafe(F.col("weighted")), "left") \
        .withColumn("weight", F.coalesce("weight", F.lit(0.0))) \
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # With the sources that fill up first in front, the words per unit of weight left for a source, after
    # those before it took their most, are largest exactly where the filling up ends.
    before = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), F.col("source")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return joined.withColumn("share", F.try_divide(left, weight_left)) \
        .withColumn("share", F.max("share").over(everything)) \
        .select("source", "source_size", F.least(F.col("most"), F.col("weight") * F.coalesce("share", F.lit(0.0))).alias("target"))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A repeatable number inside (0, 1)."""
    text = F.when(F.col(id_col).isNull(), F.col(text_col))
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 12) + F.lit(0.5)) / F.lit(float(2 ** 52))


def _with_rank(rows: DataFrame) -> DataFrame:
    """Add the certain ``whole`` copies and ``rank``: the ratio q of odds as q / (1 + q), so below 1."""
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    p, u = F.col("copies") - F.col("whole"), F.col("draw")
    return rows.withColumn("copies", copies).withColumn("whole", F.floor("copies").cast("int")) \
        .withColumn("rank", u * (1 - p) / (u * (1 - p) + p * (1 - u)))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(sources.withColumnRenamed("source", "same_source"),
                     F.col("source").eqNullSafe(F.col("same_source")), "left").drop("same_source")


def _crossed_bin(ranked: DataFrame, bins: int) -> DataFrame:
    """The documents of the bin of ranks in which a source's words pass the ``wanted`` ones, with what is wanted of this bin."""
    binned = ranked.withColumn("bin", F.floor(F.col("rank") * bins))
    order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    holds = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted")) \
        .withColumn("before", F.sum("words").over(order) - F.col("words")) \
        .filter((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted"))) \
        .select(F.col("source").alias("at_source"), F.col("bin").alias("at_bin"), "before")
    return binned.join(holds, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("bin") == F.col("at_bin"))) \
        .select("source", "size", "rank", (F.col("wanted") - F.col("before")).alias("wanted"), ((F.col("bin") + 1) / bins).alias("end"))


def _crossing(ranked: DataFrame) -> DataFrame:
    """Where the words of each source, in the order of rank, pass the ``wanted`` ones.

    Returns ``source, cut, after, gap, excess``: documents ranked below ``cut`` leave a ``gap``; with the next one, those
    below ``after``, there is an ``excess``.  Documents of one rank count as one.  A source that has too few words has no row.
    """
    rows = _crossed_bin(saved(_crossed_bin(ranked, BINS), "mix-bin"), BINS ** 2)
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    summed = rows.groupBy("source", "rank").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"), F.first("end").alias("end")) \
        .withColumn("over", upto - F.col("wanted"))
    return summed.groupBy("source").agg(
        F.min(F.when(F.col("over") > 0, F.col("rank"))).alias("cut"),
        F.coalesce(F.min(F.when(F.col("over") > F.col("size"), F.col("rank"))), F.first("end")).alias("after"),
        F.coalesce(-F.max(F.when(F.col("over") <= 0, F.col("over"))), F.first("wanted")).alias("gap"),
        F.min(F.when(F.col("over") > 0, F.col("over"))).alias("excess"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to the targets ``cut``, the rank below which documents get one more copy, then ``gap`` and ``gap_cut``.

    The document at the cut may be long.  The gap before the target that it would not fit into is filled with
    the next documents of at most a quarter of the gap, unless taking the long one ends nearer to the target.
    """
    ranked = _with_rank(_join_sources(sized, targets)) \
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")) \
        .select("source", "size", "rank", "wanted")
    cuts = saved(_join_sources(targets, _crossing(ranked)), "mix-cuts")
    small = _join_sources(ranked.drop("wanted"), cuts.select("source", "cut", F.col("gap").alias("wanted"))) \
        .filter((F.col("rank") >= F.col("cut")) & (F.col("size") * 4 <= F.col("wanted"))).select("source", "size", "rank", "wanted")
    filled = _crossing(small).select("source", F.when(F.col("excess") < F.col("gap"), F.col("after")).otherwise(F.col("cut")).alias("gap_cut"),
                                     F.least("gap", "excess").alias("missed"))
    found = _join_sources(_join_sources(cuts, filled), small.groupBy("source").agg(F.sum("size").alias("small")))
    nearer = F.col("excess") < F.coalesce("missed", F.col("gap") - F.coalesce("small", F.lit(0)))
    # Without a crossing, a source has no words and its documents get no further copy.
    return found.select("source", "source_size", "target", F.coalesce(F.when(nearer, F.col("after")).otherwise(F.col("cut")), F.lit(0.0)).alias("cut"),
                        F.when(nearer, -1.0).otherwise(F.coalesce("gap", F.lit(-1.0))).alias("gap"), F.coalesce("gap_cut", F.lit(1.0)).alias("gap_cut"))


def plan_mix(docs: DataFrame, weights: Sequence[float] | DataFrame, max_repeats: float = 3.0, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, repeats, taken``.

    ``weights`` is a table ``(source, weight)`` or a sequence dealt to the sources in turn.  ``taken`` counts
    the words that the mix takes of a document, repeats included.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(text_of(text_col)).alias("size"),
                              _draw(id_col, text_col, seed).alias("draw")), "mix-sizes")
    return _choose(sized, _plan_sources(sized, weights, max_repeats)) \
        .select("doc_id", "source", "size", "source_size", "target", "repeats",
                (F.col("size") * F.col("repeats")).alias("taken"))


def _plan_sources(sized: DataFrame, weights: Sequence[float] | DataFrame, max_repeats: float) -> DataFrame:
    sizes = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    table = weights if isinstance(weights, DataFrame) else cyclic_weights(sizes, weights)
    targets = saved(source_targets(sizes, table, max_repeats), "mix-targets")
    return saved(_cuts(sized, targets), "mix-plan")


def _choose(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return _with_rank(_join_sources(rows, sources)) \
        .withColumn("more", (F.col("copies") > F.col("whole")) & (
            (F.col("rank") < F.col("cut")) | ((F.col("size") * 4 <= F.col("gap")) & (F.col("rank") < F.col("gap_cut"))))) \
        .withColumn("repeats", F.col("whole") + F.col("more").cast("int"))


def mix(docs: DataFrame, weights: Sequence[float] | DataFrame, max_repeats: float = 3.0, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the documents' own columns, each document as often as the mix takes it."""
    def keyed(*more: Column) -> DataFrame:
        return docs.select(F.col(source_col).alias("source"), _draw(id_col, text_col, seed).alias("draw"),
                           word_count(text_of(text_col)).alias("size"), *more)

    sized = saved(keyed(), "mix-sizes")
    chosen = _choose(keyed(whole_row(docs).alias("row")), _plan_sources(sized, weights, max_repeats))
    return chosen.filter(F.col("repeats") > 0) \
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("row.*")
