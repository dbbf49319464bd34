"""Column profiles of raw exports: types, fill rates, cardinalities and value domains.

Columns are unpivoted into ``(column_name, value)`` rows so one aggregation
profiles every column at once, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

INTEGER = r"^[+-]?\d+$"
NUMBER = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)$"
GROUPING_NAME_PARTS = ["age", "ability", "level", "skill", "group", "name", "participant"]


def long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(position, column_name, value)`` rows, values as text."""
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                                 F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(columns)])
    return df.select(F.explode(entries).alias("e")).select("e.*")


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Position, inferred type, present count, fill percentage and exact distinct count per column."""
    total = df.count()
    cells = long_form(df, columns)
    present = cells.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    v = strip_ws(F.col("value"))
    stats = present.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("non_null"), F.count_distinct("value").alias("distinct"),
        F.bool_and(v.rlike(INTEGER)).alias("_int"), F.bool_and(v.rlike(NUMBER)).alias("_num"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "position int, column_name string")
    out = names.join(stats, ["position", "column_name"], "left")
    kind = F.when(F.col("non_null").isNull(), F.lit("float64")).when(F.col("_int"), F.lit("int64")) \
        .when(F.col("_num"), F.lit("float64")).otherwise(F.lit("object"))
    non_null = F.coalesce("non_null", F.lit(0)).cast("bigint")
    return out.select("column_name", F.col("position").cast("int"), kind.alias("type"), non_null.alias("non_null"),
                      (F.lit(100.0) * non_null / F.lit(total if total else 1)).alias("fill_pct"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                      F.lit(total).cast("bigint").alias("total_rows"))


def profile_columns_approx(df: DataFrame, columns: list[str], sketch_log2: int = 14) -> DataFrame:
    """As :func:`profile_columns` in one pass, with distinct counts from mergeable theta sketches.

    A sketch keeps up to ``2^sketch_log2`` hashes: counts below that are exact, larger ones have a relative standard error
    below 1%.
    """
    present = {c: F.when(F.col(f"`{c}`").cast("string") != "", F.col(f"`{c}`").cast("string")) for c in columns}
    facts = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("non_null"),
                      F.theta_sketch_estimate(F.theta_sketch_agg(v, sketch_log2)).alias("distinct")) for c, v in present.items()]
    found = df.agg(F.count(F.lit(1)).alias("total"), F.array(*facts).alias("facts")).select("total", F.explode("facts").alias("f"))
    return found.select("f.column_name", "f.non_null", (F.lit(100.0) * F.col("f.non_null") / F.greatest("total", F.lit(1))).alias("fill_pct"),
                        F.coalesce("f.distinct", F.lit(0)).cast("double").alias("approx_distinct"))


def grouping_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if any(p in c.lower() for p in GROUPING_NAME_PARTS)]


def profile_grouping_columns(df: DataFrame) -> DataFrame:
    cols = grouping_columns(df.columns)
    cells = long_form(df, cols).filter(F.col("value").isNotNull())
    return cells.groupBy("column_name").agg(F.count_distinct("value").cast("bigint").alias("distinct")) \
        .unionByName(df.sparkSession.createDataFrame([(c, 0) for c in cols], "column_name string, distinct bigint")) \
        .groupBy("column_name").agg(F.max("distinct").alias("distinct"))


def profile_value_domains(df: DataFrame, limit: int = 20) -> DataFrame:
    """Sorted distinct values of every column with fewer than ``limit`` distinct non-null values.

    A column without values has an empty list.
    """
    # Small counts are near exact in the estimate, so no column below the limit is left out, and no wide one is collected.
    estimates = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`").cast("string")).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    narrow = [c for c, n in zip(df.columns, estimates) if n < 2 * limit + 10]
    sets = [F.struct(F.lit(c).alias("column_name"), F.array_sort(F.collect_set(F.col(f"`{c}`").cast("string"))).alias("values")) for c in narrow]
    listed = df.agg(F.array(*sets).alias("columns")).select(F.explode("columns").alias("c")).select("c.*") if sets else \
        df.sparkSession.createDataFrame([], "column_name string, values array<string>")
    return listed.filter(F.size("values") < limit)
