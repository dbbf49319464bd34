"""Table storage jobs: save and reload every entity table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import scratch_path
from ..tables import ROSTER_TABLES, SCHEMAS, Tables, read_conformed, table_path


def conform_schema(spark: SparkSession, base: str, as_of: str = "2025-09-01 00:00:00", out: str | None = None) -> DataFrame:
    """Groups and programs whose files partly lack the later columns, brought to the current schema; returns the groups.

    With ``out`` set, both tables are written there.
    """
    groups = read_conformed(spark, base, "lesson_groups", {"max_size": "8", "created_at": f"TIMESTAMP_NTZ'{as_of}'"})
    programs = read_conformed(spark, base, "programs", {"max_weeks": "6", "current_week": "1"})
    if out:
        groups.write.mode("errorifexists").parquet(table_path(out, "lesson_groups"))
        programs.write.mode("errorifexists").parquet(table_path(out, "programs"))
    return groups.select("id", "name", "program_id", "max_size", "created_at")


def roundtrip(spark: SparkSession, df: DataFrame, name: str, folder: str) -> tuple[int, int, bool]:
    """Write ``df`` to a new folder, read it back with the declared schema and compare as multisets."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    back = spark.read.schema(SCHEMAS[name]).parquet(path)
    rows_in, rows_out = df.count(), back.count()
    same = rows_in == rows_out and df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
    return rows_in, rows_out, same


def table_roundtrip(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One row per entity table: rows written, rows read back, and whether they are equal."""
    t = Tables(spark, base)
    target = folder or scratch_path(spark, "roundtrip")
    results = [(name, *roundtrip(spark, getattr(t, name), name, target)) for name in ROSTER_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_in", T.LongType()),
                           T.StructField("rows_out", T.LongType()), T.StructField("same", T.BooleanType())])
    return spark.createDataFrame(results, schema)
