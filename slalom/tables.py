"""Declared schemas of the roster tables and a loader for a folder of them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.  The
schemas below are the contract every operator relies on; ``read_table`` applies
them so a file written by another tool cannot silently change a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPORT_COLUMNS = [
    "CustomerID", "CustomerName", "BirthDate", "ProductDescription_1", "ParentName",
    "Textbox20", "Textbox37", "Textbox71", "PrimaryEmergencyContact",
    "PrimaryEmergencyPhone", "FoodAllergy", "DrugAllergy", "Medication",
    "SpecialCondition", "InventoryDate",
]

SCHEMAS: dict[str, T.StructType] = {
    "booking_export": _schema(
        ("ingest_seq", L), ("source_file", S), ("uploaded_at", TS),
        ("upload_program_id", S), ("upload_program_name", S), ("upload_strategy", S),
        *[(c, S) for c in REPORT_COLUMNS]),
    "export_cells": _schema(("file_name", S), ("sheet_name", S), ("row_no", I),
                            ("cells", T.ArrayType(S, True))),
    "programs": _schema(("id", S), ("name", S), ("description", S), ("created_at", TS),
                        ("max_weeks", I), ("current_week", I), ("active", B)),
    "students": _schema(
        ("id", S), ("customer_id", S), ("name", S), ("birth_date", D), ("ability_level", S),
        ("parent_name", S), ("contact_email", S), ("emergency_contact", S),
        ("emergency_phone", S), ("food_allergy", S), ("medication", S),
        ("special_condition", S), ("program_id", S), ("drug_allergy", S), ("ingest_seq", L)),
    "lesson_groups": _schema(("id", S), ("name", S), ("program_id", S), ("notes", S),
                             ("ability_level", S), ("created_at", TS), ("max_size", I),
                             ("instructor", S)),
    "memberships": _schema(("id", S), ("student_id", S), ("group_id", S), ("week_number", I),
                           ("joined_at", TS), ("left_at", TS), ("is_active", B)),
    "weekly_names": _schema(("group_id", S), ("week_number", I), ("name", S),
                            ("created_at", TS)),
    "weekly_instructors": _schema(("group_id", S), ("week_number", I), ("instructor_id", L),
                                  ("assigned_at", TS)),
    "movements": _schema(("id", S), ("student_id", S), ("from_group_id", S),
                         ("to_group_id", S), ("moved_at", TS), ("moved_by_id", L),
                         ("reason", S)),
    "board_requests": _schema(
        ("request_seq", L), ("kind", S), ("program_id", S), ("group_id", S),
        ("from_group_id", S), ("week_number", I), ("student_ids", T.ArrayType(S, True)),
        ("text_value", S), ("instructor_id", L), ("requested_at", TS), ("requested_by", L)),
    "student_notes": _schema(("id", L), ("student_id", S), ("content", S), ("author", S),
                             ("created_at", TS), ("is_private", B)),
    "staff": _schema(("id", L), ("username", S), ("email", S), ("active", B),
                     ("roles", T.ArrayType(S, True))),
}

ROSTER_TABLES = ["programs", "students", "lesson_groups", "memberships", "weekly_names",
                 "weekly_instructors", "movements", "student_notes", "staff"]

# Row tables whose per-row work (cleaning, parsing) is worth spreading over all
# cores when the files arrive in fewer splits than the session can run at once.
SPREAD_TABLES = {"booking_export", "export_cells"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin over the session's parallelism when the scan yields fewer splits.

    A large input normally arrives in many splits and is left alone; a file
    stored as one row group would otherwise put all row-wise work in one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    return spread(df) if name in SPREAD_TABLES else df


def read_conformed(spark: SparkSession, base: str, name: str, defaults: dict[str, str]) -> DataFrame:
    """Read a table whose files may be of older layouts.

    ``defaults`` gives a column's value, as an SQL literal, for the rows of every file that lacks the column.  Files that have it keep
    their values, nulls included.
    """
    def defaulted(field: T.StructField) -> T.StructField:
        value = defaults.get(field.name)
        return T.StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": value, "CURRENT_DEFAULT": value} if value else {})

    schema = T.StructType([defaulted(f) for f in SCHEMAS[name].fields])
    rows = spark.read.schema(schema).parquet(table_path(base, name))
    return rows.select(*[F.col(c).alias(c, metadata={}) for c in rows.columns])


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).students``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
