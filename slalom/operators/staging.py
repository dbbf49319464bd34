"""Staged upload: abilities, ages and proposed groups of each uploaded file.

Each ``source_file`` of a booking export is one upload.  Rows get the last token
of the product description as ability, a strict ``d-MMM-yy`` birth date and an
age in years at the file's program start; within each (file, ability) rows are
ordered youngest first and cut into groups of at most ``k``.  The summary,
profile, group and instructor views and the six-table report bundle are
projections of that one grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.abilities import ability_last_token
from ..functions.dates import DEFAULT_AS_OF, as_date, inventory_start, strict_short_date
from ..functions.text import strip_ws
from .joins import lookup_join
from .ranking import chunk_number, rank_within

GROUP_SIZE = 6

MOVEMENT_TEMPLATE = T.StructType([
    T.StructField("Week", T.IntegerType()), T.StructField("Date", T.DateType()),
    T.StructField("CustomerID", T.StringType()), T.StructField("StudentName", T.StringType()),
    T.StructField("FromGroup", T.StringType()), T.StructField("ToGroup", T.StringType()),
    T.StructField("Reason", T.StringType()), T.StructField("EnteredBy", T.StringType())])

PROGRESS_TEMPLATE = T.StructType([
    T.StructField("Week", T.IntegerType()), T.StructField("CustomerID", T.StringType()),
    T.StructField("GroupAtStart", T.StringType()), T.StructField("AbilityFocus", T.StringType()),
    T.StructField("Milestones", T.StringType()), T.StructField("CoachNotes", T.StringType()),
    T.StructField("Attendance", T.StringType())])


def file_starts(bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Program start per file: InventoryDate of its first row, else ``as_of``."""
    first = bookings.groupBy("source_file").agg(
        F.min_by("InventoryDate", "ingest_seq").alias("_first_inventory"))
    return first.select("source_file", F.coalesce(inventory_start("_first_inventory"),
                                                  as_date(as_of)).alias("program_start"))


def stage_rows(bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ability, birth_date, program_start, age_days and age to booking rows."""
    starts = file_starts(bookings, as_of)
    staged = lookup_join(bookings, starts, "source_file", "left")
    birth = strict_short_date("BirthDate")
    days = F.coalesce(F.datediff(F.col("program_start"), birth), F.lit(0))
    return (staged
            .withColumn("ability", ability_last_token("ProductDescription_1"))
            .withColumn("birth_date", birth)
            .withColumn("age_days", days)
            .withColumn("age", days / F.lit(365.25)))


def propose_groups(staged: DataFrame, k: int = GROUP_SIZE, split_threshold=None) -> DataFrame:
    """Cut each (file, ability) into groups of ``k``, youngest first; label ``IZ1-2``."""
    kwargs = {} if split_threshold is None else {"split_threshold": split_threshold}
    ranked = rank_within(staged, ["source_file", "ability"],
                         [F.col("age_days").asc(), F.col("CustomerName").asc_nulls_last(),
                          F.col("ingest_seq").asc()], out="_rank", **kwargs)
    return (ranked.withColumn("group_no", chunk_number("_rank", k))
            .withColumn("proposed_group",
                        F.concat(F.col("ability"), F.lit("-"), F.col("group_no").cast("string")))
            .drop("_rank"))


def stage_upload(bookings: DataFrame, as_of=DEFAULT_AS_OF, k: int = GROUP_SIZE,
                 split_threshold=None) -> DataFrame:
    """One row per booking row with its ability, age and proposed group."""
    return propose_groups(stage_rows(bookings, as_of), k, split_threshold)


def group_summary(grouped: DataFrame) -> DataFrame:
    """Per proposed group: ability, rows with a CustomerID, mean age (missing ages as 0)."""
    return (grouped.groupBy("source_file", "proposed_group")
            .agg(F.first("ability").alias("ability"),
                 F.count("CustomerID").alias("num_students"),
                 (F.sum("age_days") / F.count(F.lit(1)) / F.lit(365.25)).alias("avg_age")))


def student_profiles(grouped: DataFrame) -> DataFrame:
    """Profile view: one row per booking row with cleaned fields and proposed group."""
    return grouped.select("ingest_seq", *_profile_columns())


def group_view(grouped: DataFrame) -> DataFrame:
    """Group view: proposed group with the member's contact details."""
    return grouped.select(*_group_columns())


def report_bundle(grouped: DataFrame) -> dict[str, DataFrame]:
    """The six report tables of a staged upload, each keyed by ``source_file``.

    Rows are in ability, age, name order; the movement and progress tables are
    empty templates for staff to fill in.
    """
    spark = grouped.sparkSession
    summary = group_summary(grouped).select(
        "source_file", F.col("proposed_group").alias("ProposedGroupID"),
        F.col("ability").alias("Ability"), F.col("num_students").alias("NumStudents"),
        F.col("avg_age").alias("AvgAge"))
    instructors = summary.select("source_file", "ProposedGroupID", "Ability",
                                 F.lit("").alias("Instructor"))
    profiles = grouped.select("source_file", *_profile_columns())
    groups = grouped.select("source_file", *_group_columns())
    movements = spark.createDataFrame([], T.StructType(
        [T.StructField("source_file", T.StringType())] + MOVEMENT_TEMPLATE.fields))
    progress = spark.createDataFrame([], T.StructType(
        [T.StructField("source_file", T.StringType())] + PROGRESS_TEMPLATE.fields))
    return {"summary": summary, "instructors": instructors, "profiles": profiles,
            "groups": groups, "movements": movements, "progress": progress}


def _profile_columns():
    return [
        "CustomerID", "CustomerName", F.col("birth_date").alias("BirthDate"),
        F.col("age").alias("Age"), F.col("ability").alias("Ability"), "ParentName",
        F.col("Textbox37").alias("Email"), F.col("PrimaryEmergencyContact").alias("EmergencyName"),
        F.col("PrimaryEmergencyPhone").alias("EmergencyPhone"), "FoodAllergy", "DrugAllergy",
        "Medication", "SpecialCondition", F.col("proposed_group").alias("ProposedGroupID")]


def _group_columns():
    return [
        F.col("proposed_group").alias("ProposedGroupID"), "CustomerID", "CustomerName",
        F.col("ability").alias("Ability"), F.col("age").alias("Age"), "ParentName",
        F.col("Textbox37").alias("Email"), F.col("PrimaryEmergencyPhone").alias("EmergencyPhone")]


def latest_upload(bookings: DataFrame) -> DataFrame:
    """The one file with the greatest uploaded_at (ties: greatest first ingest_seq)."""
    files = bookings.groupBy("source_file").agg(F.max("uploaded_at").alias("_up"),
                                                 F.min("ingest_seq").alias("_first"))
    top = files.orderBy(F.col("_up").desc(), F.col("_first").desc()).limit(1).select("source_file")
    return bookings.join(F.broadcast(top), "source_file", "left_semi")


def replace_roster(grouped: DataFrame) -> dict[str, DataFrame]:
    """New students, groups and week-1 memberships from the grouped rows of one upload, and the rejected rows.

    A student is one per number in CustomerID (its first row wins); rows whose trimmed id is not all digits, or
    too large for a 64-bit number, are rejected.
    """
    cid = strip_ws("CustomerID")
    valid = grouped.withColumn("_cid", F.when(cid.rlike(r"^\d+$"), cid).try_cast("bigint"))
    rejected = valid.filter("_cid is null").drop("_cid")
    firsts = (valid.filter("_cid is not null")
              .groupBy("_cid")
              .agg(F.min_by(F.struct("ingest_seq", "proposed_group", "CustomerName", "ability",
                                     "birth_date"), "ingest_seq").alias("r")))
    students = firsts.select(F.col("_cid").alias("customer_id"),
                             F.col("r.CustomerName").alias("name"),
                             F.col("r.birth_date").alias("birth_date"),
                             F.col("r.ability").alias("ability"),
                             F.col("r.proposed_group").alias("group_code"),
                             F.col("r.ingest_seq").alias("ingest_seq"))
    groups = grouped.select(F.col("proposed_group").alias("code"), "ability").distinct()
    memberships = students.select("customer_id", "group_code", F.lit(1).alias("week"),
                                  F.lit(True).alias("is_active"))
    return {"students": students, "lesson_groups": groups, "memberships": memberships, "rejected_rows": rejected}
