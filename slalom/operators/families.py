"""Students who belong together: stored copies of one child, and siblings who share a contact email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import non_blank, strip_ws
from .graph import connected_components
from .reports import active_memberships, current_of


def copies_of_students(students: DataFrame) -> DataFrame:
    """``(student_id, kept_id, copies)``: the student kept for each child, and how many are merged into it.

    Two students of one program are copies when their names agree and they share a customer id or a birth date, and so
    are copies of copies.  The earliest imported one is kept.
    """
    named = students.select(F.col("id").alias("student_id"), "program_id", "ingest_seq", "birth_date",
                            non_blank("customer_id").alias("customer_id"),
                            F.lower(strip_ws("name")).alias("child")) \
        .filter(F.col("program_id").isNotNull() & (F.col("child") != ""))
    shared = F.array_compact(F.array(
        F.when(F.col("customer_id").isNotNull(), F.to_json(F.struct("program_id", "child", "customer_id"))),
        F.when(F.col("birth_date").isNotNull(), F.to_json(F.struct("program_id", "child", "birth_date")))))
    links = named.select("student_id", F.explode(shared).alias("key"))
    # Program and name stay part of the group, so two hashes that collide cannot merge different children.
    child = ["program_id", "child", "component"]
    members = named.join(connected_components(links, "student_id", "key"), "student_id")
    kept = members.groupBy(*child).agg(
        F.min_by("student_id", F.struct(F.col("ingest_seq").isNull(), "ingest_seq", "student_id")).alias("kept_id"),
        F.count(F.lit(1)).alias("copies"))
    merged = members.join(kept, child).select("student_id", "kept_id", "copies")
    return students.select(F.col("id").alias("student_id")).join(merged, "student_id", "left").select(
        "student_id", F.coalesce("kept_id", "student_id").alias("kept_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"))


def merge_copies(copies: DataFrame, students: DataFrame, memberships: DataFrame, notes: DataFrame,
                 movements: DataFrame) -> dict[str, DataFrame]:
    """New tables in which only kept students remain and every other row names the student kept."""
    gone = copies.filter("student_id <> kept_id").select("student_id", "kept_id")

    def moved(df: DataFrame) -> DataFrame:
        return df.join(gone, "student_id", "left").withColumn("student_id", F.coalesce("kept_id", "student_id")) \
            .select(*df.columns)

    return {"students": students.join(gone.select(F.col("student_id").alias("id")), "id", "left_anti"),
            "memberships": moved(memberships), "student_notes": moved(notes), "movements": moved(movements)}


def sibling_groups(students: DataFrame, programs: DataFrame, groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per student with siblings: the groups of the program's current week, and how many siblings share one.

    Siblings are counted by the set of groups they are in, so an email shared by many students is never expanded into
    pairs of students.
    """
    family = students.select(F.col("id").alias("student_id"), F.lower(strip_ws("contact_email")).alias("contact_email"),
                             "program_id").filter(~F.col("contact_email").isin("", "hoh", "guest"))
    sizes = family.groupBy("contact_email").agg((F.count(F.lit(1)) - 1).alias("siblings")).filter("siblings > 0")
    weeks = programs.select(F.col("id").alias("program_id"), current_of(F.col("current_week")).alias("week_number")) \
        .dropDuplicates(["program_id"])
    current = groups.select(F.col("id").alias("group_id"), "program_id").join(weeks, "program_id")
    placed = active_memberships(memberships).join(current, ["group_id", "week_number"]) \
        .groupBy("student_id", "program_id").agg(F.sort_array(F.collect_set("group_id")).alias("group_ids"))
    rows = family.join(sizes, "contact_email").join(weeks, "program_id", "left") \
        .join(placed, ["student_id", "program_id"], "left") \
        .withColumn("group_ids", F.coalesce("group_ids", F.array().cast("array<string>")))
    sets = rows.groupBy("contact_email", "group_ids").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("group_id", F.explode("group_ids"))
    others = sets.select("contact_email", "group_id", F.col("group_ids").alias("other_ids"), F.col("n").alias("others"))
    together = sets.join(others, ["contact_email", "group_id"]) \
        .select("contact_email", "group_ids", "other_ids", "others").distinct() \
        .groupBy("contact_email", "group_ids").agg((F.sum("others") - 1).alias("together"))
    in_group = F.coalesce("together", F.lit(0))
    return rows.join(together, ["contact_email", "group_ids"], "left").select(
        "student_id", "contact_email", "program_id", "week_number", "group_ids", "siblings",
        in_group.alias("siblings_in_group"), (in_group == F.col("siblings")).alias("same_group"))
