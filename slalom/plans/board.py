"""Weekly-board jobs: moves, bulk moves, member edits and logged moves, in request order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators import board as bd
from ..operators.changes import requests_of
from ..operators.joins import lookup_join
from ..operators.ranking import rank_within
from ..operators.reports import current_of, weeks_of
from ..tables import Tables


def _replay(spark, base, kinds, mode, out=None):
    t = Tables(spark, base)
    outcomes, memberships = bd.replay_requests(t.board_requests, t.memberships, t.students, t.lesson_groups,
                                               kinds, mode)
    if out:
        memberships.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/memberships.parquet")
    return outcomes, memberships, t


def move_students(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Single weekly moves in request order with week, id, program and capacity checks."""
    outcomes, _, _ = _replay(spark, base, ["move"], "week", out)
    return outcomes.select("request_seq", "outcome")


def bulk_move(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bulk moves in request order, refused as a whole when the raw list exceeds free capacity."""
    outcomes, _, _ = _replay(spark, base, ["bulk_move"], "week", out)
    return outcomes.select("request_seq", "outcome", "moved")


def edit_membership(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add (refused if already there) and remove (idempotent) members, no capacity check."""
    outcomes, _, _ = _replay(spark, base, ["add_member", "remove_member"], "pair", out)
    return outcomes.select("request_seq", "kind", "outcome")


def move_with_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Logged moves: close the named source membership, open the target, log actor and reason."""
    outcomes, _, t = _replay(spark, base, ["logged_move"], "student", out)
    logs = outcomes.select("request_seq", "student_id", "from_group_id", "to_group_id", "moved_by_id", "reason",
                           "moved_at", "closed")
    if out:
        entries = logs.select(F.concat(F.lit("log-"), F.md5(F.col("request_seq").cast("string"))).alias("id"),
                              "student_id", "from_group_id", "to_group_id", "moved_at", "moved_by_id", "reason")
        t.movements.unionByName(entries).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/movements.parquet")
    return logs


def moves_in_order(spark: SparkSession, base: str) -> DataFrame:
    """Moves and bulk moves applied together in request order (the batch form of the move stream)."""
    outcomes, _, _ = _replay(spark, base, ["move", "bulk_move"], "week")
    return outcomes.select("request_seq", "kind", "outcome", F.coalesce("moved", F.lit(0)).alias("moved"))


def static_outcomes(board_requests: DataFrame, programs: DataFrame, groups: DataFrame,
                    students: DataFrame) -> DataFrame:
    """Outcomes of the kinds that do not touch memberships: renames, instructors, notes, advances."""
    known_groups = groups.select(F.col("id").alias("group_id"), F.lit(True).alias("_g"))
    known_students = students.select(F.col("id").alias("_sid"), F.lit(True).alias("_s")).dropDuplicates(["_sid"])
    req = requests_of(board_requests, "rename", "assign_instructor", "add_note")
    req = lookup_join(req, known_groups, "group_id", "left").withColumn("_sid", F.get(F.col("student_ids"), 0))
    req = req.join(known_students, "_sid", "left")
    ok = F.when(F.col("kind") == "rename", F.col("_g").isNotNull() & F.col("week_number").isNotNull()
                & ~is_blank("text_value")) \
        .when(F.col("kind") == "assign_instructor", F.col("_g").isNotNull() & F.col("week_number").isNotNull()) \
        .otherwise(F.col("_s").isNotNull() & ~is_blank("text_value"))
    simple = req.select("request_seq", "kind", F.when(ok, F.lit("applied")).otherwise(F.lit("refused")).alias("outcome"))
    adv = requests_of(board_requests, "advance_week")
    p = programs.select(F.col("id").alias("program_id"), weeks_of(F.col("max_weeks")).alias("_m"),
                        current_of(F.col("current_week")).alias("_c")).dropDuplicates(["program_id"])
    adv = lookup_join(adv, p, "program_id", "left")
    ranked = rank_within(adv, ["program_id"], [F.col("request_seq")], out="_j")
    accepted = F.col("_m").isNotNull() & (F.col("_c") + F.col("_j") - 1 < F.col("_m"))
    advances = ranked.select("request_seq", "kind",
                             F.when(accepted, F.lit("accepted")).otherwise(F.lit("refused")).alias("outcome"))
    return simple.unionByName(advances)


def board_in_order(spark: SparkSession, base: str) -> DataFrame:
    """Every kind of board request applied in request order (the batch form of the board stream)."""
    t = Tables(spark, base)
    outcomes, _ = bd.replay_requests(t.board_requests, t.memberships, t.students, t.lesson_groups,
                                     bd.MEMBERSHIP_KINDS, "entity")
    member_kinds = outcomes.select("request_seq", "kind", "outcome")
    return member_kinds.unionByName(static_outcomes(t.board_requests, t.programs, t.lesson_groups, t.students))
