"""Streaming weekly board: requests applied in order as they land, surviving restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import board as bd
from ..operators import changes as ch
from ..plans.board import static_outcomes
from ..tables import SCHEMAS
from .state import VersionStore

MOVE_KINDS = ["move", "bulk_move"]
MOVE_OUTCOMES = "request_seq bigint, kind string, outcome string, moved int"
BOARD_OUTCOMES = "request_seq bigint, kind string, outcome string"
STATE_TABLES = ["memberships", "movements", "weekly_names", "weekly_instructors", "programs", "student_notes"]


def _new_requests(store: VersionStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's requests not applied by an earlier batch (redelivered copies are dropped)."""
    reqs = batch.dropDuplicates(["request_seq"])
    seen = store.read_all("applied", schema="request_seq bigint", before=batch_id)
    return reqs.join(seen, "request_seq", "left_anti") if seen is not None else reqs


def _state(store: VersionStore, initial: dict, name: str, batch_id: int) -> DataFrame:
    return store.read(name, before=batch_id, schema=SCHEMAS[name]) or initial[name]


def move_batch(store: VersionStore, initial: dict):
    def apply(batch: DataFrame, batch_id: int) -> None:
        reqs = _new_requests(store, batch.filter(F.col("kind").isin(*MOVE_KINDS)), batch_id).checkpoint(eager=True)
        if reqs.isEmpty():
            return
        members = _state(store, initial, "memberships", batch_id)
        outcomes, new_members = bd.replay_requests(reqs, members, initial["students"], initial["lesson_groups"],
                                                   MOVE_KINDS, "week")
        store.write("outcomes", batch_id, outcomes.select("request_seq", "kind", "outcome",
                                                          F.coalesce("moved", F.lit(0)).alias("moved")))
        store.write("memberships", batch_id, new_members)
        store.write("applied", batch_id, reqs.select("request_seq"))
    return apply


def board_batch(store: VersionStore, initial: dict):
    def apply(batch: DataFrame, batch_id: int) -> None:
        reqs = _new_requests(store, batch, batch_id).checkpoint(eager=True)
        if reqs.isEmpty():
            return
        st = {n: _state(store, initial, n, batch_id) for n in STATE_TABLES}
        students, groups, staff = initial["students"], initial["lesson_groups"], initial["staff"]
        member_out, members = bd.replay_requests(reqs, st["memberships"], students, groups,
                                                 bd.MEMBERSHIP_KINDS, "entity")
        logs = member_out.filter(F.col("kind") == "logged_move").select(
            F.concat(F.lit("log-"), F.md5(F.col("request_seq").cast("string"))).alias("id"), "student_id",
            "from_group_id", "to_group_id", "moved_at", "moved_by_id", "reason")
        names = ch.set_weekly_names(st["weekly_names"], reqs, groups).drop("from_request")
        instructors = ch.set_weekly_instructors(st["weekly_instructors"], reqs, groups).drop("from_request")
        _, programs = ch.advance_week(st["programs"], reqs)
        _, notes = ch.append_notes(st["student_notes"], reqs, students, staff)
        outcomes = member_out.select("request_seq", "kind", "outcome").unionByName(
            static_outcomes(reqs, st["programs"], groups, students))
        store.write("outcomes", batch_id, outcomes)
        store.write("memberships", batch_id, members)
        store.write("movements", batch_id, st["movements"].unionByName(logs))
        store.write("weekly_names", batch_id, names)
        store.write("weekly_instructors", batch_id, instructors)
        store.write("programs", batch_id, programs)
        store.write("student_notes", batch_id, notes)
        store.write("applied", batch_id, reqs.select("request_seq"))
    return apply


def start_board_stream(spark: SparkSession, landing: str, initial: dict, state_root: str, checkpoint: str,
                       moves_only: bool = False, files_per_batch: int = 1):
    """Start a stream of board-request files; ``initial`` maps table names to their starting DataFrames."""
    store = VersionStore(spark, state_root)
    body = move_batch(store, initial) if moves_only else board_batch(store, initial)
    stream = (spark.readStream.schema(SCHEMAS["board_requests"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    return (stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def board_stream_results(spark: SparkSession, state_root: str, moves_only: bool = False) -> DataFrame:
    store = VersionStore(spark, state_root)
    schema = MOVE_OUTCOMES if moves_only else BOARD_OUTCOMES
    out = store.read_all("outcomes", schema=schema)
    return out if out is not None else spark.createDataFrame([], schema)


def latest_table(spark: SparkSession, state_root: str, name: str) -> DataFrame | None:
    return VersionStore(spark, state_root).read(name, schema=SCHEMAS.get(name))


def run_board_stream(spark: SparkSession, landing: str, initial: dict, state_root: str, checkpoint: str,
                     moves_only: bool = False, files_per_batch: int = 1) -> DataFrame:
    start_board_stream(spark, landing, initial, state_root, checkpoint, moves_only, files_per_batch) \
        .awaitTermination()
    return board_stream_results(spark, state_root, moves_only)
