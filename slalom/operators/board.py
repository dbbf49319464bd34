"""Ordered replay of weekly-board requests that change memberships.

Kinds: ``move`` (one student, with checks), ``bulk_move`` (a list, all or
nothing on capacity), ``add_member`` / ``remove_member`` (no capacity check) and
``logged_move`` (no checks, logs a movement).  Each request sees the state left
by every earlier one, so requests are applied in ``request_seq`` order; but two
requests interact only through the students and groups they touch.  Requests
and the requested students' active memberships are therefore split into
connected components over those entities (per week when only weekly moves are
involved) and each component is replayed in order, in parallel with the others.
A group ties its requests together only in weeks in which it may or may not fill up:
where all requested additions fit, or too few members can leave, every outcome is
known beforehand.  Capacity counts of target groups are pre-aggregated by Spark, so a
component carries only its requests and the memberships of its own students.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, ship_package
from .changes import requests_of
from .graph import connected_components
from .joins import lookup_join
from .ordered import map_components

CAPACITY_MODES = ["week", "entity"]
MEMBERSHIP_KINDS = ["move", "bulk_move", "logged_move", "add_member", "remove_member"]

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampNTZType()

REPLAY_OUT = T.StructType([T.StructField(n, t) for n, t in [
    ("row_kind", S), ("request_seq", L), ("kind", S), ("outcome", S), ("moved", I), ("closed", B),
    ("student_id", S), ("from_group_id", S), ("to_group_id", S), ("moved_by_id", L), ("reason", S),
    ("moved_at", TS), ("id", S), ("group_id", S), ("week_number", I), ("joined_at", TS), ("left_at", TS),
    ("is_active", B)]])


def _wk(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("~"))


def _group_key(week: Column) -> Column:
    return F.concat_ws("|", F.lit("g"), "group_id", _wk(week))


def _all_weeks(req: DataFrame) -> DataFrame:
    """Students of whom a request concerns the memberships of every week."""
    return req.filter(~F.col("kind").isin("move", "bulk_move")).select(F.get(F.col("student_ids"), 0).alias("_sid")).distinct()


def _by_student(rows: DataFrame, student: str, all_weeks: DataFrame) -> DataFrame:
    """Add the ``key`` of each row's student: for the row's week alone unless the student is one of ``all_weeks``."""
    found = rows.join(all_weeks, rows[student] == all_weeks["_sid"], "left")
    return found.withColumn("key", F.concat_ws("|", F.lit("s"), student, F.when(F.col("_sid").isNull(), _wk(F.col("week_number"))))).drop("_sid")


def _request_keys(req: DataFrame, mode: str) -> DataFrame:
    """Entity keys each request touches, under the given partitioning mode."""
    ids = req.select("request_seq", "week_number", "group_id", "from_group_id",
                     F.explode_outer("student_ids").alias("sid"))
    first = req.select("request_seq", "week_number", "group_id", F.get(F.col("student_ids"), 0).alias("sid"))
    if mode == "week":
        keys = [ids.select("request_seq", F.concat_ws("|", F.lit("s"), "sid", _wk(F.col("week_number"))).alias("key"))
                .filter(F.col("sid").isNotNull())]
    elif mode == "pair":
        keys = [first.select("request_seq", F.concat_ws("|", F.lit("p"), "sid", "group_id").alias("key"))
                .filter(F.col("sid").isNotNull() & F.col("group_id").isNotNull())]
    elif mode == "student":
        keys = [first.select("request_seq", F.concat_ws("|", F.lit("s"), "sid").alias("key"))
                .filter(F.col("sid").isNotNull())]
    else:
        keys = [_by_student(ids.filter(F.col("sid").isNotNull()), "sid", _all_weeks(req)).select("request_seq", "key")]
    if mode in CAPACITY_MODES:
        keys.append(req.filter("tied").select("request_seq", _group_key(F.col("opened_week")).alias("key")))
    keys.append(req.select("request_seq", F.concat(F.lit("q|"), F.col("request_seq").cast("string")).alias("key")))
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.select(F.concat(F.lit("q"), F.col("request_seq").cast("string")).alias("node"), "key")


def _membership_keys(rows: DataFrame, mode: str, req: DataFrame) -> DataFrame:
    """Keys of the requested students' memberships.

    A membership always belongs with its student.  It ties to its group only
    when that group may fill up in its week; ``rows.linked`` says so.
    """
    node = F.concat(F.lit("m"), F.col("id"))
    if mode == "week":
        own = F.concat_ws("|", F.lit("s"), "student_id", _wk(F.col("week_number")))
    elif mode == "pair":
        own = F.concat_ws("|", F.lit("p"), "student_id", "group_id")
    elif mode == "student":
        own = F.concat_ws("|", F.lit("s"), "student_id")
    else:
        rows, own = _by_student(rows, "student_id", _all_weeks(req)), F.col("key")
    out = rows.select(node.alias("node"), own.alias("key")) \
        .unionByName(rows.filter("linked").select(node.alias("node"), _group_key(F.col("week_number")).alias("key")))
    return out.filter(F.col("key").isNotNull())


def with_room(req: DataFrame, memberships: DataFrame, live: DataFrame) -> DataFrame:
    """Keep a group's ``max_size`` only where the order of requests decides who still fits; ``tied`` says where.

    The members at the start and all requested additions bound a group's size from above; without the members that any
    request names (``live``) they bound it from below.  A group that cannot fill up has no limit (null), and one that stays full
    has the limit -1, which nothing passes.
    """
    def members(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("group_id").alias("m_group"), F.col("week_number").alias("m_week")) \
            .agg(F.count(F.lit(1)).alias(name))

    opened = req.withColumn("opened_week", F.when(F.col("kind") != "logged_move", F.col("week_number")))
    wanted = opened.filter((F.col("max_size") > 0) & (F.col("kind") != "remove_member")) \
        .groupBy("group_id", "opened_week", "max_size") \
        .agg(F.sum(F.when(F.col("kind") == "bulk_move", F.size("student_ids")).otherwise(1)).alias("wanted"))
    for rows, name in ((memberships.filter("is_active"), "members"), (live, "leaving")):
        same = F.col("group_id").eqNullSafe(F.col("m_group")) & F.col("opened_week").eqNullSafe(F.col("m_week"))
        wanted = wanted.join(members(rows, name), same, "left").drop("m_group", "m_week").fillna(0, [name])
    limit = F.when(F.col("members") - F.col("leaving") >= F.col("max_size"), -1) \
        .when(F.col("members") + F.col("wanted") > F.col("max_size"), F.col("max_size"))
    room = wanted.select(F.col("group_id").alias("r_group"), F.col("opened_week").alias("r_week"), limit.cast("int").alias("limit"))
    return opened.drop("max_size").join(room, (F.col("group_id") == F.col("r_group")) & F.col("opened_week").eqNullSafe(F.col("r_week")), "left") \
        .drop("r_group", "r_week").withColumnRenamed("limit", "max_size").withColumn("tied", F.coalesce(F.col("max_size") > 0, F.lit(False)))


def prepared_requests(board_requests: DataFrame, kinds: list[str], students: DataFrame,
                      groups: DataFrame) -> DataFrame:
    """Distinct requests with target-group facts and, per listed student, whether it exists and its program."""
    req = requests_of(board_requests, *kinds)
    ex = req.select("request_seq", F.posexplode("student_ids").alias("pos", "sid"))
    sinfo = students.select(F.col("id").alias("sid"), F.col("program_id").alias("s_prog")) \
        .dropDuplicates(["sid"]).withColumn("s_known", F.lit(True))
    ex = lookup_join(ex, sinfo, "sid", "left")
    lists = ex.groupBy("request_seq").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("s_known", F.lit(False)).alias("k"),
                                             "s_prog"))).alias("_info"))
    lists = lists.select("request_seq", F.transform("_info", lambda x: x["k"]).alias("s_known"),
                         F.transform("_info", lambda x: x["s_prog"]).alias("s_progs"))
    ginfo = groups.select(F.col("id").alias("group_id"), F.col("program_id").alias("g_prog"), "max_size") \
        .dropDuplicates(["group_id"]).withColumn("g_known", F.lit(True))
    req = lookup_join(req, ginfo, "group_id", "left")
    return req.join(lists, "request_seq", "left").withColumn("g_known", F.coalesce("g_known", F.lit(False)))


def _same(a, b) -> bool:
    return (a is None and b is None) or (a is not None and b is not None and a == b)


def _row_id(request_seq, student, pos) -> str:
    return "mv-" + hashlib.md5(f"{request_seq}|{student}|{pos}".encode()).hexdigest()


def _int(v):
    return None if v is None else int(v)


def replay_board(records: list[dict]) -> list[dict]:
    """Apply one component's requests in order; return outcomes and changed memberships."""
    rows: dict = {}
    by_student = defaultdict(set)
    counts: dict = {}
    for r in records:
        if r["row_kind"] == "cnt":
            counts[(r["c_group"], _int(r["c_week"]))] = int(r["c_count"])
        elif r["row_kind"] == "mem":
            rows[r["m_id"]] = {"id": r["m_id"], "student_id": r["m_student"], "group_id": r["m_group"],
                               "week_number": _int(r["m_week"]), "joined_at": r["m_joined"],
                               "left_at": r["m_left"], "is_active": True, "changed": False}
            by_student[r["m_student"]].add(r["m_id"])

    def close(rid, at):
        row = rows[rid]
        row.update(is_active=False, left_at=at, changed=True)
        key = (row["group_id"], row["week_number"])
        if key in counts:
            counts[key] -= 1

    def open_row(rid, student, group, week, at):
        rows[rid] = {"id": rid, "student_id": student, "group_id": group, "week_number": week,
                     "joined_at": at, "left_at": None, "is_active": True, "changed": True}
        by_student[student].add(rid)
        key = (group, week)
        if key in counts:
            counts[key] += 1

    def active_of(student, pred):
        return [rid for rid in by_student.get(student, ()) if rows[rid]["is_active"] and pred(rows[rid])]

    def earliest_in_week(student, week):
        cands = active_of(student, lambda r: _same(r["week_number"], week))
        if not cands:
            return None
        return min(cands, key=lambda rid: (rows[rid]["joined_at"] is None,
                                           rows[rid]["joined_at"] or pd.Timestamp.min, rid))

    def move_one(seq, student, group, week, at, pos):
        rid = earliest_in_week(student, week)
        if rid is not None:
            close(rid, at)
        open_row(_row_id(seq, student, pos), student, group, week, at)

    out = []
    reqs = sorted((r for r in records if r["row_kind"] == "req"), key=lambda r: r["request_seq"])
    for q in reqs:
        seq, kind = int(q["request_seq"]), q["kind"]
        ids = list(q["student_ids"]) if q["student_ids"] is not None else []
        known = list(q["s_known"]) if q["s_known"] is not None else []
        progs = list(q["s_progs"]) if q["s_progs"] is not None else []
        group, week, at = q["group_id"], _int(q["week_number"]), q["requested_at"]
        limit = _int(q["max_size"])
        limit = limit if limit not in (None, 0) else None
        rec = {"row_kind": "outcome", "request_seq": seq, "kind": kind, "moved": 0, "closed": None}
        first = ids[0] if ids else None
        if kind == "move":
            if week is None or week == 0 or group is None:
                outcome = "missing"
            elif first is None or not known or not known[0] or not q["g_known"]:
                outcome = "unknown"
            elif not _same(progs[0], q["g_prog"]):
                outcome = "other_program"
            elif limit is not None and counts.get((group, week), 0) >= limit:
                outcome = "full"
            else:
                move_one(seq, first, group, week, at, 0)
                outcome, rec["moved"] = "moved", 1
        elif kind == "bulk_move":
            if not ids:
                outcome = "empty"
            elif group is None or not q["g_known"]:
                outcome = "unknown"
            elif limit is not None and counts.get((group, week), 0) + len(ids) > limit:
                outcome = "full"
            else:
                moved = 0
                for pos, sid in enumerate(ids):
                    if sid is None or not known[pos] or not _same(progs[pos], q["g_prog"]):
                        continue
                    move_one(seq, sid, group, week, at, pos)
                    moved += 1
                outcome, rec["moved"] = "done", moved
        elif kind == "add_member":
            inside = first is not None and group is not None and \
                bool(active_of(first, lambda r: r["group_id"] == group))
            if inside:
                outcome = "already"
            elif group is None or first is None:
                outcome = "missing"
            else:
                open_row(_row_id(seq, first, 0), first, group, week, at)
                outcome = "added"
        elif kind == "remove_member":
            hit = active_of(first, lambda r: r["group_id"] == group) if first is not None else []
            for rid in hit:
                close(rid, at)
            outcome = "removed" if hit else "absent"
        else:
            source = q["from_group_id"]
            closed = False
            if source is not None and first is not None:
                for rid in active_of(first, lambda r: r["group_id"] == source):
                    close(rid, at)
                    closed = True
            if group is not None:
                open_row(_row_id(seq, first, 0), first, group, None, at)
            outcome = "logged"
            rec.update(closed=closed, student_id=first, from_group_id=source, to_group_id=group,
                       moved_by_id=_int(q["requested_by"]), reason=q["text_value"], moved_at=at)
        rec["outcome"] = outcome
        out.append(rec)
    for row in rows.values():
        if row["changed"]:
            out.append({"row_kind": "row", **{k: v for k, v in row.items() if k != "changed"}})
    return out


def replay_requests(board_requests: DataFrame, memberships: DataFrame, students: DataFrame,
                    groups: DataFrame, kinds: list[str], mode: str) -> tuple[DataFrame, DataFrame]:
    """Apply membership requests of ``kinds``; returns ``(outcomes, new_memberships)``.

    ``mode`` picks the entities that tie requests together: ``week`` (student
    and group per week; weekly moves only), ``pair`` (student and group; adds
    and removes), ``student`` (logged moves) or ``entity`` (any mix).
    """
    spark = board_requests.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    req = prepared_requests(board_requests, kinds, students, groups).checkpoint(eager=True)
    requested = req.select(F.explode("student_ids").alias("student_id")).distinct()
    live = memberships.filter(F.col("is_active") == F.lit(True)).join(requested, "student_id", "left_semi")
    req = with_room(req, memberships, live).checkpoint(eager=True)
    tight = req.filter("tied").select(F.col("group_id").alias("_tg"), F.col("opened_week").alias("_tw")).distinct()
    linked = live.join(tight.withColumn("linked", F.lit(True)), (live["group_id"] == tight["_tg"]) & live["week_number"].eqNullSafe(tight["_tw"]), "left") \
        .withColumn("linked", F.coalesce("linked", F.lit(False))).select(*live.columns, "linked")
    comps = connected_components(_request_keys(req, mode).unionByName(_membership_keys(linked, mode, req)))
    req_c = req.join(comps.filter(F.col("node").startswith("q"))
                     .select(F.expr("CAST(substring(node, 2) AS BIGINT)").alias("request_seq"), "component"),
                     "request_seq")
    mem_c = live.join(comps.filter(F.col("node").startswith("m"))
                      .select(F.expr("substring(node, 2)").alias("id"), "component"), "id")
    targets = req_c.filter(F.col("tied") & F.col("kind").isin("move", "bulk_move")).select(
        "component", F.col("group_id").alias("c_group"), F.col("week_number").alias("c_week")) \
        .filter(F.col("c_group").isNotNull()).distinct()
    active_counts = memberships.filter(F.col("is_active") == F.lit(True)).groupBy("group_id", "week_number") \
        .agg(F.count(F.lit(1)).alias("c_count"))
    counts = targets.join(active_counts, (targets["c_group"] == active_counts["group_id"]) &
                          targets["c_week"].eqNullSafe(active_counts["week_number"]), "left") \
        .select("component", "c_group", "c_week", F.coalesce("c_count", F.lit(0)).alias("c_count"))
    blank = {"request_seq": L, "kind": S, "group_id": S, "from_group_id": S, "week_number": I,
             "student_ids": T.ArrayType(S), "s_known": T.ArrayType(B), "s_progs": T.ArrayType(S),
             "g_known": B, "g_prog": S, "max_size": I, "requested_at": TS, "requested_by": L, "text_value": S,
             "m_id": S, "m_student": S, "m_group": S, "m_week": I, "m_joined": TS, "m_left": TS,
             "c_group": S, "c_week": I, "c_count": L}

    def shape(df, kind, present):
        cols = [F.lit(kind).alias("row_kind"), F.col("component")]
        for name, typ in blank.items():
            cols.append(present[name].cast(typ).alias(name) if name in present else F.lit(None).cast(typ).alias(name))
        return df.select(*cols)

    req_part = shape(req_c, "req", {n: F.col(n) for n in ["request_seq", "kind", "group_id", "from_group_id",
                                                         "week_number", "student_ids", "s_known", "s_progs",
                                                         "g_known", "g_prog", "max_size", "requested_at",
                                                         "requested_by", "text_value"]})
    mem_part = shape(mem_c, "mem", {"m_id": F.col("id"), "m_student": F.col("student_id"),
                                    "m_group": F.col("group_id"), "m_week": F.col("week_number"),
                                    "m_joined": F.col("joined_at"), "m_left": F.col("left_at")})
    cnt_part = shape(counts, "cnt", {n: F.col(n) for n in ["c_group", "c_week", "c_count"]})
    work = req_part.unionByName(mem_part).unionByName(cnt_part)
    replayed = map_components(work, "component", ["row_kind", "request_seq"], replay_board,
                              REPLAY_OUT).checkpoint(eager=True)
    outcomes = replayed.filter(F.col("row_kind") == "outcome").drop("row_kind")
    changed = replayed.filter(F.col("row_kind") == "row").select(*memberships.columns)
    new_memberships = memberships.join(changed.select("id"), "id", "left_anti").unionByName(changed)
    return outcomes, new_memberships
