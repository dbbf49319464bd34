import datetime as dt

from slalom.operators import board as bd
from slalom.plans import board
from slalom.tables import SCHEMAS, Tables


def sequential_model(requests, memberships, students, groups):
    """Plain-Python model: apply every request in order to the whole membership list."""
    rows = [dict(r) for r in memberships]
    sprog = {s["id"]: s["program_id"] for s in students}
    ginfo = {g["id"]: g for g in groups}
    out = {}

    def active(pred):
        return [r for r in rows if r["is_active"] and pred(r)]

    def count(group, week):
        return len(active(lambda r: r["group_id"] == group and r["week_number"] == week))

    def move_one(student, group, week, at):
        cands = active(lambda r: r["student_id"] == student and r["week_number"] == week)
        if cands:
            first = min(cands, key=lambda r: (r["joined_at"] is None, r["joined_at"] or dt.datetime.min, r["id"]))
            first.update(is_active=False, left_at=at)
        rows.append({"id": f"new{len(rows)}", "student_id": student, "group_id": group, "week_number": week,
                     "joined_at": at, "left_at": None, "is_active": True})

    seen = set()
    for q in sorted(requests, key=lambda q: q["request_seq"]):
        if q["request_seq"] in seen:
            continue
        seen.add(q["request_seq"])
        ids = q["student_ids"] or []
        first = ids[0] if ids else None
        g, w, at = q["group_id"], q["week_number"], q["requested_at"]
        info = ginfo.get(g)
        limit = info["max_size"] if info and info["max_size"] not in (None, 0) else None
        if q["kind"] == "move":
            if w is None or w == 0 or g is None:
                res = "missing"
            elif first not in sprog or info is None:
                res = "unknown"
            elif sprog[first] != info["program_id"]:
                res = "other_program"
            elif limit is not None and count(g, w) >= limit:
                res = "full"
            else:
                move_one(first, g, w, at)
                res = "moved"
        elif q["kind"] == "bulk_move":
            if not ids:
                res = "empty"
            elif info is None:
                res = "unknown"
            elif limit is not None and count(g, w) + len(ids) > limit:
                res = "full"
            else:
                for sid in ids:
                    if sid in sprog and sprog[sid] == info["program_id"]:
                        move_one(sid, g, w, at)
                res = "done"
        elif q["kind"] == "add_member":
            if first is not None and g is not None and active(lambda r: r["student_id"] == first and r["group_id"] == g):
                res = "already"
            elif g is None or first is None:
                res = "missing"
            else:
                rows.append({"id": f"new{len(rows)}", "student_id": first, "group_id": g, "week_number": w,
                             "joined_at": at, "left_at": None, "is_active": True})
                res = "added"
        elif q["kind"] == "remove_member":
            hit = active(lambda r: r["student_id"] == first and r["group_id"] == g) if first else []
            for r in hit:
                r.update(is_active=False, left_at=at)
            res = "removed" if hit else "absent"
        elif q["kind"] == "logged_move":
            if q["from_group_id"] is not None and first is not None:
                for r in active(lambda r: r["student_id"] == first and r["group_id"] == q["from_group_id"]):
                    r.update(is_active=False, left_at=at)
            if g is not None:
                rows.append({"id": f"new{len(rows)}", "student_id": first, "group_id": g, "week_number": None,
                             "joined_at": at, "left_at": None, "is_active": True})
            res = "logged"
        else:
            continue
        out[q["request_seq"]] = res
    return out, rows


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_board_replay_equals_sequential_model(spark, small):
    t = Tables(spark, small)
    want, rows = sequential_model(_dicts(t.board_requests), _dicts(t.memberships), _dicts(t.students),
                                  _dicts(t.lesson_groups))
    outcomes, memberships = bd.replay_requests(t.board_requests, t.memberships, t.students, t.lesson_groups,
                                               bd.MEMBERSHIP_KINDS, "entity")
    got = {r.request_seq: r.outcome for r in outcomes.collect()}
    assert got == want
    assert memberships.filter("is_active").count() == sum(1 for r in rows if r["is_active"])


def test_weekly_partitioning_matches_model(spark, small):
    t = Tables(spark, small)
    reqs = [r for r in _dicts(t.board_requests) if r["kind"] in ("move", "bulk_move")]
    want, _ = sequential_model(reqs, _dicts(t.memberships), _dicts(t.students), _dicts(t.lesson_groups))
    got = {r.request_seq: r.outcome for r in board.moves_in_order(spark, small).collect()}
    assert got == want


def test_moves_golden_case(spark):
    at = dt.datetime(2025, 12, 1, 9, 0)
    students = spark.createDataFrame([(s, "", s, None, "", "", "", "", "", "", "", "", "P", "", i)
                                      for i, s in enumerate(["a", "b", "c"])], SCHEMAS["students"])
    groups = spark.createDataFrame([("X", "X", "P", "", "", at, 2, None), ("Y", "Y", "P", "", "", at, 2, None)],
                                   SCHEMAS["lesson_groups"])
    members = spark.createDataFrame([("m1", "a", "X", 1, at, None, True), ("m2", "b", "X", 1, at, None, True),
                                     ("m3", "c", "Y", 1, at, None, True)], SCHEMAS["memberships"])
    reqs = [(1, "move", ["c"], "X"), (2, "move", ["a"], "Y"), (3, "move", ["c"], "X"), (4, "move", ["b"], "X"),
            (5, "bulk_move", ["b", "nobody"], "Y")]
    requests = spark.createDataFrame(
        [(seq, kind, None, g, None, 1, ids, None, None, at + dt.timedelta(minutes=seq), None)
         for seq, kind, ids, g in reqs], SCHEMAS["board_requests"])
    outcomes, _ = bd.replay_requests(requests, members, students, groups, ["move", "bulk_move"], "week")
    got = {r.request_seq: r.outcome for r in outcomes.collect()}
    assert got == {1: "full", 2: "moved", 3: "moved", 4: "full", 5: "full"}
