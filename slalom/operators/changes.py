"""Table changes driven by request tables.

Every operator takes the current tables plus a DataFrame of requests and returns
new tables (and one outcome row per request) instead of changing anything in
place.  Requests are de-duplicated on ``request_seq`` first: a redelivered
request is the same request.  Writers store each result as a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_ws
from .joins import lookup_join
from .ranking import rank_within
from .reports import current_of, weeks_of

DEFAULT_AUTHOR = "System"
SENTINEL_EMAILS = ["hoh", "guest"]


def requests_of(board_requests: DataFrame, *kinds: str) -> DataFrame:
    """Distinct requests of the given kinds (redelivered copies are identical)."""
    return board_requests.filter(F.col("kind").isin(*kinds)).dropDuplicates(["request_seq"])


def advance_week(programs: DataFrame, board_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply advance requests in order; returns ``(summary, new_programs)``.

    Request ``j`` (0-based, in request order) of a program is accepted exactly
    when ``c + j < m``, so the counts follow from the number of requests.
    """
    req = requests_of(board_requests, "advance_week").join(
        programs.select(F.col("id").alias("program_id")), "program_id", "left_semi")
    counts = req.groupBy("program_id").agg(F.count(F.lit(1)).alias("n"))
    p = programs.join(counts, programs["id"] == counts["program_id"], "left").drop(counts["program_id"])
    n = F.coalesce(F.col("n"), F.lit(0))
    room = F.greatest(weeks_of(F.col("max_weeks")) - current_of(F.col("current_week")), F.lit(0))
    accepted = F.least(n, room)
    new_week = F.when(accepted > 0, current_of(F.col("current_week")) + accepted).otherwise(F.col("current_week"))
    p = p.withColumn("_accepted", accepted).withColumn("_refused", n - accepted) \
        .withColumn("_new_week", new_week.cast("int"))
    summary = p.select(F.col("id").alias("program_id"), F.col("_new_week").alias("current_week"),
                       F.col("_accepted").cast("bigint").alias("accepted"),
                       F.col("_refused").cast("bigint").alias("refused"))
    new_programs = p.withColumn("current_week", F.col("_new_week")).select(*programs.columns)
    return summary, new_programs


def _week_plan(programs: DataFrame) -> DataFrame:
    c = current_of(F.col("current_week"))
    return programs.select(F.col("id").alias("program_id"), c.alias("from_week"), (c + 1).alias("to_week"),
                           ((c + 1) > weeks_of(F.col("max_weeks"))).alias("refused"), "current_week")


def copy_week(programs: DataFrame, memberships: DataFrame, groups: DataFrame,
              now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Copy each program's current week into the next; returns ``(plan, new_memberships, copies)``.

    The week after the current one is cleared and refilled with active copies
    of the current week's active memberships; programs already at their last
    week are refused and unchanged.
    """
    plan = _week_plan(programs)
    g = groups.select(F.col("id").alias("group_id"), "program_id")
    owned = lookup_join(memberships, g, "group_id", "left")
    ok = plan.filter(~F.col("refused")).select("program_id", "from_week", "to_week")
    tagged = lookup_join(owned, ok, "program_id", "left")
    cleared = tagged.filter(F.col("to_week").isNull() | ~F.col("week_number").eqNullSafe(F.col("to_week")))
    src = tagged.filter((F.col("week_number") == F.col("from_week")) & (F.col("is_active") == F.lit(True)))
    stamp = F.lit(now).cast("timestamp_ntz") if now else F.current_timestamp().cast("timestamp_ntz")
    copies = src.select(
        F.concat(F.lit("copy-"), F.md5(F.concat_ws("|", F.col("id"), F.col("to_week").cast("string")))).alias("id"),
        "student_id", "group_id", F.col("to_week").alias("week_number"), stamp.alias("joined_at"),
        F.lit(None).cast("timestamp_ntz").alias("left_at"), F.lit(True).alias("is_active"), "program_id")
    new = cleared.select(*memberships.columns).unionByName(copies.select(*memberships.columns))
    return plan, new, copies


def copy_week_result(programs, memberships, groups) -> DataFrame:
    """Program memberships of each program's next week after the copy."""
    plan, new, _ = copy_week(programs, memberships, groups)
    g = groups.select(F.col("id").alias("group_id"), "program_id")
    target = plan.select("program_id", F.col("to_week").alias("week_number"))
    owned = lookup_join(new, g, "group_id", "inner")
    return owned.join(target, ["program_id", "week_number"], "inner") \
        .select("program_id", "student_id", "group_id", "week_number")


def season_rollover(programs, memberships, groups) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Advance every program's week and carry its active memberships; ``(summary, programs, memberships)``."""
    plan, new_members, copies = copy_week(programs, memberships, groups)
    copied = copies.groupBy("program_id").agg(F.count(F.lit(1)).alias("copied"))
    summary = plan.join(copied, "program_id", "left").select(
        "program_id",
        F.when(F.col("refused"), F.col("current_week")).otherwise(F.col("to_week")).cast("int")
        .alias("new_current_week"),
        F.when(F.col("refused"), F.lit(0)).otherwise(F.coalesce(F.col("copied"), F.lit(0))).cast("bigint")
        .alias("copied"),
        "refused")
    moved = plan.select(F.col("program_id").alias("id"), "refused", "to_week")
    new_programs = programs.join(moved, "id", "left").withColumn(
        "current_week", F.when(F.col("refused"), F.col("current_week")).otherwise(F.col("to_week")).cast("int")) \
        .select(*programs.columns)
    return summary, new_programs, new_members


def set_weekly_names(weekly_names, board_requests, groups) -> DataFrame:
    """Upsert trimmed non-blank names per (group, week); the resulting overlay."""
    req = requests_of(board_requests, "rename").join(
        groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
    applied = req.filter(F.col("week_number").isNotNull() & ~is_blank("text_value"))
    latest = applied.groupBy("group_id", "week_number").agg(
        F.max_by(F.struct(strip_ws("text_value").alias("name"), F.col("requested_at").alias("created_at")),
                 "request_seq").alias("r"))
    from_req = latest.select("group_id", "week_number", "r.name", "r.created_at", F.lit(True).alias("from_request"))
    stored = weekly_names.groupBy("group_id", "week_number").agg(
        F.max_by(F.struct("name", "created_at"), F.struct("created_at", "name")).alias("s")) \
        .select("group_id", "week_number", "s.name", "s.created_at", F.lit(False).alias("from_request"))
    kept = stored.join(from_req.select("group_id", "week_number"), ["group_id", "week_number"], "left_anti")
    return from_req.unionByName(kept)


def refused_renames(board_requests, groups) -> DataFrame:
    req = requests_of(board_requests, "rename")
    known = groups.select(F.col("id").alias("group_id"), F.lit(True).alias("_known"))
    r = lookup_join(req, known, "group_id", "left")
    bad = F.col("_known").isNull() | F.col("week_number").isNull() | is_blank("text_value")
    return r.filter(bad).select("request_seq", "group_id", "week_number", "text_value")


def set_weekly_instructors(weekly_instructors, board_requests, groups) -> DataFrame:
    """Upsert instructors per (group, week); a null instructor clears the slot."""
    req = requests_of(board_requests, "assign_instructor").join(
        groups.select(F.col("id").alias("group_id")), "group_id", "left_semi") \
        .filter(F.col("week_number").isNotNull())
    latest = req.groupBy("group_id", "week_number").agg(
        F.max_by(F.struct("instructor_id", F.col("requested_at").alias("assigned_at")), "request_seq").alias("r"))
    from_req = latest.select("group_id", "week_number", "r.instructor_id", "r.assigned_at",
                             F.lit(True).alias("from_request"))
    key = F.struct(F.col("assigned_at"), F.col("instructor_id").isNull().alias("_n"),
                   (-F.col("instructor_id")).alias("_neg"))
    stored = weekly_instructors.groupBy("group_id", "week_number").agg(
        F.max_by(F.struct("instructor_id", "assigned_at"), key).alias("s")) \
        .select("group_id", "week_number", "s.instructor_id", "s.assigned_at", F.lit(False).alias("from_request"))
    kept = stored.join(from_req.select("group_id", "week_number"), ["group_id", "week_number"], "left_anti")
    return from_req.unionByName(kept)


def append_notes(notes, board_requests, students, staff) -> tuple[DataFrame, DataFrame]:
    """Accepted note requests as new notes numbered after the stored ones; ``(appended, new_notes)``."""
    req = requests_of(board_requests, "add_note").withColumn("student_id", F.get(F.col("student_ids"), 0))
    known = students.select(F.col("id").alias("student_id")).distinct()
    ok = req.filter(~is_blank("text_value")).join(known, "student_id", "left_semi")
    users = staff.select(F.col("id").alias("requested_by"), F.col("username"))
    ok = lookup_join(ok, users, "requested_by", "left")
    base_id = notes.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")).first()["base"]
    numbered = rank_within(ok, [], [F.col("request_seq")], out="_n").withColumn("base", F.lit(base_id))
    appended = numbered.select(
        "request_seq", (F.col("base") + F.col("_n")).cast("bigint").alias("id"), "student_id",
        F.col("text_value").alias("content"), F.coalesce(F.col("username"), F.lit(DEFAULT_AUTHOR)).alias("author"),
        F.col("requested_at").alias("created_at"), F.lit(False).alias("is_private"))
    return appended, notes.unionByName(appended.drop("request_seq"))


def repair_emails(students) -> tuple[DataFrame, DataFrame]:
    """Blank stored hoh and guest emails (any case, no trimming); ``(counts, repaired)``."""
    bad = F.lower(F.col("contact_email")).isin(*SENTINEL_EMAILS)
    counts = students.groupBy("program_id").agg(F.count_if(bad).alias("fixed"))
    repaired = students.withColumn("contact_email", F.when(bad, F.lit("")).otherwise(F.col("contact_email")))
    return counts, repaired


def remove_programs(chosen, students, groups, memberships, weekly_names, weekly_instructors, notes,
                    movements) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove the students and groups of the programs in ``chosen(program_id)`` and everything that names them.

    Returns the per-program counts and the new version of every changed table; the programs themselves stay.
    """
    gone_students = students.join(chosen, "program_id", "left_semi").select(F.col("id").alias("student_id"),
                                                                           F.col("program_id").alias("s_prog"))
    gone_groups = groups.join(chosen, "program_id", "left_semi").select(F.col("id").alias("group_id"),
                                                                       F.col("program_id").alias("g_prog"))
    m = lookup_join(memberships, gone_groups, "group_id", "left")
    m = lookup_join(m, gone_students, "student_id", "left")
    m = m.withColumn("_prog", F.coalesce(F.col("g_prog"), F.col("s_prog")))
    removed_m = m.filter(F.col("_prog").isNotNull())
    counts = (chosen
              .join(gone_students.groupBy(F.col("s_prog").alias("program_id")).agg(
                  F.count(F.lit(1)).alias("students_removed")), "program_id", "left")
              .join(gone_groups.groupBy(F.col("g_prog").alias("program_id")).agg(
                  F.count(F.lit(1)).alias("groups_removed")), "program_id", "left")
              .join(removed_m.groupBy(F.col("_prog").alias("program_id")).agg(
                  F.count(F.lit(1)).alias("memberships_removed")), "program_id", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    counts = counts.select("program_id", z("students_removed"), z("groups_removed"), z("memberships_removed"))
    sid = gone_students.select("student_id")
    gid = gone_groups.select("group_id")
    tables = {
        "students": students.join(sid.withColumnRenamed("student_id", "id"), "id", "left_anti"),
        "lesson_groups": groups.join(gid.withColumnRenamed("group_id", "id"), "id", "left_anti"),
        "memberships": m.filter(F.col("_prog").isNull()).select(*memberships.columns),
        "weekly_names": weekly_names.join(gid, "group_id", "left_anti"),
        "weekly_instructors": weekly_instructors.join(gid, "group_id", "left_anti"),
        "student_notes": notes.join(sid, "student_id", "left_anti"),
        "movements": movements.join(sid, "student_id", "left_anti")
        .join(gid.withColumnRenamed("group_id", "from_group_id"), "from_group_id", "left_anti")
        .join(gid.withColumnRenamed("group_id", "to_group_id"), "to_group_id", "left_anti")
        .select(*movements.columns),
    }
    return counts, tables


def edit_groups(groups: DataFrame, memberships: DataFrame, weekly_names: DataFrame, weekly_instructors: DataFrame,
                edits: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply base-group edits ``(edit_seq, group_id, action, value)`` in order; returns ``(outcomes, new_tables)``.

    ``rename`` sets the name (trimmed; blank is refused), ``set_instructor`` sets
    the instructor (blank clears it), ``delete`` removes the group with its
    memberships and overlays.  The last accepted edit of each field wins; edits of a
    group that is unknown or already deleted are refused.
    """
    def last(action: str, value) -> Column:
        return F.max(F.when(F.col("action") == action, F.struct("edit_seq", value.alias("value"))))

    known = groups.select(F.col("id").alias("group_id"), F.lit(True).alias("_known"))
    deleted = edits.filter("action = 'delete'").groupBy("group_id").agg(F.min("edit_seq").alias("_deleted_at"))
    e = lookup_join(lookup_join(edits, known, "group_id", "left"), deleted, "group_id", "left")
    valid = F.col("action").isin("delete", "set_instructor") | ((F.col("action") == "rename") & ~is_blank("value"))
    ok = F.coalesce(F.col("_known") & valid & F.coalesce(F.col("edit_seq") <= F.col("_deleted_at"), F.lit(True)), F.lit(False))
    outcomes = e.select("edit_seq", "group_id", "action", F.when(ok, "applied").otherwise("refused").alias("outcome"))
    fields = e.filter(ok).groupBy("group_id").agg(
        last("rename", strip_ws("value")).alias("_name"),
        last("set_instructor", F.when(~is_blank("value"), strip_ws("value"))).alias("_instructor"))
    gone = e.filter(ok & (F.col("action") == "delete")).select("group_id").distinct()
    new = groups.join(gone, groups["id"] == gone["group_id"], "left_anti").join(fields, groups["id"] == fields["group_id"], "left") \
        .withColumn("name", F.coalesce("_name.value", "name")) \
        .withColumn("instructor", F.when(F.col("_instructor").isNotNull(), F.col("_instructor.value")).otherwise(F.col("instructor")))
    dependents = {"memberships": memberships, "weekly_names": weekly_names, "weekly_instructors": weekly_instructors}
    return outcomes, {"lesson_groups": new.select(*groups.columns),
                      **{name: table.join(gone, "group_id", "left_anti").select(*table.columns) for name, table in dependents.items()}}


def _stamp(now) -> Column:
    """One moment for all tables of a run, which are written one after another."""
    return F.lit(str(now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))).cast("timestamp_ntz")


def _new_group_ids(new: DataFrame, groups: DataFrame, stamp: Column, *names: str) -> DataFrame:
    """Add ``new_id`` to groups told apart by ``program_id`` and ``names``.

    The moment and the program's latest group take part, so no later run gives an id again, whatever was renamed or
    deleted in between.
    """
    latest = groups.groupBy("program_id").agg(F.max(F.struct("created_at", "id")).alias("latest"))
    parts = [F.col(c).cast("string") for c in ("program_id", *names)]
    return new.join(latest, "program_id", "left").withColumn("new_id", F.concat(F.lit("grp-"), F.md5(F.concat_ws(
        "|", *parts, F.coalesce("latest.id", F.lit("first")), stamp.cast("string"))))).drop("latest")


def replace_week(programs, students, groups, memberships, weekly_names, weekly_instructors, dealt,
                 now=None) -> tuple[dict, DataFrame]:
    """Write a weekly deal into the tables; returns ``(new_tables, refused_programs)``.

    ``dealt`` holds ``(student_id, program_id, week_number, code, j, group_id, group_name, placed)`` from the weekly
    grouping; ``group_id`` is null for the ``j``-th group of a code where that group is still to be created, so a new
    group never mixes with an old one of its name.  The program's memberships of that week are replaced.  In week one
    the program's groups are replaced as well, with the memberships and overlays of the old groups.  Programs without
    students are refused.
    """
    stamp = _stamp(now)
    week_of = programs.select(F.col("id").alias("program_id"),
                              current_of(F.col("current_week")).alias("week_number")).dropDuplicates(["program_id"])
    with_students = students.select("program_id").distinct()
    refused = week_of.join(with_students, "program_id", "left_anti")
    first = week_of.filter(F.col("week_number") == 1).join(with_students, "program_id", "left_semi")
    placed = dealt.filter("placed")
    old_first = groups.join(first.select("program_id"), "program_id", "left_semi")
    kept_groups = groups.join(first.select("program_id"), "program_id", "left_anti")
    new_groups = _new_group_ids(placed.filter(F.col("group_id").isNull()).select("program_id", "code", "j", "group_name").distinct(),
                                groups, stamp, "code", "j")
    new_group_rows = new_groups.select(F.col("new_id").alias("id"), F.col("group_name").alias("name"), "program_id",
                                       F.lit("").alias("notes"), F.col("code").alias("ability_level"),
                                       stamp.alias("created_at"), F.lit(8).alias("max_size"),
                                       F.lit(None).cast("string").alias("instructor"))
    seated = placed.join(new_groups.select("program_id", "code", "j", "new_id"), ["program_id", "code", "j"], "left") \
        .withColumn("group_id", F.coalesce("group_id", "new_id"))
    new_members = seated.select(
        F.concat(F.lit("wk-"), F.md5(F.concat_ws("|", "student_id", "group_id", F.col("week_number").cast("string"))))
        .alias("id"), "student_id", "group_id", "week_number", stamp.alias("joined_at"),
        F.lit(None).cast("timestamp_ntz").alias("left_at"), F.lit(True).alias("is_active"))
    gone = old_first.select(F.col("id").alias("group_id"))
    g = groups.select(F.col("id").alias("group_id"), F.col("program_id").alias("_gp"))
    m = lookup_join(memberships, g, "group_id", "left").join(gone.withColumn("_gone", F.lit(True)), "group_id", "left")
    m = m.join(week_of.join(with_students, "program_id", "left_semi")
               .select(F.col("program_id").alias("_gp"), F.col("week_number").alias("_wk")), "_gp", "left")
    stay = m.filter(F.col("_gone").isNull() & ~F.coalesce(F.col("week_number") == F.col("_wk"), F.lit(False)))
    tables = {
        "lesson_groups": kept_groups.unionByName(new_group_rows.select(*groups.columns)),
        "memberships": stay.select(*memberships.columns).unionByName(new_members.select(*memberships.columns)),
        "weekly_names": weekly_names.join(gone, "group_id", "left_anti"),
        "weekly_instructors": weekly_instructors.join(gone, "group_id", "left_anti"),
    }
    return tables, refused


def replace_groups(students, groups, memberships, weekly_names, weekly_instructors, grouped,
                   keep_existing: bool = False, now=None) -> dict:
    """Write a fresh first-word grouping; old groups go (with memberships and overlays) unless kept."""
    stamp = _stamp(now)
    programs = students.filter(F.col("program_id").isNotNull()).select("program_id").distinct()
    new = _new_group_ids(grouped.select("program_id", "group_name").distinct(), groups, stamp, "group_name") \
        .withColumnRenamed("new_id", "id")
    new_rows = new.select("id", F.col("group_name").alias("name"), "program_id", F.lit("").alias("notes"),
                          F.regexp_extract("group_name", "^(.*) \\d+$", 1).alias("ability_level"),
                          stamp.alias("created_at"), F.lit(6).alias("max_size"),
                          F.lit(None).cast("string").alias("instructor"))
    members = grouped.join(new, ["program_id", "group_name"]).select(
        F.concat(F.lit("fw-"), F.md5(F.concat_ws("|", "student_id", "id"))).alias("id"), "student_id",
        F.col("id").alias("group_id"), F.lit(None).cast("int").alias("week_number"), stamp.alias("joined_at"),
        F.lit(None).cast("timestamp_ntz").alias("left_at"), F.lit(True).alias("is_active"))
    if keep_existing:
        kept, gone = groups, groups.limit(0).select(F.col("id").alias("group_id"))
    else:
        kept = groups.join(programs, "program_id", "left_anti")
        gone = groups.join(programs, "program_id", "left_semi").select(F.col("id").alias("group_id"))
    return {
        "lesson_groups": kept.unionByName(new_rows.select(*groups.columns)),
        "memberships": memberships.join(gone, "group_id", "left_anti").unionByName(members.select(*memberships.columns)),
        "weekly_names": weekly_names.join(gone, "group_id", "left_anti"),
        "weekly_instructors": weekly_instructors.join(gone, "group_id", "left_anti"),
    }


def join_labelled_groups(joining: DataFrame, groups: DataFrame, memberships: DataFrame, now=None) -> dict:
    """Add the students of ``joining(program_id, group_name, group_id, student_id)``; a null ``group_id`` is a new group."""
    stamp = _stamp(now)
    new = _new_group_ids(joining.filter(F.col("group_id").isNull()).select("program_id", "group_name").distinct(), groups, stamp, "group_name")
    new_groups = new.select(
        F.col("new_id").alias("id"), F.col("group_name").alias("name"), "program_id", F.lit("").alias("notes"),
        F.regexp_extract("group_name", r"^(.*?)\d+$", 1).alias("ability_level"), stamp.alias("created_at"),
        F.lit(None).cast("int").alias("max_size"), F.lit(None).cast("string").alias("instructor"))
    members = joining.join(new, ["program_id", "group_name"], "left").withColumn("group_id", F.coalesce("group_id", "new_id")).select(
        F.concat(F.lit("lb-"), F.md5(F.concat_ws("|", "student_id", "group_id"))).alias("id"), "student_id", "group_id",
        F.lit(None).cast("int").alias("week_number"), stamp.alias("joined_at"),
        F.lit(None).cast("timestamp_ntz").alias("left_at"), F.lit(True).alias("is_active"))
    return {"lesson_groups": groups.unionByName(new_groups.select(*groups.columns)),
            "memberships": memberships.unionByName(members.select(*memberships.columns))}


def created_program_rows(outcomes: DataFrame, now=None) -> DataFrame:
    """Program rows for names whose outcome is 'created': active, week 1 of 6."""
    return outcomes.filter(F.col("outcome") == "created").select(
        F.col("program_id").alias("id"), "name", F.lit("").alias("description"), _stamp(now).alias("created_at"),
        F.lit(6).alias("max_weeks"), F.lit(1).alias("current_week"), F.lit(True).alias("active"))
