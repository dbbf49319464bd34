"""Read-only views of the stored roster: boards, rosters, directories and counts.

All of them are joins and aggregations over whole tables.  Dimension tables
(programs, groups, staff) are joined through :func:`lookup_join`, which
broadcasts them only after checking their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, age_floor365
from ..functions.text import strip_ws
from .joins import lookup_join
from .ranking import rank_within

DEFAULT_WEEKS = 6
DEFAULT_GROUP_LIMIT = 8
COLOUR_SLOTS = 15
SENTINELS_EXACT = ["hoh", "guest", "HOH", "Guest"]


def weeks_of(max_weeks: Column) -> Column:
    return F.coalesce(max_weeks, F.lit(DEFAULT_WEEKS))


def current_of(current_week: Column) -> Column:
    return F.coalesce(current_week, F.lit(1))


def program_weeks(programs: DataFrame) -> DataFrame:
    """One row per program and week 1 .. max_weeks (6 if unset), flagging the current week."""
    m = weeks_of(F.col("max_weeks"))
    return (programs.filter(m >= 1)
            .select(F.col("id").alias("program_id"),
                    F.explode(F.sequence(F.lit(1), m)).alias("week_number"),
                    current_of(F.col("current_week")).alias("_cur"))
            .select("program_id", "week_number", (F.col("week_number") == F.col("_cur")).alias("is_current")))


def group_weeks(groups: DataFrame, programs: DataFrame) -> DataFrame:
    """Every group with each week of its program (6 weeks for unknown programs)."""
    p = programs.select(F.col("id").alias("program_id"), "max_weeks").dropDuplicates(["program_id"])
    g = lookup_join(groups, p, "program_id", "left")
    m = weeks_of(F.col("max_weeks"))
    return g.filter(m >= 1).withColumn("week_number", F.explode(F.sequence(F.lit(1), m)))


def active_memberships(memberships: DataFrame) -> DataFrame:
    return memberships.filter(F.col("is_active") == F.lit(True))


def latest_overlay_names(weekly_names: DataFrame) -> DataFrame:
    """One weekly name per (group, week): the latest created_at, ties to the greatest name."""
    return weekly_names.groupBy("group_id", "week_number").agg(
        F.max_by("name", F.struct("created_at", "name")).alias("weekly_name"))


def latest_overlay_instructors(weekly_instructors: DataFrame) -> DataFrame:
    """One instructor per (group, week): latest assigned_at, ties to the lowest id (null lowest)."""
    key = F.struct(F.col("assigned_at"),
                   F.when(F.col("instructor_id").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_n"),
                   (-F.col("instructor_id")).alias("_neg"))
    return weekly_instructors.groupBy("group_id", "week_number").agg(
        F.max_by("instructor_id", key).alias("instructor_id"))


def weekly_board(groups, programs, memberships, weekly_names, weekly_instructors, staff,
                 students) -> DataFrame:
    """Per group and week: display name, instructor and sorted active members."""
    gw = group_weeks(groups.select(F.col("id").alias("group_id"), F.col("name").alias("base_name"),
                                   "program_id"), programs)
    names = latest_overlay_names(weekly_names)
    instr = latest_overlay_instructors(weekly_instructors)
    users = staff.select(F.col("id").alias("instructor_id"), F.col("username"))
    instr = lookup_join(instr, users, "instructor_id", "left")
    known = students.select(F.col("id").alias("student_id")).distinct()
    members = (active_memberships(memberships).select("student_id", "group_id", "week_number")
               .join(known, "student_id", "left_semi")
               .groupBy("group_id", "week_number")
               .agg(F.array_sort(F.collect_set("student_id")).alias("members")))
    board = (gw.join(names, ["group_id", "week_number"], "left")
             .join(instr, ["group_id", "week_number"], "left")
             .join(members, ["group_id", "week_number"], "left"))
    members_col = F.coalesce(F.col("members"), F.array().cast("array<string>"))
    return board.select("group_id", "week_number",
                        F.coalesce(F.col("weekly_name"), F.col("base_name")).alias("display_name"),
                        F.col("username").alias("instructor"),
                        F.size(members_col).cast("int").alias("member_count"),
                        members_col.alias("members"))


def group_occupancy(groups, programs, memberships) -> DataFrame:
    """Active memberships per group and week, and over all weeks, as ``n/max``."""
    g = groups.select(F.col("id").alias("group_id"), "program_id", "max_size")
    gw = group_weeks(g, programs).select("group_id", "week_number", "max_size")
    all_weeks = g.select("group_id", F.lit(None).cast("int").alias("week_number"), "max_size")
    act = active_memberships(memberships)
    per_week = act.groupBy("group_id", "week_number").agg(F.count(F.lit(1)).alias("active"))
    overall = act.groupBy("group_id").agg(F.count(F.lit(1)).alias("active")) \
        .withColumn("week_number", F.lit(None).cast("int"))
    weekly = gw.join(per_week.filter(F.col("week_number").isNotNull()), ["group_id", "week_number"], "left")
    total = all_weeks.join(overall.drop("week_number"), "group_id", "left")
    both = weekly.unionByName(total)
    shown = F.when(F.coalesce(F.col("max_size"), F.lit(0)) == 0, F.lit(DEFAULT_GROUP_LIMIT)) \
        .otherwise(F.col("max_size"))
    active = F.coalesce(F.col("active"), F.lit(0))
    return both.select("group_id", "week_number", active.alias("active"),
                       shown.cast("int").alias("max_size_shown"),
                       F.concat_ws("/", active.cast("string"), shown.cast("string")).alias("occupancy"))


def group_rosters(memberships, students) -> DataFrame:
    """Active memberships of existing students with their details."""
    s = students.select(F.col("id").alias("student_id"), "name", "ability_level", "birth_date")
    return (active_memberships(memberships).join(s, "student_id", "inner")
            .select(F.col("id").alias("membership_id"), "group_id", "week_number", "student_id",
                    "name", "ability_level", "birth_date"))


def first_active_group(memberships, groups) -> DataFrame:
    """Per student, the active membership with the lowest joined_at (nulls last), then id."""
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"),
                      F.col("program_id").alias("group_program_id"))
    cands = lookup_join(active_memberships(memberships), g, "group_id", "inner")
    order = F.struct(F.col("joined_at").isNull(), F.col("joined_at"), F.col("id"))
    return cands.groupBy("student_id").agg(
        F.min_by(F.struct("group_id", "group_name", "group_program_id"), order).alias("g")) \
        .select("student_id", "g.group_id", "g.group_name", "g.group_program_id")


def student_directory(students, memberships, groups) -> DataFrame:
    first = first_active_group(memberships, groups)
    s = students.select(F.col("id").alias("student_id"), "name", "program_id", "ability_level")
    return (s.join(first, "student_id", "left")
            .select("student_id", "name", "program_id", "ability_level", "group_id",
                    F.coalesce(F.col("group_name"), F.lit("Ungrouped")).alias("group_name")))


def unassigned_students(students, programs, memberships, groups, weeks: DataFrame | None = None) -> DataFrame:
    """Students with no active membership in their program's groups for its current week, or for each of ``weeks``."""
    p = weeks or programs.select(F.col("id").alias("program_id"),
                                 current_of(F.col("current_week")).alias("week_number")).dropDuplicates(["program_id"])
    s = lookup_join(students.select(F.col("id").alias("student_id"), "program_id"), p, "program_id", "inner")
    g = groups.select(F.col("id").alias("group_id"), "program_id")
    placed = lookup_join(active_memberships(memberships).filter(F.col("week_number").isNotNull()),
                         g, "group_id", "inner").select("student_id", "program_id", "week_number")
    return s.join(placed, ["student_id", "program_id", "week_number"], "left_anti") \
        .select("program_id", "week_number", "student_id")


def program_memberships(memberships, groups, programs) -> DataFrame:
    """Memberships whose group belongs to an active program."""
    chosen = programs.filter(F.col("active") == F.lit(True)).select(F.col("id").alias("program_id")).distinct()
    g = groups.select(F.col("id").alias("group_id"), "program_id").join(chosen, "program_id", "left_semi")
    return lookup_join(memberships, g, "group_id", "inner").select(
        F.col("id").alias("membership_id"), "program_id", "group_id", "student_id", "week_number", "is_active")


def student_history(memberships, groups, weekly_names) -> DataFrame:
    """Per student and week, the latest active membership and that week's group name."""
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("base_name"))
    act = active_memberships(memberships).filter(F.col("week_number").isNotNull())
    act = lookup_join(act, g, "group_id", "inner")
    latest = act.groupBy("student_id", "week_number").agg(
        F.max_by(F.struct("group_id", "base_name"), F.struct("joined_at", "id")).alias("m")) \
        .select("student_id", "week_number", "m.group_id", "m.base_name")
    names = latest_overlay_names(weekly_names)
    return latest.join(names, ["group_id", "week_number"], "left").select(
        "student_id", "week_number", "group_id",
        F.coalesce(F.col("weekly_name"), F.col("base_name")).alias("group_name"))


def name_parts(name: Column) -> tuple[Column, Column]:
    """(last, first): split at the first comma, else the final word is the last name."""
    t = strip_ws(F.coalesce(name, F.lit("")))
    parts = F.split(t, ",", 2)
    has_comma = F.instr(t, ",") > 0
    last = F.when(has_comma, strip_ws(F.get(parts, 0))).otherwise(F.regexp_extract(t, r"(?U)(\S+)$", 1))
    first = F.when(has_comma, strip_ws(F.get(parts, 1))).otherwise(
        strip_ws(F.regexp_replace(t, r"(?U)\S+$", "")))
    return last, first


def checkin_list(students, memberships, groups) -> DataFrame:
    """Numbered check-in list per program with group and colour slot."""
    first = first_active_group(memberships, groups)
    slots = rank_within(groups.select(F.col("id").alias("group_id"), "program_id", "name"), ["program_id"],
                        [F.col("name").asc_nulls_first(), F.col("group_id")], out="_rank") \
        .withColumn("_pos", F.col("_rank") - 1) \
        .select("group_id", F.col("program_id").alias("slot_program_id"),
                F.pmod(F.col("_pos"), F.lit(COLOUR_SLOTS)).cast("int").alias("_slot"))
    last, first_name = name_parts(F.col("name"))
    s = students.filter(F.col("program_id").isNotNull()).select(
        F.col("id").alias("student_id"), "program_id", last.alias("last_name"), first_name.alias("first_name"))
    s = s.join(first, "student_id", "left")
    s = lookup_join(s, slots, "group_id", "left")
    ranked = rank_within(s, ["program_id"], [F.lower("last_name"), F.lower("first_name"), F.col("student_id")],
                         out="line_no")
    slot = F.when(F.col("slot_program_id") == F.col("program_id"), F.col("_slot"))
    return ranked.select("program_id", F.col("line_no").cast("int").alias("line_no"), "student_id",
                         "last_name", "first_name",
                         F.coalesce(F.col("group_name"), F.lit("Ungrouped")).alias("group_name"),
                         slot.cast("int").alias("colour_slot"))


def numbered_group_listing(memberships, students, groups, programs, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members of each group for its program's current week, numbered by name."""
    p = programs.select(F.col("id").alias("program_id"),
                        current_of(F.col("current_week")).alias("week_number")).dropDuplicates(["program_id"])
    g = lookup_join(groups.select(F.col("id").alias("group_id"), "program_id"), p, "program_id", "inner")
    s = students.select(F.col("id").alias("student_id"), "name", "birth_date", "ability_level")
    members = (lookup_join(active_memberships(memberships).select("student_id", "group_id", "week_number"),
                           g, ["group_id", "week_number"], "inner")
               .select("group_id", "student_id").distinct()
               .join(s, "student_id", "inner"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    sized = lookup_join(members, sizes, "group_id", "inner")
    ranked = rank_within(sized, ["group_id"], [F.col("name").asc_nulls_first(), F.col("student_id")],
                         out="member_no")
    return ranked.select("group_id", F.col("member_no").cast("int").alias("member_no"), "student_id",
                         F.col("group_size").cast("bigint").alias("group_size"),
                         age_floor365("birth_date", as_of).alias("age"), F.col("ability_level").alias("level"))


def distinct_members(memberships, students) -> DataFrame:
    """Distinct (group, student) pairs of active memberships of existing students, any week."""
    known = students.select(F.col("id").alias("student_id")).distinct()
    return (active_memberships(memberships).select("group_id", "student_id")
            .join(known, "student_id", "left_semi").distinct())


def group_export_summary(groups, memberships, students) -> DataFrame:
    counts = distinct_members(memberships, students).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("student_count"))
    return (groups.select(F.col("id").alias("group_id"), "program_id", F.col("name").alias("group_name"),
                          "instructor", "notes")
            .join(counts, "group_id", "left")
            .select("program_id", "group_id", "group_name",
                    F.coalesce(F.col("student_count"), F.lit(0)).alias("student_count"), "instructor", "notes"))


def program_overview(programs, students, groups) -> DataFrame:
    sc = students.groupBy("program_id").agg(F.count(F.lit(1)).alias("students"))
    gc = groups.groupBy("program_id").agg(F.count(F.lit(1)).alias("groups"))
    return (programs.select(F.col("id").alias("program_id"), "name")
            .join(sc, "program_id", "left").join(gc, "program_id", "left")
            .select("program_id", "name", F.coalesce(F.col("students"), F.lit(0)).alias("students"),
                    F.coalesce(F.col("groups"), F.lit(0)).alias("groups")))


def assigned_per_week(programs, groups, memberships) -> DataFrame:
    """Active memberships per program and week within the program's length."""
    g = groups.select(F.col("id").alias("group_id"), "program_id")
    act = lookup_join(active_memberships(memberships).select("group_id", "week_number"), g, "group_id", "inner")
    counts = act.groupBy("program_id", "week_number").agg(F.count(F.lit(1)).alias("assigned"))
    weeks = program_weeks(programs).select("program_id", "week_number")
    return weeks.join(counts, ["program_id", "week_number"], "inner")


def weekly_assignment_counts(programs, groups, memberships) -> DataFrame:
    per_week = assigned_per_week(programs, groups, memberships)
    empty = programs.select(F.col("id").alias("program_id")).distinct() \
        .join(per_week, "program_id", "left_anti") \
        .select("program_id", F.lit(None).cast("int").alias("week_number"), F.lit(0).cast("bigint").alias("assigned"))
    return per_week.select("program_id", "week_number", "assigned").unionByName(empty)


def quality_counts(students) -> DataFrame:
    """Per program: sentinel emails, students with a customer id, with name and birth date."""
    return students.groupBy("program_id").agg(
        F.count_if(F.col("contact_email").isin(*SENTINELS_EXACT)).alias("sentinel_emails"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("customer_id") != "")).alias("with_customer_id"),
        F.count_if(F.col("name").isNotNull() & (F.col("name") != "") & F.col("birth_date").isNotNull())
        .alias("with_name_and_birth"))


def diagnostics(programs, students, groups, memberships) -> DataFrame:
    """Per program: students, groups, weekly assignments and quality counts."""
    overview = program_overview(programs, students, groups).drop("name")
    assigned = assigned_per_week(programs, groups, memberships).groupBy("program_id") \
        .agg(F.sum("assigned").alias("assigned"))
    quality = quality_counts(students.filter(F.col("program_id").isNotNull()))
    out = overview.join(assigned, "program_id", "left").join(quality, "program_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("program_id", z("students"), z("groups"), z("assigned"), z("sentinel_emails"),
                      z("with_customer_id"), z("with_name_and_birth"),
                      (F.coalesce(F.col("assigned"), F.lit(0)) == 0).alias("no_assignments"))


def distinct_abilities(students) -> DataFrame:
    vals = students.filter(F.col("ability_level").isNotNull() & (F.col("ability_level") != "")) \
        .select("ability_level").distinct()
    return rank_within(vals, [], [F.col("ability_level")], out="position") \
        .select("ability_level", F.col("position").cast("int").alias("position"))


def list_by_name(programs, groups, group_limit: int = 100) -> DataFrame:
    order = [F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first()]
    progs = rank_within(programs.select("id", "name"), [], order, out="position") \
        .select(F.lit("program").alias("entity"), F.col("position").cast("int").alias("position"), "id", "name")
    top = groups.select("id", "name").orderBy(*order).limit(group_limit)
    grps = top.withColumn("position", F.row_number().over(Window.orderBy(*order))) \
        .select(F.lit("group").alias("entity"), F.col("position").cast("int").alias("position"), "id", "name")
    return progs.unionByName(grps)


def default_program(programs) -> DataFrame:
    return (programs.filter(F.col("active") == F.lit(True))
            .orderBy(F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first()).limit(1)
            .select(F.col("id").alias("program_id"), "name"))


def program_dashboard(programs, students, groups, memberships) -> DataFrame:
    chosen = default_program(programs).select("program_id")
    overview = program_overview(programs, students, groups).join(chosen, "program_id", "left_semi") \
        .select("program_id", F.col("students").alias("program_students"), F.col("groups").alias("program_groups"))
    occ = group_occupancy(groups, programs, memberships).filter(F.col("week_number").isNull()) \
        .select("group_id", "occupancy")
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"), "program_id") \
        .join(chosen, "program_id", "left_semi").join(occ, "group_id", "left")
    return overview.join(g, "program_id", "left").select(
        "program_id", "program_students", "program_groups", "group_id", "group_name", "occupancy")


def movement_report(movements, students, groups, staff) -> DataFrame:
    s = students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"))
    gf = groups.select(F.col("id").alias("from_group_id"), F.col("name").alias("from_group"))
    gt = groups.select(F.col("id").alias("to_group_id"), F.col("name").alias("to_group"))
    u = staff.select(F.col("id").alias("moved_by_id"), F.col("username").alias("moved_by"))
    out = lookup_join(movements, s, "student_id", "left")
    out = lookup_join(out, gf, "from_group_id", "left")
    out = lookup_join(out, gt, "to_group_id", "left")
    out = lookup_join(out, u, "moved_by_id", "left")
    return out.select(F.col("id").alias("movement_id"), "student_name", "from_group", "to_group", "moved_by",
                      "moved_at", "reason")


def staff_with_role(staff, role: str = "instructor") -> DataFrame:
    return staff.filter(F.array_contains("roles", role)).select("id", "username", "active")


def student_note_digest(notes) -> DataFrame:
    """Per student: note count and the note texts in created_at, id order joined by '; '."""
    ordered = F.array_sort(F.collect_list(F.struct("created_at", "id", "content")))
    return notes.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("note_count"),
        F.array_join(F.transform(ordered, lambda x: x["content"]), "; ").alias("digest"))


def resolve_week(board_requests, groups, programs) -> DataFrame:
    """Per request: its program (own, else its group's; only known ones) and the week it means."""
    req = board_requests.dropDuplicates(["request_seq"]).select("request_seq", "program_id", "group_id", "week_number")
    p = programs.select(F.col("id").alias("_pid"), "max_weeks", "current_week").dropDuplicates(["_pid"])
    g = groups.select(F.col("id").alias("group_id"), F.col("program_id").alias("_gprog")).dropDuplicates(["group_id"])
    known = p.select(F.col("_pid").alias("_known"))
    r = lookup_join(req, g, "group_id", "left")
    r = r.join(known, r["program_id"] == known["_known"], "left").withColumnRenamed("_known", "_own")
    r = r.join(known, r["_gprog"] == known["_known"], "left").withColumnRenamed("_known", "_via_group")
    r = r.withColumn("_prog", F.coalesce("_own", "_via_group"))
    r = r.join(p, r["_prog"] == p["_pid"], "left")
    m = weeks_of(F.col("max_weeks"))
    week = F.when(F.col("_prog").isNull(), F.lit(None)).when(F.col("week_number").between(F.lit(1), m),
                                                              F.col("week_number")) \
        .otherwise(current_of(F.col("current_week")))
    return r.select("request_seq", F.col("_prog").alias("program_id"), week.cast("int").alias("resolved_week"))


def filter_students(students, memberships, groups, q: str | None = "ma", ability: str | None = "bz",
                    group: str | None = None) -> DataFrame:
    """Students passing the text, ability and group tests (an empty test passes everyone)."""
    d = student_directory(students, memberships, groups).select("student_id", "group_id")
    s = students.select(F.col("id").alias("student_id"), "name", "ability_level", "contact_email",
                        "emergency_contact", "emergency_phone").join(d, "student_id", "left")
    s = s.withColumn("group_id", F.coalesce("group_id", F.lit("")))
    cond = F.lit(True)
    if q:
        text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("None")) for c in
                                          ["name", "contact_email", "emergency_contact", "emergency_phone"]]))
        cond = cond & text.contains(q.lower())
    if ability:
        cond = cond & F.lower(F.coalesce("ability_level", F.lit(""))).contains(ability.lower())
    if group:
        cond = cond & (F.col("group_id") == group)
    return s.filter(cond).select("student_id", "name", "ability_level", "group_id")


def search_students(students, memberships, groups, query: str = "ri", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students whose name contains the query (any case) or whose id contains it as given."""
    from ..functions.dates import age_calendar
    term = (query or "").strip()
    d = student_directory(students, memberships, groups)
    if len(term) < 2:
        return d.limit(0).select("student_id", "name", "ability_level", F.lit(None).cast("int").alias("age"),
                                 "group_name")
    s = students.select(F.col("id").alias("student_id"), "birth_date")
    hits = d.join(s, "student_id").filter(F.lower(F.coalesce("name", F.lit(""))).contains(term.lower())
                                          | F.col("student_id").contains(query))
    return hits.select("student_id", "name", "ability_level", age_calendar("birth_date", as_of).alias("age"),
                       "group_name")


def sort_table(df: DataFrame, column: str, ascending: bool, numeric: bool, id_col: str = "id",
               label: str | None = None) -> DataFrame:
    """Position of every row when sorted on ``column`` numerically or by Unicode root collation."""
    if numeric:
        value = strip_ws(F.col(column)).try_cast("double")
        order = [value.isNull(), value.asc() if ascending else value.desc()]
    else:
        value = F.collate(F.col(column), "UNICODE")
        order = [value.asc_nulls_first() if ascending else value.desc_nulls_last()]
    ranked = rank_within(df.select(F.col(id_col).alias("student_id"), F.col(column)), [],
                         order + [F.col("student_id")], out="position")
    name = label or f"{column} {'asc' if ascending else 'desc'} {'numeric' if numeric else 'locale'}"
    return ranked.select(F.lit(name).alias("sort_case"), F.col("position").cast("int"), "student_id")


ORPHAN_CHECKS = [
    ("students", "program_id", "programs", "id"),
    ("lesson_groups", "program_id", "programs", "id"),
    ("memberships", "student_id", "students", "id"),
    ("movements", "student_id", "students", "id"),
    ("student_notes", "student_id", "students", "id"),
    ("memberships", "group_id", "lesson_groups", "id"),
    ("weekly_names", "group_id", "lesson_groups", "id"),
    ("weekly_instructors", "group_id", "lesson_groups", "id"),
    ("movements", "from_group_id", "lesson_groups", "id"),
    ("movements", "to_group_id", "lesson_groups", "id"),
    ("weekly_instructors", "instructor_id", "staff", "id"),
    ("movements", "moved_by_id", "staff", "id"),
]

REPEAT_CHECKS = [("weekly_names", ["group_id", "week_number"]),
                 ("weekly_instructors", ["group_id", "week_number"])]


def audit_constraints(tables: dict) -> DataFrame:
    """Orphan references and repeated unique keys, one row per check and offending value."""
    parts = []
    for table, column, target, key in ORPHAN_CHECKS:
        ref = tables[target].select(F.col(key).cast("string").alias("_v")).distinct()
        vals = tables[table].select(F.col(column).cast("string").alias("_v")).filter(F.col("_v").isNotNull())
        bad = vals.join(ref, "_v", "left_anti").groupBy("_v").agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(bad.select(F.lit(f"{table}.{column}").alias("check_name"), F.col("_v").alias("value"),
                                F.lit("orphan").alias("problem"), "occurrences"))
    for table, cols in REPEAT_CHECKS:
        rep = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
        parts.append(rep.select(F.lit(f"{table}.{'+'.join(cols)}").alias("check_name"),
                                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("value"),
                                F.lit("repeated").alias("problem"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("occurrences", F.col("occurrences").cast("bigint"))


def capacity_alerts(groups, memberships) -> DataFrame:
    """Students beyond each group's size limit per week, in joining order.

    Members of a (group, week) are ranked by joined_at (nulls last), then
    membership id; ranks above the group's ``max_size`` (when set) are reported.
    """
    limits = groups.filter(F.coalesce(F.col("max_size"), F.lit(0)) > 0) \
        .select(F.col("id").alias("group_id"), "max_size")
    act = lookup_join(active_memberships(memberships).filter(F.col("week_number").isNotNull()), limits,
                      "group_id", "inner")
    ranked = rank_within(act, ["group_id", "week_number"],
                         [F.col("joined_at").asc_nulls_last(), F.col("id")], out="position")
    return ranked.filter(F.col("position") > F.col("max_size")).select(
        "group_id", "week_number", F.col("max_size").cast("int"), F.col("position").cast("int"),
        F.col("id").alias("membership_id"), "student_id")


def instructor_week_load(weekly_instructors, staff, memberships) -> DataFrame:
    """Per instructor and week: groups assigned by the weekly overlay and active students in them."""
    assigned = latest_overlay_instructors(weekly_instructors).filter(F.col("instructor_id").isNotNull())
    counts = active_memberships(memberships).filter(F.col("week_number").isNotNull()) \
        .groupBy("group_id", "week_number").agg(F.count(F.lit(1)).alias("_n"))
    load = assigned.join(counts, ["group_id", "week_number"], "left") \
        .groupBy("instructor_id", "week_number").agg(F.count(F.lit(1)).alias("groups"),
                                                     F.sum(F.coalesce("_n", F.lit(0))).alias("students"))
    users = staff.select(F.col("id").alias("instructor_id"), "username")
    return lookup_join(load, users, "instructor_id", "left").select(
        "instructor_id", "username", "week_number", F.col("groups").cast("bigint"),
        F.col("students").cast("bigint"))
