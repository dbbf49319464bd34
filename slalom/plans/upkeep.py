"""Upkeep jobs over the whole roster: merge copies, delete or re-import programs, regroup by label, fill the move log.

Each job returns its result rows; with ``out`` set it also writes every changed table as a complete new version there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import generated_id
from ..functions.dates import DEFAULT_AS_OF
from ..operators import changes as ch
from ..operators import families, grouping, reports
from ..operators.roster import canonical_roster
from ..tables import Tables
from .changes import _write
from .grouping import GROUP_BY_AGE_BAND_SQL
from .reports import STUDENT_HISTORY_SQL


def sibling_groups(spark: SparkSession, base: str) -> DataFrame:
    """Students sharing a contact email, with whether they land in the same group in the current week."""
    t = Tables(spark, base)
    return families.sibling_groups(t.students, t.programs, t.lesson_groups, t.memberships)


def merge_duplicate_students(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per student, the student kept for the same child; ``out`` receives the tables with the copies merged."""
    t = Tables(spark, base)
    copies = families.copies_of_students(t.students)
    if out:
        _write(out, families.merge_copies(copies, t.students, t.memberships, t.student_notes, t.movements))
    return copies


def weekly_movement_log(spark: SparkSession, base: str) -> DataFrame:
    """Every change of group between a student's weeks, with the reason and person of the logged move, if any."""
    t = Tables(spark, base)
    history = reports.student_history(t.memberships, t.lesson_groups, t.weekly_names) \
        .filter(F.col("student_id").isNotNull())
    before = F.lag(F.struct("week_number", "group_id", "group_name")).over(
        Window.partitionBy("student_id").orderBy("week_number"))
    moves = history.withColumn("before", before).filter("group_id <> before.group_id").select(
        "student_id", "week_number", F.col("before.week_number").alias("from_week"),
        F.col("before.group_id").alias("from_group_id"), F.col("group_id").alias("to_group_id"),
        F.col("before.group_name").alias("from_group"), F.col("group_name").alias("to_group"))
    logged = t.movements.groupBy("student_id", "from_group_id", "to_group_id").agg(
        F.max_by(F.struct("reason", "moved_by_id"), F.struct("moved_at", "id")).alias("log"))
    people = t.staff.select(F.col("id").alias("moved_by_id"), F.col("username").alias("entered_by"))
    children = t.students.select(F.col("id").alias("student_id"), "customer_id", F.col("name").alias("student_name"))
    return moves.join(logged, ["student_id", "from_group_id", "to_group_id"], "left") \
        .withColumn("moved_by_id", F.col("log.moved_by_id")).join(people, "moved_by_id", "left") \
        .join(children, "student_id", "left").select(
            "student_id", "week_number", "from_week", "customer_id", "student_name", "from_group_id", "to_group_id",
            "from_group", "to_group", F.col("log.reason").alias("reason"), "entered_by")


def delete_programs(spark: SparkSession, base: str, program_ids: list[str] | None = None,
                    out: str | None = None) -> DataFrame:
    """Delete the named programs in order (by default the inactive ones, by id), but never the last program left."""
    t = Tables(spark, base)
    stored = t.programs.select(F.col("id").alias("program_id")).distinct()
    if program_ids is None:
        asked = t.programs.filter(~F.col("active")).select(F.col("id").alias("program_id"), F.col("id").alias("turn"))
    else:
        asked = spark.createDataFrame(list(enumerate(program_ids)), "turn int, program_id string")
    known = asked.join(stored, "program_id", "left_semi")
    # Only when every stored program is named does the last of them find itself alone.
    named = known.agg(F.count(F.lit(1)).alias("n"), F.max_by("program_id", "turn").alias("last")).first()
    spared = named["last"] if named["n"] == stored.count() else None
    chosen = known.filter(~F.col("program_id").eqNullSafe(F.lit(spared))).select("program_id")
    counts, tables = ch.remove_programs(chosen, t.students, t.lesson_groups, t.memberships, t.weekly_names,
                                        t.weekly_instructors, t.student_notes, t.movements)
    if out:
        left = t.programs.join(chosen.select(F.col("program_id").alias("id")), "id", "left_anti")
        _write(out, tables | {"programs": left})
    message = F.when(F.col("students_removed").isNotNull(), "Program deleted successfully") \
        .when(F.col("program_id").eqNullSafe(F.lit(spared)), "Cannot delete the last program") \
        .otherwise("Program not found")
    return asked.join(counts, "program_id", "left").select(
        "program_id", message.alias("message"), F.coalesce("students_removed", F.lit(0)).alias("students_removed"),
        F.coalesce("groups_removed", F.lit(0)).alias("groups_removed"))


def clean_reimport(spark: SparkSession, base: str, program_id: str | None = None, out: str | None = None) -> DataFrame:
    """Clear every program that has uploads, import its booking rows afresh and deal them into week 1 groups.

    ``program_id`` limits the job to one program.  Every booking row becomes a student of its own.  With ``out`` set,
    the new tables and the quality counts of the new roster are written there.
    """
    t = Tables(spark, base)
    programs = t.programs.filter(F.col("id") == program_id) if program_id else t.programs
    uploads = t.booking_export.select(F.col("upload_program_id").alias("id")).distinct()
    programs = programs.join(uploads, "id", "left_semi")
    chosen = programs.select(F.col("id").alias("program_id")).distinct()
    counts, tables = ch.remove_programs(chosen, t.students, t.lesson_groups, t.memberships, t.weekly_names,
                                        t.weekly_instructors, t.student_notes, t.movements)
    fresh_id = F.concat(F.lit("new-"), F.substring(generated_id("program_id", "ingest_seq"), 5, 32))
    new = canonical_roster(t.booking_export).join(chosen, "program_id", "left_semi").withColumn("id", fresh_id)
    dealt = grouping.snake_new_groups(grouping.snake_positions(new)).withColumn("week_number", F.lit(1))
    if out:
        students = tables["students"].unionByName(new.select(*t.students.columns))
        weekly, _ = ch.replace_week(programs.withColumn("current_week", F.lit(1)), new, tables["lesson_groups"],
                                    tables["memberships"], tables["weekly_names"], tables["weekly_instructors"], dealt)
        _write(out, tables | weekly | {"students": students, "quality_counts": reports.quality_counts(students)})
    created = dealt.groupBy("program_id", "code").agg(F.count(F.lit(1)).alias("n"), F.first("g").alias("g")) \
        .groupBy("program_id").agg(F.sum("n").alias("created"), F.sum("g").alias("groups_created"))
    return counts.join(created, "program_id", "left").select(*counts.columns, "created", "groups_created")


def merge_groups_by_label(spark: SparkSession, base: str, sizes: tuple[int, ...] = (8, 6), as_of=DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Regroup each program by ability and age, once per group size, and merge the groups into those of equal name.

    Nothing is removed: a student joins the group of each label, unless already active in it.  As groups only grow, the
    successive regroupings give the same as their union.
    """
    t = Tables(spark, base)
    students = t.students.join(t.programs.select(F.col("id").alias("program_id")), "program_id", "left_semi")
    groups = t.lesson_groups.join(students.select("program_id"), "program_id", "left_semi") \
        .select("program_id", F.col("name").alias("group_name"), F.col("id").alias("group_id"), "created_at")
    members = None
    for k in sizes:
        one = grouping.group_by_age_band(students, k, as_of).select(
            "program_id", F.col("group_label").alias("group_name"), "student_id")
        members = one if members is None else members.unionByName(one)
    target = groups.groupBy("program_id", "group_name").agg(
        F.min_by("group_id", F.struct("created_at", "group_id")).alias("group_id"))
    active = reports.active_memberships(t.memberships).filter(F.col("student_id").isNotNull()) \
        .select("group_id", "student_id").distinct()
    joining = members.distinct().join(target, ["program_id", "group_name"], "left") \
        .join(active, ["group_id", "student_id"], "left_anti")
    added = joining.groupBy("program_id", "group_name", "group_id").agg(F.count(F.lit(1)).alias("added"))
    if out:
        _write(out, ch.join_labelled_groups(joining, t.lesson_groups, t.memberships))
    zero = F.lit(0).cast("bigint")
    before, more = F.coalesce("members_before", zero), F.coalesce("added", zero)
    old = groups.join(active.groupBy("group_id").agg(F.count(F.lit(1)).alias("members_before")), "group_id", "left") \
        .join(added.select("group_id", "added"), "group_id", "left").withColumn("is_new", F.lit(False))
    new = added.filter(F.col("group_id").isNull()).withColumn("is_new", F.lit(True)).withColumn("members_before", zero)
    columns = ["program_id", "group_name", "group_id", "is_new", before.alias("members_before"), more.alias("added"),
               (before + more).alias("members_after")]
    return old.select(*columns).unionByName(new.select(*columns))


SIBLING_GROUPS_SQL = r"""
WITH w AS (SELECT id AS program_id, coalesce(current_week, 1) AS week_number FROM programs),
s AS (SELECT * FROM (SELECT id AS student_id, program_id,
        lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) AS contact_email FROM students)
      WHERE contact_email NOT IN ('', 'hoh', 'guest')),
a AS (SELECT m.student_id, l.program_id, list_sort(list(DISTINCT m.group_id)) AS ids
      FROM memberships m JOIN lesson_groups l ON l.id = m.group_id
      JOIN w ON w.program_id = l.program_id AND w.week_number = m.week_number WHERE m.is_active GROUP BY ALL),
r AS (SELECT s.*, w.week_number, coalesce(a.ids, []) AS group_ids FROM s LEFT JOIN w ON w.program_id = s.program_id
      LEFT JOIN a ON a.student_id = s.student_id AND a.program_id = s.program_id)
SELECT x.student_id, x.contact_email, x.program_id, x.week_number, x.group_ids, count(*) AS siblings,
  count_if(list_has_any(x.group_ids, y.group_ids)) AS siblings_in_group,
  bool_and(list_has_any(x.group_ids, y.group_ids)) AS same_group
FROM r x JOIN r y ON x.contact_email = y.contact_email AND x.student_id <> y.student_id GROUP BY ALL
"""

WEEKLY_MOVEMENT_LOG_SQL = f"""
WITH h AS ({STUDENT_HISTORY_SQL}),
b AS (SELECT *, lag(week_number) OVER w AS from_week, lag(group_id) OVER w AS from_group_id,
        lag(group_name) OVER w AS from_group
      FROM h WHERE student_id IS NOT NULL WINDOW w AS (PARTITION BY student_id ORDER BY week_number)),
l AS (SELECT *, row_number() OVER (PARTITION BY student_id, from_group_id, to_group_id
                                   ORDER BY moved_at DESC NULLS LAST, id DESC) AS rn FROM movements)
SELECT b.student_id, b.week_number, b.from_week, s.customer_id, s.name AS student_name, b.from_group_id,
  b.group_id AS to_group_id, b.from_group, b.group_name AS to_group, l.reason, st.username AS entered_by
FROM b LEFT JOIN students s ON s.id = b.student_id
LEFT JOIN l ON l.rn = 1 AND l.student_id = b.student_id AND l.from_group_id = b.from_group_id
  AND l.to_group_id = b.group_id
LEFT JOIN staff st ON st.id = l.moved_by_id
WHERE b.group_id <> b.from_group_id
"""

DELETE_PROGRAMS_SQL = """
WITH asked AS (SELECT id AS program_id, NOT (id = max(id) OVER () AND count(*) OVER () = (SELECT count(*) FROM programs))
                 AS gone FROM programs WHERE NOT active)
SELECT program_id, CASE WHEN gone THEN 'Program deleted successfully' ELSE 'Cannot delete the last program' END AS message,
  CASE WHEN gone THEN (SELECT count(*) FROM students s WHERE s.program_id = asked.program_id) ELSE 0 END
    AS students_removed,
  CASE WHEN gone THEN (SELECT count(*) FROM lesson_groups g WHERE g.program_id = asked.program_id) ELSE 0 END
    AS groups_removed
FROM asked
"""

_LABELS = GROUP_BY_AGE_BAND_SQL.replace("FROM students", "FROM students WHERE program_id IN (SELECT id FROM programs)")

MERGE_GROUPS_BY_LABEL_SQL = f"""
WITH l AS (SELECT program_id, group_label AS name, student_id FROM ({_LABELS})
           UNION SELECT program_id, group_label, student_id
           FROM ({_LABELS.replace("// 6", "// 8").replace("n / 6", "n / 8")})),
g AS (SELECT *, row_number() OVER (PARTITION BY program_id, name ORDER BY created_at, id) AS rn FROM lesson_groups
      WHERE program_id IN (SELECT program_id FROM l)),
a AS (SELECT DISTINCT group_id, student_id FROM memberships WHERE is_active AND student_id IS NOT NULL),
j AS (SELECT l.program_id, l.name, g.id, count(*) AS added
      FROM l LEFT JOIN g ON g.program_id = l.program_id AND g.name = l.name AND g.rn = 1
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.group_id = g.id AND a.student_id = l.student_id) GROUP BY ALL),
r AS (SELECT g.program_id, g.id AS group_id, g.name AS group_name, FALSE AS is_new,
        (SELECT count(*) FROM a WHERE a.group_id = g.id) AS members_before, coalesce(j.added, 0) AS added
      FROM g LEFT JOIN j ON j.id = g.id
      UNION ALL SELECT program_id, id, name, TRUE, 0, added FROM j WHERE id IS NULL)
SELECT *, members_before + added AS members_after FROM r
"""
