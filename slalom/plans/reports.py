"""Report jobs over a folder of roster tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF
from ..operators import reports as r
from ..tables import Tables, table_path


def program_weeks(spark: SparkSession, base: str) -> DataFrame:
    return r.program_weeks(Tables(spark, base).programs)


def _written(out: str | None, **tables: DataFrame) -> None:
    for name, table in tables.items() if out else ():
        table.write.mode("errorifexists").parquet(table_path(out, name))


def weekly_board(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every group in every week, with its display name, instructor and members.

    With ``out`` set, the board is written there with what a page of it needs further: the week that each request
    means, and the students without a group in the weeks requested.
    """
    t = Tables(spark, base)
    board = r.weekly_board(t.lesson_groups, t.programs, t.memberships, t.weekly_names,
                           t.weekly_instructors, t.staff, t.students)
    requested = r.resolve_week(t.board_requests, t.lesson_groups, t.programs)
    weeks = requested.select("program_id", F.col("resolved_week").alias("week_number")).dropna().distinct()
    _written(out, weekly_board=board, requested_weeks=requested,
             unassigned_students=r.unassigned_students(t.students, t.programs, t.memberships, t.lesson_groups, weeks))
    return board


def group_occupancy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.group_occupancy(t.lesson_groups, t.programs, t.memberships)


def group_rosters(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.group_rosters(t.memberships, t.students)


def student_directory(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.student_directory(t.students, t.memberships, t.lesson_groups)


def unassigned_students(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.unassigned_students(t.students, t.programs, t.memberships, t.lesson_groups)


def program_memberships(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.program_memberships(t.memberships, t.lesson_groups, t.programs)


def student_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.student_history(t.memberships, t.lesson_groups, t.weekly_names)


def checkin_list(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.checkin_list(t.students, t.memberships, t.lesson_groups)


def numbered_group_listing(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return r.numbered_group_listing(t.memberships, t.students, t.lesson_groups, t.programs, as_of)


def group_export_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.group_export_summary(t.lesson_groups, t.memberships, t.students)


def program_overview(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.program_overview(t.programs, t.students, t.lesson_groups)


def weekly_assignment_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.weekly_assignment_counts(t.programs, t.lesson_groups, t.memberships)


def quality_counts(spark: SparkSession, base: str) -> DataFrame:
    return r.quality_counts(Tables(spark, base).students)


def diagnostics_report(spark: SparkSession, base: str, program_id: str | None = None, out: str | None = None) -> DataFrame:
    """The diagnostics command: per program counts, for one program or all.

    With ``out`` set, the report is written there, with the assignments of each week beside it.
    """
    t = Tables(spark, base)
    programs = t.programs.filter(F.col("id") == program_id) if program_id else t.programs
    report = r.diagnostics(programs, t.students, t.lesson_groups, t.memberships)
    _written(out, diagnostics=report, weekly_assignments=r.weekly_assignment_counts(programs, t.lesson_groups, t.memberships))
    return report


def distinct_abilities(spark: SparkSession, base: str) -> DataFrame:
    return r.distinct_abilities(Tables(spark, base).students)


def list_by_name(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.list_by_name(t.programs, t.lesson_groups)


def default_program(spark: SparkSession, base: str) -> DataFrame:
    return r.default_program(Tables(spark, base).programs)


def program_dashboard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.program_dashboard(t.programs, t.students, t.lesson_groups, t.memberships)


def movement_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.movement_report(t.movements, t.students, t.lesson_groups, t.staff)


def staff_with_role(spark: SparkSession, base: str, role: str = "instructor") -> DataFrame:
    return r.staff_with_role(Tables(spark, base).staff, role)


def student_note_digest(spark: SparkSession, base: str) -> DataFrame:
    return r.student_note_digest(Tables(spark, base).student_notes)


PROGRAM_WEEKS_SQL = """
SELECT id AS program_id, w AS week_number, w = coalesce(current_week, 1) AS is_current
FROM programs, LATERAL (SELECT unnest(range(1, coalesce(max_weeks, 6) + 1)) AS w)
WHERE coalesce(max_weeks, 6) >= 1
"""

_GROUP_WEEKS = """
SELECT g.*, w AS week_number FROM lesson_groups g
LEFT JOIN (SELECT id, any_value(max_weeks) AS max_weeks FROM programs GROUP BY id) p ON g.program_id = p.id,
LATERAL (SELECT unnest(range(1, coalesce(p.max_weeks, 6) + 1)) AS w)
"""

WEEKLY_BOARD_SQL = f"""
WITH gw AS ({_GROUP_WEEKS}),
names AS (SELECT group_id, week_number, arg_max_null(name, (created_at IS NOT NULL, created_at, name IS NOT NULL, name)) AS weekly_name
          FROM weekly_names GROUP BY ALL),
instr AS (SELECT group_id, week_number,
                 arg_max_null(instructor_id, (assigned_at IS NOT NULL, assigned_at, instructor_id IS NULL,
                                         -instructor_id)) AS instructor_id
          FROM weekly_instructors GROUP BY ALL),
mem AS (SELECT group_id, week_number, list_sort(list(DISTINCT student_id)) AS members
        FROM memberships m WHERE is_active AND student_id IN (SELECT id FROM students) GROUP BY ALL)
SELECT gw.id AS group_id, gw.week_number, coalesce(n.weekly_name, gw.name) AS display_name,
       s.username AS instructor, CAST(len(coalesce(mem.members, [])) AS INTEGER) AS member_count,
       coalesce(mem.members, []) AS members
FROM gw LEFT JOIN names n ON n.group_id = gw.id AND n.week_number = gw.week_number
LEFT JOIN instr i ON i.group_id = gw.id AND i.week_number = gw.week_number
LEFT JOIN staff s ON s.id = i.instructor_id
LEFT JOIN mem ON mem.group_id = gw.id AND mem.week_number = gw.week_number
"""

GROUP_OCCUPANCY_SQL = f"""
WITH gw AS ({_GROUP_WEEKS}),
rows_ AS (
  SELECT gw.id AS group_id, gw.week_number, gw.max_size,
         (SELECT count(*) FROM memberships m WHERE m.is_active AND m.group_id = gw.id
            AND m.week_number = gw.week_number) AS active FROM gw
  UNION ALL
  SELECT g.id, NULL, g.max_size,
         (SELECT count(*) FROM memberships m WHERE m.is_active AND m.group_id = g.id) FROM lesson_groups g)
SELECT group_id, week_number, active,
       CAST(CASE WHEN coalesce(max_size, 0) = 0 THEN 8 ELSE max_size END AS INTEGER) AS max_size_shown,
       CAST(active AS VARCHAR) || '/' || CAST(CASE WHEN coalesce(max_size, 0) = 0 THEN 8 ELSE max_size END AS VARCHAR)
         AS occupancy
FROM rows_
"""

GROUP_ROSTERS_SQL = """
SELECT m.id AS membership_id, m.group_id, m.week_number, m.student_id, s.name, s.ability_level, s.birth_date
FROM memberships m JOIN students s ON s.id = m.student_id WHERE m.is_active
"""

_FIRST_GROUP = """
SELECT student_id, arg_min_null((group_id, group_name, group_program_id),
                           (joined_at IS NULL, joined_at, id)) AS g
FROM (SELECT m.*, g.name AS group_name, g.program_id AS group_program_id
      FROM memberships m JOIN lesson_groups g ON g.id = m.group_id WHERE m.is_active)
GROUP BY student_id
"""

STUDENT_DIRECTORY_SQL = f"""
SELECT s.id AS student_id, s.name, s.program_id, s.ability_level, f.g[1] AS group_id,
       coalesce(f.g[2], 'Ungrouped') AS group_name
FROM students s LEFT JOIN ({_FIRST_GROUP}) f ON f.student_id = s.id
"""

UNASSIGNED_STUDENTS_SQL = """
SELECT p.id AS program_id, coalesce(p.current_week, 1) AS week_number, s.id AS student_id
FROM students s JOIN programs p ON p.id = s.program_id
WHERE NOT EXISTS (
  SELECT 1 FROM memberships m JOIN lesson_groups g ON g.id = m.group_id
  WHERE m.student_id = s.id AND m.is_active AND m.week_number = coalesce(p.current_week, 1)
    AND g.program_id = s.program_id)
"""

PROGRAM_MEMBERSHIPS_SQL = """
SELECT m.id AS membership_id, g.program_id, m.group_id, m.student_id, m.week_number, m.is_active
FROM memberships m JOIN lesson_groups g ON g.id = m.group_id
WHERE g.program_id IN (SELECT id FROM programs WHERE active)
"""

STUDENT_HISTORY_SQL = """
WITH latest AS (
  SELECT student_id, week_number,
    arg_max_null((m.group_id, g.name), (joined_at IS NOT NULL, joined_at, m.id IS NOT NULL, m.id)) AS x
  FROM memberships m JOIN lesson_groups g ON g.id = m.group_id
  WHERE m.is_active AND m.week_number IS NOT NULL GROUP BY ALL),
names AS (SELECT group_id, week_number, arg_max_null(name, (created_at IS NOT NULL, created_at, name IS NOT NULL, name)) AS weekly_name
          FROM weekly_names GROUP BY ALL)
SELECT l.student_id, l.week_number, l.x[1] AS group_id, coalesce(n.weekly_name, l.x[2]) AS group_name
FROM latest l LEFT JOIN names n ON n.group_id = l.x[1] AND n.week_number = l.week_number
"""

_WS = r"'^\s+|\s+$', '', 'g'"

CHECKIN_LIST_SQL = rf"""
WITH parts AS (
  SELECT id, program_id, t,
    CASE WHEN strpos(t, ',') > 0 THEN regexp_replace(substr(t, 1, strpos(t, ',') - 1), {_WS})
         ELSE regexp_extract(t, '(\S+)$', 1) END AS last_name,
    CASE WHEN strpos(t, ',') > 0 THEN regexp_replace(substr(t, strpos(t, ',') + 1), {_WS})
         ELSE regexp_replace(regexp_replace(t, '\S+$', ''), {_WS}) END AS first_name
  FROM (SELECT id, program_id, regexp_replace(coalesce(name, ''), {_WS}) AS t FROM students
        WHERE program_id IS NOT NULL)),
slots AS (SELECT id AS group_id, program_id AS slot_program,
            (row_number() OVER (PARTITION BY program_id ORDER BY name ASC NULLS FIRST, id) - 1) % 15 AS slot
          FROM lesson_groups)
SELECT p.program_id,
  CAST(row_number() OVER (PARTITION BY p.program_id ORDER BY lower(last_name), lower(first_name), p.id) AS INTEGER)
    AS line_no,
  p.id AS student_id, last_name, first_name, coalesce(f.g[2], 'Ungrouped') AS group_name,
  CAST(CASE WHEN sl.slot_program = p.program_id THEN sl.slot END AS INTEGER) AS colour_slot
FROM parts p LEFT JOIN ({_FIRST_GROUP}) f ON f.student_id = p.id
LEFT JOIN slots sl ON sl.group_id = f.g[1]
"""

NUMBERED_GROUP_LISTING_SQL = """
WITH mem AS (
  SELECT DISTINCT m.group_id, m.student_id
  FROM memberships m JOIN lesson_groups g ON g.id = m.group_id
  JOIN (SELECT id, any_value(current_week) AS cw FROM programs GROUP BY id) p ON p.id = g.program_id
  WHERE m.is_active AND m.week_number = coalesce(p.cw, 1)),
j AS (SELECT mem.group_id, s.id AS student_id, s.name, s.birth_date, s.ability_level
      FROM mem JOIN students s ON s.id = mem.student_id)
SELECT group_id,
  CAST(row_number() OVER (PARTITION BY group_id ORDER BY name ASC NULLS FIRST, student_id) AS INTEGER) AS member_no,
  student_id, count(*) OVER (PARTITION BY group_id) AS group_size,
  CAST(floor(date_diff('day', birth_date, DATE '2025-09-01') / 365) AS INTEGER) AS age, ability_level AS level
FROM j
"""

GROUP_EXPORT_SUMMARY_SQL = """
SELECT g.program_id, g.id AS group_id, g.name AS group_name,
  (SELECT count(DISTINCT m.student_id) FROM memberships m
   WHERE m.group_id = g.id AND m.is_active AND m.student_id IN (SELECT id FROM students)) AS student_count,
  g.instructor, g.notes
FROM lesson_groups g
"""

PROGRAM_OVERVIEW_SQL = """
SELECT p.id AS program_id, p.name,
  (SELECT count(*) FROM students s WHERE s.program_id = p.id) AS students,
  (SELECT count(*) FROM lesson_groups g WHERE g.program_id = p.id) AS groups
FROM programs p
"""

_ASSIGNED = """
SELECT p.id AS program_id, w AS week_number,
  (SELECT count(*) FROM memberships m JOIN lesson_groups g ON g.id = m.group_id
   WHERE m.is_active AND g.program_id = p.id AND m.week_number = w) AS assigned
FROM programs p, LATERAL (SELECT unnest(range(1, coalesce(p.max_weeks, 6) + 1)) AS w)
"""

WEEKLY_ASSIGNMENT_COUNTS_SQL = f"""
WITH a AS ({_ASSIGNED})
SELECT program_id, week_number, assigned FROM a WHERE assigned > 0
UNION ALL
SELECT id, NULL, 0 FROM (SELECT DISTINCT id FROM programs) p
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.program_id = p.id AND a.assigned > 0)
"""

QUALITY_COUNTS_SQL = """
SELECT program_id,
  count(*) FILTER (WHERE contact_email IN ('hoh', 'guest', 'HOH', 'Guest')) AS sentinel_emails,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id <> '') AS with_customer_id,
  count(*) FILTER (WHERE name IS NOT NULL AND name <> '' AND birth_date IS NOT NULL) AS with_name_and_birth
FROM students GROUP BY program_id
"""

DIAGNOSTICS_REPORT_SQL = f"""
WITH a AS (SELECT program_id, sum(assigned) AS assigned FROM ({_ASSIGNED}) GROUP BY 1),
q AS ({QUALITY_COUNTS_SQL})
SELECT p.id AS program_id,
  (SELECT count(*) FROM students s WHERE s.program_id = p.id) AS students,
  (SELECT count(*) FROM lesson_groups g WHERE g.program_id = p.id) AS groups,
  CAST(coalesce(a.assigned, 0) AS BIGINT) AS assigned,
  coalesce(q.sentinel_emails, 0) AS sentinel_emails, coalesce(q.with_customer_id, 0) AS with_customer_id,
  coalesce(q.with_name_and_birth, 0) AS with_name_and_birth, coalesce(a.assigned, 0) = 0 AS no_assignments
FROM programs p LEFT JOIN a ON a.program_id = p.id LEFT JOIN q ON q.program_id = p.id
"""

DISTINCT_ABILITIES_SQL = """
SELECT ability_level, CAST(row_number() OVER (ORDER BY ability_level) AS INTEGER) AS position
FROM (SELECT DISTINCT ability_level FROM students WHERE ability_level IS NOT NULL AND ability_level <> '')
"""

LIST_BY_NAME_SQL = """
SELECT 'program' AS entity, CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, id ASC NULLS FIRST) AS INTEGER)
  AS position, id, name FROM programs
UNION ALL
SELECT * FROM (SELECT 'group', CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, id ASC NULLS FIRST) AS INTEGER)
  AS position, id, name FROM lesson_groups) WHERE position <= 100
"""

DEFAULT_PROGRAM_SQL = """
SELECT id AS program_id, name FROM programs WHERE active ORDER BY name ASC NULLS FIRST, id LIMIT 1
"""

MOVEMENT_REPORT_SQL = """
SELECT m.id AS movement_id, s.name AS student_name, gf.name AS from_group, gt.name AS to_group,
       u.username AS moved_by, m.moved_at, m.reason
FROM movements m LEFT JOIN students s ON s.id = m.student_id
LEFT JOIN lesson_groups gf ON gf.id = m.from_group_id LEFT JOIN lesson_groups gt ON gt.id = m.to_group_id
LEFT JOIN staff u ON u.id = m.moved_by_id
"""

STAFF_WITH_ROLE_SQL = "SELECT id, username, active FROM staff WHERE list_contains(roles, 'instructor')"

STUDENT_NOTE_DIGEST_SQL = """
SELECT student_id, count(*) AS note_count,
  coalesce(string_agg(content, '; ' ORDER BY created_at ASC NULLS FIRST, id), '') AS digest
FROM student_notes GROUP BY student_id
"""

PROGRAM_DASHBOARD_SQL = f"""
WITH d AS ({DEFAULT_PROGRAM_SQL}),
occ AS (SELECT group_id, occupancy FROM ({GROUP_OCCUPANCY_SQL}) WHERE week_number IS NULL)
SELECT d.program_id,
  (SELECT count(*) FROM students s WHERE s.program_id = d.program_id) AS program_students,
  (SELECT count(*) FROM lesson_groups g WHERE g.program_id = d.program_id) AS program_groups,
  g.id AS group_id, g.name AS group_name, occ.occupancy
FROM d LEFT JOIN lesson_groups g ON g.program_id = d.program_id LEFT JOIN occ ON occ.group_id = g.id
"""


def resolve_week(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return r.resolve_week(t.board_requests, t.lesson_groups, t.programs)


def filter_students(spark: SparkSession, base: str, q: str | None = "ma", ability: str | None = "bz",
                    group: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return r.filter_students(t.students, t.memberships, t.lesson_groups, q, ability, group)


def search_students(spark: SparkSession, base: str, query: str = "ri", as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return r.search_students(t.students, t.memberships, t.lesson_groups, query, as_of)


def sort_table(spark: SparkSession, base: str) -> DataFrame:
    """Students sorted by emergency phone (ascending, numeric) and by name (descending, locale)."""
    s = Tables(spark, base).students
    return r.sort_table(s, "emergency_phone", True, True).unionByName(r.sort_table(s, "name", False, False))


def audit_constraints(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    from ..tables import ROSTER_TABLES
    return r.audit_constraints({name: getattr(t, name) for name in ROSTER_TABLES})


def export_group_sheets(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None,
                        stamp=None) -> DataFrame:
    """Roster lines of every non-empty group; with ``out`` the sheets and summary are written."""
    from ..operators import exports as ex
    t = Tables(spark, base)
    lines = ex.group_sheet_lines(t.programs, t.lesson_groups, t.memberships, t.students, t.student_notes, as_of)
    if out:
        import datetime as _dt
        summary = ex.export_summary(t.lesson_groups, t.memberships, t.students)
        ex.write_group_sheets(lines, summary, t.programs, out, stamp or _dt.datetime.now())
    return lines


def export_program_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One JSON document per program; with ``out`` written as JSON lines."""
    from ..operators import exports as ex
    t = Tables(spark, base)
    docs = ex.program_documents(t.programs, t.lesson_groups, t.memberships, t.students, t.student_notes)
    if out:
        docs.select("doc").write.mode("errorifexists").text(out)
    return docs


RESOLVE_WEEK_SQL = """
WITH r AS (SELECT DISTINCT ON (request_seq) request_seq, program_id, group_id, week_number FROM board_requests),
p AS (SELECT id, any_value(max_weeks) AS max_weeks, any_value(current_week) AS current_week FROM programs GROUP BY id),
x AS (SELECT r.*, coalesce(po.id, pg.id) AS prog FROM r
      LEFT JOIN (SELECT id, any_value(program_id) AS program_id FROM lesson_groups GROUP BY id) g ON g.id = r.group_id
      LEFT JOIN p po ON po.id = r.program_id LEFT JOIN p pg ON pg.id = g.program_id)
SELECT x.request_seq, x.prog AS program_id,
  CAST(CASE WHEN x.prog IS NULL THEN NULL
            WHEN x.week_number BETWEEN 1 AND coalesce(p.max_weeks, 6) THEN x.week_number
            ELSE coalesce(p.current_week, 1) END AS INTEGER) AS resolved_week
FROM x LEFT JOIN p ON p.id = x.prog
"""

FILTER_STUDENTS_SQL = f"""
WITH d AS ({STUDENT_DIRECTORY_SQL})
SELECT s.id AS student_id, s.name, s.ability_level, coalesce(d.group_id, '') AS group_id
FROM students s JOIN d ON d.student_id = s.id
WHERE strpos(lower(coalesce(s.name, 'None') || ' ' || coalesce(s.contact_email, 'None') || ' ' ||
                   coalesce(s.emergency_contact, 'None') || ' ' || coalesce(s.emergency_phone, 'None')), 'ma') > 0
  AND strpos(lower(coalesce(s.ability_level, '')), 'bz') > 0
"""

SEARCH_STUDENTS_SQL = f"""
WITH d AS ({STUDENT_DIRECTORY_SQL})
SELECT d.student_id, d.name, d.ability_level,
  CAST(year(DATE '2025-09-01') - year(s.birth_date)
       - CASE WHEN 9 < month(s.birth_date) OR (9 = month(s.birth_date) AND 1 < day(s.birth_date)) THEN 1 ELSE 0 END
       AS INTEGER) AS age, d.group_name
FROM d JOIN students s ON s.id = d.student_id
WHERE strpos(lower(coalesce(d.name, '')), 'ri') > 0 OR strpos(d.student_id, 'ri') > 0
"""

AUDIT_CONSTRAINTS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}.{c}' AS check_name, CAST({c} AS VARCHAR) AS value, 'orphan' AS problem, count(*) AS occurrences
         FROM {t} WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN
           (SELECT CAST({k} AS VARCHAR) FROM {tt} WHERE {k} IS NOT NULL) GROUP BY {c}"""
     for t, c, tt, k in r.ORPHAN_CHECKS] +
    [f"""SELECT '{t}.group_id+week_number', CAST(group_id AS VARCHAR) || '|' || CAST(week_number AS VARCHAR),
         'repeated', count(*) FROM {t} GROUP BY group_id, week_number HAVING count(*) > 1"""
     for t, _ in r.REPEAT_CHECKS])

EXPORT_GROUP_SHEETS_SQL = r"""
WITH firsts AS (
  SELECT group_id, student_id, arg_min_null((joined_at, id), (joined_at IS NULL, joined_at, id)) AS f
  FROM memberships WHERE is_active AND student_id IN (SELECT id FROM students) GROUP BY ALL),
lines AS (
  SELECT f.*, g.program_id, g.name AS group_name,
    row_number() OVER (PARTITION BY f.group_id ORDER BY f.f[1] ASC NULLS LAST, f.f[2]) AS line_no
  FROM firsts f JOIN lesson_groups g ON g.id = f.group_id),
digest AS (SELECT student_id, string_agg(content, '; ' ORDER BY created_at ASC NULLS FIRST, id) AS d
           FROM student_notes GROUP BY student_id)
SELECT l.program_id,
  regexp_replace(substr(l.group_id || ' ' || coalesce(l.group_name, ''), 1, 31), '[^\p{L}\p{N} _\-]', '_', 'g') AS sheet,
  CAST(l.line_no AS INTEGER) AS line_no, s.customer_id, s.name,
  coalesce(CAST(floor(date_diff('day', s.birth_date, DATE '2025-09-01') / 365) AS INTEGER), 0) AS age,
  coalesce(CASE regexp_replace(string_split(s.ability_level, '-')[-1], '^\s+|\s+$', '', 'g')
      WHEN 'FT' THEN 'First Time' WHEN 'BZ1' THEN 'Beginner 1' WHEN 'BZ2' THEN 'Beginner 2'
      WHEN 'NZ' THEN 'Novice' WHEN 'IZ1' THEN 'Blue Intermediate' WHEN 'IZ2' THEN 'Red Intermediate'
      WHEN 'AZ' THEN 'Advanced' END, 'Unknown') AS ability,
  s.emergency_contact, s.emergency_phone, coalesce(dg.d, '') AS notes
FROM lines l JOIN students s ON s.id = l.student_id LEFT JOIN digest dg ON dg.student_id = l.student_id
"""


def capacity_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Students beyond their group's size limit in each week."""
    t = Tables(spark, base)
    return r.capacity_alerts(t.lesson_groups, t.memberships)


def instructor_week_load(spark: SparkSession, base: str) -> DataFrame:
    """Groups and active students per instructor and week."""
    t = Tables(spark, base)
    return r.instructor_week_load(t.weekly_instructors, t.staff, t.memberships)


CAPACITY_ALERTS_SQL = """
SELECT group_id, week_number, CAST(max_size AS INTEGER) AS max_size, CAST(position AS INTEGER) AS position,
  membership_id, student_id
FROM (SELECT m.group_id, m.week_number, g.max_size, m.id AS membership_id, m.student_id,
        row_number() OVER (PARTITION BY m.group_id, m.week_number ORDER BY m.joined_at ASC NULLS LAST, m.id)
          AS position
      FROM memberships m JOIN lesson_groups g ON g.id = m.group_id
      WHERE m.is_active AND m.week_number IS NOT NULL AND coalesce(g.max_size, 0) > 0)
WHERE position > max_size
"""

INSTRUCTOR_WEEK_LOAD_SQL = """
WITH a AS (SELECT group_id, week_number,
             arg_max_null(instructor_id, (assigned_at IS NOT NULL, assigned_at, instructor_id IS NULL,
                                          -instructor_id)) AS instructor_id
           FROM weekly_instructors GROUP BY ALL),
c AS (SELECT group_id, week_number, count(*) AS n FROM memberships
      WHERE is_active AND week_number IS NOT NULL GROUP BY ALL)
SELECT a.instructor_id, s.username, a.week_number, count(*) AS groups,
  CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS students
FROM a LEFT JOIN c ON c.group_id = a.group_id AND c.week_number = a.week_number
LEFT JOIN staff s ON s.id = a.instructor_id
WHERE a.instructor_id IS NOT NULL
GROUP BY a.instructor_id, s.username, a.week_number
"""
