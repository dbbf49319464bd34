"""Jobs that write more than they return, read back; and readers of differing layouts.  All small rows are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from slalom.operators import changes, profiling, staging
from slalom.plans import reports, staged, storage
from slalom.sources.csv_files import read_roster_csv
from slalom.tables import SCHEMAS, Tables, table_path

WHEN = dt.datetime(2026, 1, 1)


def table(spark, name, *rows):
    """Rows given as dicts; other columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


def test_csv_columns_are_read_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('CustomerID,CustomerName,BirthDate\n001,"Ray, Ann",\n2,"a ""b""\nc",x\n')
    (tmp_path / "b.csv").write_text("﻿BirthDate,Other,CustomerID\n1-Jan-15,o,7\n")
    rows = read_roster_csv(spark, str(tmp_path / "*.csv"), ["CustomerID", "CustomerName", "BirthDate"]).collect()
    assert sorted((r["source_file"][-5:], *r[1:]) for r in rows) == [
        ("a.csv", 1, "001", "Ray, Ann", None), ("a.csv", 2, "2", 'a "b"\nc', "x"), ("b.csv", 1, "7", None, "1-Jan-15")]


def test_files_of_old_and_new_layouts_in_one_table(spark, tmp_path):
    base, out = str(tmp_path / "mixed"), str(tmp_path / "out")
    for name, old, rows in (
            ("lesson_groups", ["max_size", "created_at"], [{"id": "old", "name": "A"}, {"id": "new", "name": "B", "created_at": WHEN}]),
            ("programs", ["max_weeks", "current_week"], [{"id": "old"}, {"id": "new", "current_week": 3}])):
        table(spark, name, rows[0]).drop(*old).write.parquet(table_path(base, name))
        table(spark, name, rows[1]).write.mode("append").parquet(table_path(base, name))
    groups = storage.conform_schema(spark, base, out=out)
    assert {tuple(r) for r in groups.collect()} == {("old", "A", None, 8, dt.datetime(2025, 9, 1)), ("new", "B", None, None, WHEN)}
    programs = Tables(spark, out).programs.select("id", "max_weeks", "current_week")
    assert {tuple(r) for r in programs.collect()} == {("old", 6, 1), ("new", None, 3)}


def test_group_edits_see_what_earlier_ones_left(spark):
    groups = table(spark, "lesson_groups", {"id": "a", "name": "A"}, {"id": "b", "name": "B", "instructor": "Kim"})
    members = table(spark, "memberships", {"id": "m", "group_id": "a"}, {"id": "n", "group_id": "b"}, {"id": "o", "group_id": "x"})
    names = table(spark, "weekly_names", {"group_id": "a", "week_number": 1, "name": "N"})
    edits = spark.createDataFrame([(1, "a", "rename", " A2 "), (2, "a", "delete", None), (3, "a", "rename", "A3"), (4, "a", "delete", None),
                                   (5, "b", "rename", " "), (6, "b", "set_instructor", ""), (7, "b", "rename", "B2"), (8, "x", "delete", None)],
                                  "edit_seq int, group_id string, action string, value string")
    outcomes, tables = changes.edit_groups(groups, members, names, table(spark, "weekly_instructors"), edits)
    assert [r["outcome"] for r in outcomes.orderBy("edit_seq").collect()] == [
        "applied", "applied", "refused", "refused", "refused", "applied", "applied", "refused"]
    assert [(r["id"], r["name"], r["instructor"]) for r in tables["lesson_groups"].collect()] == [("b", "B2", None)]
    assert {r["id"] for r in tables["memberships"].collect()} == {"n", "o"} and tables["weekly_names"].isEmpty()


def test_new_groups_never_take_an_id_again(spark):
    t = {n: table(spark, n) for n in ("memberships", "weekly_names", "weekly_instructors")}
    students = table(spark, "students", {"id": "s", "program_id": "p"})
    grouped = spark.createDataFrame([("p", "Ride 1", "s")], "program_id string, group_name string, student_id string")
    joining = grouped.withColumn("group_id", F.lit(None).cast("string"))
    groups, issued = table(spark, "lesson_groups"), []
    for day in range(1, 4):
        groups = changes.replace_groups(students, groups, **t, grouped=grouped, keep_existing=True, now=f"2026-01-0{day}")["lesson_groups"]
        groups = changes.join_labelled_groups(joining, groups, t["memberships"], now=f"2026-02-0{day}")["lesson_groups"]
        groups = groups.withColumn("name", F.concat(F.lit("renamed "), "name"))
        issued = [r["id"] for r in groups.collect()]
    assert len(issued) == len(set(issued)) == 6


BOOKINGS = [("007", "Ann", "Ski BZ1"), ("7", "Bob", "Ski BZ1"), ("x", "Cy", None), ("9" * 20, "Di", "Ski IZ1"), (" 8 ", "Ed", "Ski IZ1")]


def bookings(spark):
    return table(spark, "booking_export", *[
        {"ingest_seq": i, "source_file": "f.csv", "uploaded_at": WHEN, "CustomerID": c, "CustomerName": n, "ProductDescription_1": p}
        for i, (c, n, p) in enumerate(BOOKINGS)])


def test_staged_upload_writes_reports_and_roster(spark, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    bookings(spark).write.parquet(table_path(base, "booking_export"))
    staged.stage_upload(spark, base, out=out)
    profiles = spark.read.parquet(f"{out}/reports/profiles").collect()
    assert [r["CustomerName"] for r in profiles] == ["Ann", "Bob", "Di", "Ed", "Cy"]
    assert spark.read.parquet(f"{out}/reports/summary").count() == 3
    members = spark.read.parquet(f"{out}/roster/memberships.parquet").collect()
    assert {tuple(r) for r in members} == {(7, "BZ1-1", 1, True), (8, "IZ1-1", 1, True)}
    assert {r["CustomerName"] for r in spark.read.parquet(f"{out}/roster/rejected_rows.parquet").collect()} == {"Cy", "Di"}
    bundle = {r["table_name"]: (r["rows"], r["columns"]) for r in staged.export_report_bundle(spark, base).collect()}
    assert {k: v[0] for k, v in bundle.items()} == {"summary": 3, "instructors": 3, "profiles": 5, "groups": 5, "movements": 0, "progress": 0}
    assert bundle["summary"][1] == ["ProposedGroupID", "Ability", "NumStudents", "AvgAge"]


def test_board_and_diagnostics_write_their_further_tables(spark, small, tmp_path):
    out = str(tmp_path / "board")
    assert reports.weekly_board(spark, small, out).count() == spark.read.parquet(table_path(out, "weekly_board")).count()
    weeks = spark.read.parquet(table_path(out, "requested_weeks"))
    missing = spark.read.parquet(table_path(out, "unassigned_students"))
    placed = Tables(spark, small).memberships.filter("is_active").join(
        Tables(spark, small).lesson_groups.selectExpr("id as group_id", "program_id"), "group_id")
    asked = missing.join(weeks.selectExpr("program_id", "resolved_week as week_number"), ["program_id", "week_number"], "left_semi")
    assert asked.count() == missing.count() > 0
    assert missing.join(placed, ["program_id", "week_number", "student_id"], "left_semi").isEmpty()
    reports.diagnostics_report(spark, small, out=out)
    assert spark.read.parquet(table_path(out, "weekly_assignments")).exceptAll(reports.weekly_assignment_counts(spark, small)).isEmpty()


def test_profiles_of_a_small_table(spark):
    rows = [(str(i % 99), "x" if i % 2 else None, "", i * 1.5) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double")
    exact = {r["column_name"]: r for r in profiling.profile_columns(df, df.columns).collect()}
    assert [(exact[c]["type"], exact[c]["non_null"], exact[c]["distinct"]) for c in "abcd"] == [
        ("int64", 3000, 99), ("object", 1500, 1), ("float64", 0, 0), ("float64", 3000, 3000)]
    rough = {r["column_name"]: r for r in profiling.profile_columns_approx(df, df.columns).collect()}
    assert {c: (r["non_null"], r["fill_pct"], r["approx_distinct"]) for c, r in rough.items()} == {
        "a": (3000, 100.0, 99.0), "b": (1500, 50.0, 1.0), "c": (0, 0.0, 0.0), "d": (3000, 100.0, 3000.0)}
    domains = {r["column_name"]: r["values"] for r in profiling.profile_value_domains(df).collect()}
    assert domains == {"b": ["x"], "c": [""]}
