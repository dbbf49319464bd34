"""Upkeep jobs on small cases, and on whole tables that are written and read back."""

import datetime as dt

from pyspark.sql import functions as F

from slalom.operators import families
from slalom.plans import upkeep
from slalom.tables import SCHEMAS, read_table


def table(spark, name, rows):
    """Rows given as dicts, with null for every column left out."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_copies_need_a_name_and_a_shared_id_or_birth_date(spark):
    born = dt.date(2015, 3, 4)
    students = table(spark, "students", [
        {"id": "a", "program_id": "p", "name": "Ann Lee", "customer_id": "7", "ingest_seq": 2},
        {"id": "b", "program_id": "p", "name": " ann lee", "customer_id": "7", "birth_date": born, "ingest_seq": 1},
        {"id": "c", "program_id": "p", "name": "ANN LEE", "customer_id": "8", "birth_date": born},
        {"id": "sibling", "program_id": "p", "name": "Bo Lee", "customer_id": "7", "birth_date": born},
        {"id": "elsewhere", "program_id": "q", "name": "Ann Lee", "customer_id": "7"},
        {"id": "blank1", "program_id": "p", "name": "Cy", "customer_id": ""},
        {"id": "blank2", "program_id": "p", "name": "Cy", "customer_id": ""},
        {"id": "nobody1", "name": "Di", "customer_id": "9"}, {"id": "nobody2", "name": "Di", "customer_id": "9"}])
    copies = families.copies_of_students(students)
    found = {r["student_id"]: (r["kept_id"], r["copies"]) for r in copies.collect()}
    assert found == {i: ("b", 3) for i in "abc"} | {
        i: (i, 1) for i in ["sibling", "elsewhere", "blank1", "blank2", "nobody1", "nobody2"]}
    memberships = table(spark, "memberships", [{"id": "m1", "student_id": "c"}, {"id": "m2", "student_id": None}])
    notes = table(spark, "student_notes", [{"id": 1, "student_id": "a"}])
    moves = table(spark, "movements", [{"id": "v", "student_id": "sibling"}])
    merged = families.merge_copies(copies, students, memberships, notes, moves)
    assert merged["students"].filter("id in ('a', 'b', 'c')").select("id").collect() == [("b",)]
    assert {tuple(r) for r in merged["memberships"].select("id", "student_id").collect()} == {("m1", "b"), ("m2", None)}
    assert merged["student_notes"].first()["student_id"] == "b"
    assert merged["movements"].first()["student_id"] == "sibling"


def test_last_program_is_never_deleted(spark, small, tmp_path):
    ids = sorted(r["id"] for r in read_table(spark, small, "programs").select("id").collect())
    out = str(tmp_path / "out")
    result = {r["program_id"]: r["message"] for r in
              upkeep.delete_programs(spark, small, ["no such program", *ids], out).collect()}
    assert result.pop("no such program") == "Program not found"
    assert result.pop(ids[-1]) == "Cannot delete the last program"
    assert set(result.values()) == {"Program deleted successfully"}
    assert [r["id"] for r in read_table(spark, out, "programs").collect()] == ids[-1:]
    assert read_table(spark, out, "lesson_groups").filter(F.col("program_id").isin(ids[:-1])).isEmpty()


def test_clean_reimport_seats_every_new_student_once(spark, small, tmp_path):
    out = str(tmp_path / "out")
    result = upkeep.clean_reimport(spark, small, out=out).collect()
    programs = [r["program_id"] for r in result]
    rows = read_table(spark, small, "booking_export").filter(F.col("upload_program_id").isin(programs)).count()
    students = read_table(spark, out, "students").filter(F.col("program_id").isin(programs))
    groups = read_table(spark, out, "lesson_groups").filter(F.col("program_id").isin(programs))
    seats = read_table(spark, out, "memberships").join(groups.select(F.col("id").alias("group_id")), "group_id")
    assert sum(r["created"] or 0 for r in result) == rows == students.count() == students.select("id").distinct().count()
    assert seats.count() == seats.select("student_id").distinct().count() == rows
    assert seats.groupBy("group_id").count().agg(F.max("count")).first()[0] <= 8
    assert sum(r["groups_created"] or 0 for r in result) == groups.count()


def test_repeated_regrouping_adds_nothing(spark, small, tmp_path):
    out = str(tmp_path / "out")
    assert upkeep.merge_groups_by_label(spark, small, out=out).filter("added > 0").count() > 0
    for name in ["programs", "students"]:
        read_table(spark, small, name).write.parquet(f"{out}/{name}.parquet")
    assert upkeep.merge_groups_by_label(spark, out, (6,)).filter("added > 0 or is_new").isEmpty()
