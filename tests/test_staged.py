from pyspark.sql import functions as F

from slalom.operators import staging
from slalom.plans import staged
from slalom.tables import Tables
from tests.helpers import assert_same, duck


def test_stage_upload_matches_sql(spark, small):
    assert_same(staged.stage_upload(spark, small), duck(small), staged.STAGE_UPLOAD_SQL)


def test_group_summary_matches_sql(spark, small):
    assert_same(staged.group_summary(spark, small), duck(small), staged.GROUP_SUMMARY_SQL)


def test_student_profiles_matches_sql(spark, small):
    assert_same(staged.student_profiles(spark, small), duck(small), staged.STUDENT_PROFILES_SQL)


def test_split_ranking_equals_window(spark, small):
    bookings = Tables(spark, small).booking_export
    plain = staging.stage_upload(bookings, split_threshold=None)
    split = staging.stage_upload(bookings, split_threshold=0)
    cols = ["ingest_seq", "proposed_group"]
    assert sorted(plain.select(cols).collect()) == sorted(split.select(cols).collect())


def test_groups_hold_at_most_six(spark, small):
    grouped = staging.stage_upload(Tables(spark, small).booking_export)
    biggest = grouped.groupBy("source_file", "proposed_group").count().agg(F.max("count")).first()[0]
    assert biggest <= 6


def test_seven_rows_make_groups_of_six_and_one(spark):
    rows = [(i, "f.csv", "Ski School - BZ1", f"0{i + 1}-Mar-15", f"Kid{i}", "Inventory Pool Date: 01/09/2025")
            for i in range(7)]
    df = spark.createDataFrame(rows, "ingest_seq long, source_file string, ProductDescription_1 string, "
                                     "BirthDate string, CustomerName string, InventoryDate string")
    got = staging.stage_upload(df).orderBy("ingest_seq").select("proposed_group").collect()
    # Youngest first: the latest birth date (07-Mar) is ranked first.
    assert [r[0] for r in got] == ["BZ1-2"] + ["BZ1-1"] * 6
