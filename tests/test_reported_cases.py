"""Small cases with expected rows for dates, tiers, weeks, value domains and exports."""

import datetime as dt
import os

from pyspark.sql import functions as F

from slalom.functions.abilities import ability_tier
from slalom.functions.dates import loose_date, strict_short_date
from slalom.operators.profiling import profile_value_domains
from slalom.operators.reports import group_weeks


def values(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn("t")).collect()]


def test_loose_dates_need_two_digits_in_iso_form(spark):
    assert values(spark, loose_date, ["2015-03-04", "2015-3-4", "5-Mar-15"]) == \
        [dt.date(2015, 3, 4), None, dt.date(2015, 3, 5)]


def test_short_dates_need_one_or_two_day_digits(spark):
    assert values(spark, strict_short_date, ["5-Mar-15", "005-Mar-15", "05-mar-15"]) == \
        [dt.date(2015, 3, 5), None, dt.date(2015, 3, 5)]


def test_tier_code_must_end_the_text(spark):
    assert values(spark, ability_tier, ["x-BZ\n"]) == ["Beginner"]


def test_program_of_no_weeks_has_no_group_weeks(spark):
    groups = spark.createDataFrame([("g", "p"), ("h", "q")], "id string, program_id string")
    programs = spark.createDataFrame([("p", 0), ("q", 2)], "id string, max_weeks int")
    found = group_weeks(groups, programs).select("id", "week_number").collect()
    assert sorted(map(tuple, found)) == [("h", 1), ("h", 2)]


def test_value_domains_list_empty_columns_and_leave_out_wide_ones(spark):
    df = spark.range(5).select(F.col("id").cast("string").alias("wide"), F.lit("x").alias("one"),
                               F.lit(None).cast("string").alias("none"))
    found = {r["column_name"]: r["values"] for r in profile_value_domains(df, 5).collect()}
    assert found == {"one": ["x"], "none": []}
