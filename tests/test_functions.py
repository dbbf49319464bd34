import datetime as dt

import pytest
from pyspark.sql import functions as F

from slalom.functions import abilities as ab
from slalom.functions import dates as d
from slalom.functions.text import normalize_header, normalize_header_expr


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,label,token,keyword,tier,code", [
    ("Ski School - BZ1", "Beginner 1", "BZ1", None, "Beginner", "SKI SCHOOL - BZ1"),
    ("Ski School IZ1", "Unknown", "IZ1", None, "Beginner", "SKI SCHOOL IZ1"),
    ("Club-GLD", "Unknown", "Club-GLD", None, "Gold", "CLUB-GLD"),
    ("beginner 2", "Unknown", "2", "beginner", "Beginner", "BZ2"),
    ("AZ", "Advanced", "AZ", None, "Beginner", "AZ"),
    (None, "Unknown", "UNKNOWN", None, "Beginner", "MIXED"),
])
def test_ability_readings(spark, text, label, token, keyword, tier, code):
    assert one(spark, ab.ability_label, text) == label
    assert one(spark, ab.ability_last_token, text) == token
    assert one(spark, ab.ability_keyword, text) == keyword
    assert one(spark, ab.ability_tier, text) == tier
    assert one(spark, ab.ability_code, text) == code


def test_ability_code_ignores_case_and_edge_space(spark):
    assert one(spark, ab.ability_code, "\t first-timer  ") == "FT"
    assert one(spark, ab.ability_code, "  ") == "MIXED"


@pytest.mark.parametrize("value,expected", [
    ("42000", dt.date(2014, 12, 27)), ("0", None), ("03/04/2015", dt.date(2015, 3, 4)),
    ("13/04/2015", dt.date(2015, 4, 13)), ("2016-09-03 00:00:00", dt.date(2016, 9, 3)),
    ("20150304", dt.date(2015, 3, 4)), ("5-mar-15", dt.date(2015, 3, 5)), ("5-Mar-2015", dt.date(2015, 3, 5)),
    ("31-Feb-15", None), ("N/A", None), ("", None), (None, None), ("  2015-03-04 ", dt.date(2015, 3, 4)),
])
def test_loose_dates(spark, value, expected):
    assert one(spark, d.loose_date, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("5-mar-68", dt.date(2068, 3, 5)), ("05-MAR-69", dt.date(1969, 3, 5)), ("31-Feb-15", None),
    ("5-Mar-2015", None), ("2015-03-05", None),
])
def test_strict_short_dates(spark, value, expected):
    assert one(spark, d.strict_short_date, value) == expected


def test_inventory_start(spark):
    assert one(spark, d.inventory_start, "Inventory Pool Date: 01/09/2025") == dt.date(2025, 9, 1)
    assert one(spark, d.inventory_start, "Inventory Pool Date: soon") is None


@pytest.mark.parametrize("birth,as_of,calendar,floor365,fractional,round365", [
    (dt.date(2015, 9, 2), dt.date(2025, 9, 1), 9, 10, 9.9986, 10),
    (dt.date(2015, 3, 1), dt.date(2025, 9, 1), 10, 10, 10.5051, 11),
    (dt.date(2016, 2, 29), dt.date(2025, 2, 28), 8, 9, 8.9993, 9),
    (dt.date(2025, 9, 2), dt.date(2025, 9, 1), -1, -1, -0.0027, 0),
])
def test_ages(spark, birth, as_of, calendar, floor365, fractional, round365):
    df = spark.createDataFrame([(birth,)], "b date")
    r = df.select(d.age_calendar("b", as_of).alias("c"), d.age_floor365("b", as_of).alias("f"),
                  d.age_fractional("b", as_of).alias("x"), d.age_round365("b", as_of).alias("r")).first()
    assert (r.c, r.f, round(r.x, 4), r.r) == (calendar, floor365, fractional, round365)


def test_leap_day_birthday_passes_on_first_of_march(spark):
    df = spark.createDataFrame([(dt.date(2016, 2, 29),)], "b date")
    assert df.select(d.age_calendar("b", dt.date(2025, 3, 1))).first()[0] == 9


@pytest.mark.parametrize("day,week", [(dt.date(2025, 9, 1), 6), (dt.date(2025, 9, 8), 1), (dt.date(2026, 12, 31), 5)])
def test_rotation_week(spark, day, week):
    assert one(spark, d.rotation_week, day, "date") == week


def test_header_normalisation_agrees_with_column_form(spark):
    for raw in ["  Customer ID ", "ProductDescription_1", "E-mail", "Date of Birth!", "__x__", "Ünïcode"]:
        assert one(spark, normalize_header_expr, raw) == normalize_header(raw)
