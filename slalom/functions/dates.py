"""Date parsing, ages and week arithmetic.

Dates are parsed with ``try_to_date`` patterns, which reject impossible dates
(31 February) and trailing text; only spreadsheet serials and dates followed by
a time need a regular expression to recognise their shape.  "Now" is
always an explicit ``as_of`` argument.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, strip_ws

# Spreadsheet serial day 0.
SERIAL_EPOCH = "1899-12-30"

# A two-digit year yy is 20yy, less 100 years when that is later than this.
TWO_DIGIT_PIVOT = 2068

DEFAULT_AS_OF = _dt.date(2025, 9, 1)


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _pivot(d: Column) -> Column:
    """Two-digit years parse as 20yy; those later than the pivot year move back a century."""
    return F.when(F.year(d) > TWO_DIGIT_PIVOT, F.add_months(d, -1200)).otherwise(d)


def strict_short_date(c) -> Column:
    """``d-MMM-yy`` only: 1-2 digit day, English month abbreviation (any case), two-digit year."""
    shaped = F.when(col(c).rlike(r"^\d{1,2}-\p{L}{3}-\d{2}\z"), col(c))
    return _pivot(F.try_to_date(shaped, "d-MMM-yy"))


# A date with an optional time of day after it; group 1 is the date part.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"
# A spreadsheet serial: up to five integer digits, optional fraction; group 1 is the day count.
_SERIAL = r"^(\d{1,5})(?:\.\d*)?$"


def loose_date(c) -> Column:
    """Birth dates in the loose forms found in exports.

    A number of up to five integer digits is a spreadsheet serial (day 0 is
    null); otherwise the first format that parses wins: ISO date (optionally with
    a time), yyyyMMdd, month-first M/d/yyyy, day-first d/M/yyyy, d-MMM-yy,
    d-MMM-yyyy.  Impossible dates and other text give null.
    """
    v = strip_ws(col(c))
    serial = F.nullif(F.regexp_extract(v, _SERIAL, 1), F.lit("")).try_cast("int")
    iso = F.nullif(F.regexp_extract(v, _ISO, 1), F.lit(""))
    parsed = F.coalesce(F.try_to_date(iso, "yyyy-MM-dd"), F.try_to_date(v, "yyyyMMdd"),
                        F.try_to_date(v, "M/d/yyyy"), F.try_to_date(v, "d/M/yyyy"),
                        strict_short_date(v), F.try_to_date(v, "d-MMM-yyyy"))
    serial_date = F.when(serial > 0, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial))
    return F.when(serial.isNotNull(), serial_date).otherwise(parsed)


def day_first_date(c) -> Column:
    """``d/M/yyyy`` with 1-2 digit day and month, after trimming."""
    return F.try_to_date(strip_ws(col(c)), "d/M/yyyy")


def inventory_start(c) -> Column:
    """Program start from ``Inventory Pool Date: dd/mm/yyyy``: text after the last ':'."""
    return day_first_date(F.substring_index(col(c), ":", -1))


def days_between(birth, as_of) -> Column:
    return F.datediff(as_date(as_of), col(birth))


def age_calendar(birth, as_of=DEFAULT_AS_OF) -> Column:
    """Whole years, less one before the birthday (29 February passes on 1 March)."""
    b, a = col(birth), as_date(as_of)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def age_floor365(birth, as_of=DEFAULT_AS_OF) -> Column:
    return F.floor(days_between(birth, as_of) / F.lit(365)).cast("int")


def age_fractional(birth, as_of=DEFAULT_AS_OF) -> Column:
    """Days / 365.25; 0 without a birth date."""
    return F.coalesce(days_between(birth, as_of) / F.lit(365.25), F.lit(0.0))


def age_round365(birth, as_of=DEFAULT_AS_OF) -> Column:
    return F.round(days_between(birth, as_of) / F.lit(365)).cast("int")


def age_band(age) -> Column:
    """Two-year band: floor(age / 2) * 2, flooring negative ages downwards."""
    return (F.floor(col(age) / F.lit(2)) * 2).cast("int")


def rotation_week(d, weeks: int = 6) -> Column:
    """Calendar date onto a rotation of ``weeks`` weeks: (ISO week - 1) mod weeks + 1."""
    return (F.pmod(F.weekofyear(col(d)) - 1, F.lit(weeks)) + 1).cast("int")
