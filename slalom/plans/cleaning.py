"""Column-cleaning jobs over whole tables: names, emails, abilities, dates, ages, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import abilities as ab
from ..functions import dates as dt
from ..functions.cleaning import clean_email, clean_name, surrogate_id
from ..functions.labels import program_slug, sheet_label
from ..functions.text import is_blank
from ..operators import roster
from ..operators.joins import lookup_join
from ..tables import Tables


def clean_names(spark: SparkSession, base: str) -> DataFrame:
    """Export names as ``First Last``."""
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", clean_name("CustomerName").alias("name"))


def clean_emails(spark: SparkSession, base: str) -> DataFrame:
    """Contact email from the alias columns, lower-cased, trimmed, sentinels blanked."""
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", clean_email("Textbox37", "Textbox71").alias("contact_email"))


def ability_label(spark: SparkSession, base: str) -> DataFrame:
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", ab.ability_label("ProductDescription_1").alias("ability_label"))


def ability_last_token(spark: SparkSession, base: str) -> DataFrame:
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", ab.ability_last_token("ProductDescription_1").alias("ability"))


def ability_keyword(spark: SparkSession, base: str) -> DataFrame:
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", ab.ability_keyword("ProductDescription_1").alias("ability"))


def ability_tier(spark: SparkSession, base: str) -> DataFrame:
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", ab.ability_tier("ProductDescription_1").alias("tier"))


def ability_code(spark: SparkSession, base: str) -> DataFrame:
    s = Tables(spark, base).students
    return s.select(F.col("id").alias("student_id"), ab.ability_code("ability_level").alias("ability_code"))


def ability_rank_and_band(spark: SparkSession, base: str, as_of=dt.DEFAULT_AS_OF) -> DataFrame:
    s = Tables(spark, base).students
    label = ab.ability_label("ability_level")
    age = F.coalesce(dt.age_floor365("birth_date", as_of), F.lit(0))
    return (s.select(F.col("id").alias("student_id"), label.alias("label"), age.alias("age"))
            .select("student_id", "label", ab.label_rank("label").alias("rank"), "age",
                    dt.age_band("age").alias("band")))


def clean_dates(spark: SparkSession, base: str) -> DataFrame:
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", dt.loose_date("BirthDate").alias("birth_date"))


def report_dates(spark: SparkSession, base: str, as_of=dt.DEFAULT_AS_OF) -> DataFrame:
    """Strict ``d-MMM-yy`` birth dates and each file's program start."""
    b = Tables(spark, base).booking_export
    first = b.groupBy("source_file").agg(F.min_by("InventoryDate", "ingest_seq").alias("_inv"))
    starts = first.select("source_file", F.coalesce(dt.inventory_start("_inv"),
                                                    dt.as_date(as_of)).alias("program_start"))
    return lookup_join(b.select("ingest_seq", "source_file", "BirthDate"), starts, "source_file") \
        .select("ingest_seq", dt.strict_short_date("BirthDate").alias("birth_date"), "program_start")


def ages(spark: SparkSession, base: str, as_of=dt.DEFAULT_AS_OF) -> DataFrame:
    """The four age definitions for every stored student."""
    s = Tables(spark, base).students
    return s.select(F.col("id").alias("student_id"),
                    dt.age_calendar("birth_date", as_of).alias("calendar"),
                    dt.age_floor365("birth_date", as_of).alias("floor365"),
                    dt.age_fractional("birth_date", as_of).alias("fractional"),
                    dt.age_round365("birth_date", as_of).alias("round365"))


def surrogate_ids(spark: SparkSession, base: str) -> DataFrame:
    """CustomerID when present, else a repeatable id distinct for every row."""
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq",
                    surrogate_id("CustomerID", "source_file", "ingest_seq").alias("id"),
                    is_blank("CustomerID").alias("generated"))


def rotation_week(spark: SparkSession, base: str) -> DataFrame:
    m = Tables(spark, base).memberships
    return m.select(F.col("id").alias("membership_id"),
                    dt.rotation_week(F.to_date("joined_at")).alias("rotation_week"))


def safe_labels(spark: SparkSession, base: str) -> DataFrame:
    """Program slug and workbook-safe sheet name of every group."""
    t = Tables(spark, base)
    programs = t.programs.select(F.col("id").alias("program_id"), F.col("name").alias("_pname"))
    g = lookup_join(t.lesson_groups, programs.dropDuplicates(["program_id"]), "program_id")
    return g.select(F.col("id").alias("group_id"), program_slug("_pname").alias("program_slug"),
                    sheet_label("id", "name").alias("sheet"))


def canonical_roster(spark: SparkSession, base: str) -> DataFrame:
    """The 15-column typed student row of every booking row."""
    return roster.canonical_roster(Tables(spark, base).booking_export)


def validate_roster(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Required-field check per booking row; valid and rejected rows written apart."""
    checked = roster.validate_roster(Tables(spark, base).booking_export)
    if out:
        checked.filter("valid").drop("missing", "valid").write.mode("overwrite").parquet(f"{out}/valid")
        checked.filter("NOT valid").write.mode("overwrite").parquet(f"{out}/rejected")
    return checked.select("ingest_seq", "missing", "valid")


def rename_report_columns(spark: SparkSession, base: str) -> DataFrame:
    return roster.rename_report_columns(Tables(spark, base).booking_export)


def resolve_program_name(spark: SparkSession, base: str) -> DataFrame:
    b = Tables(spark, base).booking_export
    return b.select("ingest_seq", roster.program_name(b).alias("program_name"))


_WS = r"'^\s+|\s+$', '', 'g'"

CLEAN_NAMES_SQL = rf"""
SELECT ingest_seq,
  CASE WHEN CustomerName IS NULL OR regexp_replace(CustomerName, {_WS}) = '' THEN ''
       WHEN strpos(CustomerName, ',') > 0 THEN regexp_replace(
            regexp_replace(substr(CustomerName, strpos(CustomerName, ',') + 1), {_WS}) || ' ' ||
            regexp_replace(substr(CustomerName, 1, strpos(CustomerName, ',') - 1), {_WS}), {_WS})
       ELSE regexp_replace(CustomerName, {_WS}) END AS name
FROM booking_export
"""

CLEAN_EMAILS_SQL = rf"""
SELECT ingest_seq, CASE WHEN e IS NULL OR e IN ('hoh', 'guest') THEN '' ELSE e END AS contact_email
FROM (SELECT ingest_seq, regexp_replace(lower(coalesce(
        CASE WHEN regexp_replace(Textbox37, {_WS}) <> '' THEN Textbox37 END,
        CASE WHEN regexp_replace(Textbox71, {_WS}) <> '' THEN Textbox71 END)), {_WS}) AS e
      FROM booking_export)
"""

ABILITY_LABEL_SQL = rf"""
SELECT ingest_seq, coalesce(CASE regexp_replace(string_split(ProductDescription_1, '-')[-1], {_WS})
    WHEN 'FT' THEN 'First Time' WHEN 'BZ1' THEN 'Beginner 1' WHEN 'BZ2' THEN 'Beginner 2'
    WHEN 'NZ' THEN 'Novice' WHEN 'IZ1' THEN 'Blue Intermediate' WHEN 'IZ2' THEN 'Red Intermediate'
    WHEN 'AZ' THEN 'Advanced' END, 'Unknown') AS ability_label
FROM booking_export
"""

ABILITY_LAST_TOKEN_SQL = rf"""
SELECT ingest_seq,
  CASE WHEN ProductDescription_1 IS NULL OR regexp_replace(ProductDescription_1, {_WS}) = '' THEN 'UNKNOWN'
       ELSE regexp_extract(regexp_replace(ProductDescription_1, {_WS}), '(\S+)$', 1) END AS ability
FROM booking_export
"""

ABILITY_KEYWORD_SQL = r"""
SELECT ingest_seq, nullif(regexp_extract(ProductDescription_1, '(?i)(beginner|intermediate|advanced)', 1), '')
  AS ability
FROM booking_export
"""

ABILITY_TIER_SQL = r"""
SELECT ingest_seq, coalesce(CASE regexp_extract(ProductDescription_1, '-(\w+)$', 1)
    WHEN 'FT' THEN 'Beginner' WHEN 'BZ' THEN 'Bronze' WHEN 'SL' THEN 'Silver'
    WHEN 'GLD' THEN 'Gold' WHEN 'PLT' THEN 'Platinum' END, 'Beginner') AS tier
FROM booking_export
"""

ABILITY_CODE_SQL = rf"""
SELECT id AS student_id, CASE
    WHEN v IN ('FT', 'FIRST TIMER', 'FIRST-TIMER', 'BEGINNER0', 'B0') THEN 'FT'
    WHEN v IN ('BZ1', 'BEGINNER1', 'BEGINNER 1', 'B1') THEN 'BZ1'
    WHEN v IN ('BZ2', 'BEGINNER2', 'BEGINNER 2', 'B2') THEN 'BZ2'
    WHEN v IN ('IZ', 'INTERMEDIATE', 'INT', 'I') THEN 'IZ'
    WHEN v IN ('AZ', 'ADVANCED', 'ADV', 'A') THEN 'AZ'
    WHEN v IN ('', 'UNKNOWN', 'N/A', 'NA', 'NONE') THEN 'MIXED'
    ELSE v END AS ability_code
FROM (SELECT id, upper(regexp_replace(coalesce(ability_level, ''), {_WS})) AS v FROM students)
"""

AGES_SQL = r"""
SELECT id AS student_id,
  CAST(year(DATE '2025-09-01') - year(birth_date)
       - CASE WHEN 9 < month(birth_date) OR (9 = month(birth_date) AND 1 < day(birth_date)) THEN 1 ELSE 0 END
       AS INTEGER) AS calendar,
  CAST(floor(date_diff('day', birth_date, DATE '2025-09-01') / 365) AS INTEGER) AS floor365,
  coalesce(date_diff('day', birth_date, DATE '2025-09-01') / 365.25, 0.0) AS fractional,
  CAST(round(date_diff('day', birth_date, DATE '2025-09-01') / 365) AS INTEGER) AS round365
FROM students
"""

ABILITY_RANK_AND_BAND_SQL = rf"""
SELECT student_id, label, CASE label WHEN 'First Time' THEN 1 WHEN 'Beginner 1' THEN 2
    WHEN 'Beginner 2' THEN 3 WHEN 'Novice' THEN 4 WHEN 'Blue Intermediate' THEN 5
    WHEN 'Red Intermediate' THEN 6 WHEN 'Advanced' THEN 7 WHEN 'Unknown' THEN 8 ELSE 9 END AS rank,
  age, CAST(floor(age / 2) * 2 AS INTEGER) AS band
FROM (SELECT id AS student_id,
        coalesce(CASE regexp_replace(string_split(ability_level, '-')[-1], {_WS})
          WHEN 'FT' THEN 'First Time' WHEN 'BZ1' THEN 'Beginner 1' WHEN 'BZ2' THEN 'Beginner 2'
          WHEN 'NZ' THEN 'Novice' WHEN 'IZ1' THEN 'Blue Intermediate' WHEN 'IZ2' THEN 'Red Intermediate'
          WHEN 'AZ' THEN 'Advanced' END, 'Unknown') AS label,
        coalesce(CAST(floor(date_diff('day', birth_date, DATE '2025-09-01') / 365) AS INTEGER), 0) AS age
      FROM students)
"""

ROTATION_WEEK_SQL = r"""
SELECT id AS membership_id, CAST((weekofyear(joined_at) - 1) % 6 + 1 AS INTEGER) AS rotation_week
FROM memberships
"""

REPORT_DATES_SQL = r"""
WITH starts AS (
  SELECT source_file,
    coalesce(CASE WHEN regexp_matches(regexp_replace(string_split(inv, ':')[-1], '^\s+|\s+$', '', 'g'),
                                     '^\d{1,2}/\d{1,2}/\d{4}$')
                  THEN try_strptime(regexp_replace(string_split(inv, ':')[-1], '^\s+|\s+$', '', 'g'),
                                    '%d/%m/%Y')::DATE END, DATE '2025-09-01') AS program_start
  FROM (SELECT source_file, arg_min_null(InventoryDate, ingest_seq) AS inv FROM booking_export GROUP BY 1))
SELECT ingest_seq,
  CASE WHEN regexp_matches(BirthDate, '^\d{1,2}-[A-Za-z]{3}-\d{2}$')
       THEN try_strptime(BirthDate, '%d-%b-%y')::DATE END AS birth_date,
  program_start
FROM booking_export JOIN starts USING (source_file)
"""

RESOLVE_PROGRAM_NAME_SQL = r"""
SELECT ingest_seq, CASE WHEN Textbox20 IS NOT NULL AND Textbox20 <> '' THEN Textbox20
                        ELSE 'Unknown Program' END AS program_name
FROM booking_export
"""

VALIDATE_ROSTER_SQL = rf"""
SELECT ingest_seq, missing, len(missing) = 0 AS valid FROM (
  SELECT ingest_seq, list_filter([
    CASE WHEN CustomerID IS NULL OR regexp_replace(CustomerID, {_WS}) = '' THEN 'CustomerID' END,
    CASE WHEN CustomerName IS NULL OR regexp_replace(CustomerName, {_WS}) = '' THEN 'CustomerName' END,
    CASE WHEN BirthDate IS NULL OR regexp_replace(BirthDate, {_WS}) = '' THEN 'BirthDate' END,
    CASE WHEN ProductDescription_1 IS NULL OR regexp_replace(ProductDescription_1, {_WS}) = ''
         THEN 'ProductDescription_1' END,
    CASE WHEN ParentName IS NULL OR regexp_replace(ParentName, {_WS}) = '' THEN 'ParentName' END,
    CASE WHEN Textbox37 IS NULL OR regexp_replace(Textbox37, {_WS}) = '' THEN 'Textbox37' END],
    lambda x: x IS NOT NULL) AS missing
  FROM booking_export)
"""

SAFE_LABELS_SQL = r"""
SELECT g.id AS group_id, replace(lower(p.name), ' ', '_') AS program_slug,
  regexp_replace(substr(g.id || ' ' || coalesce(g.name, ''), 1, 31), '[^\p{L}\p{N} _\-]', '_', 'g') AS sheet
FROM lesson_groups g LEFT JOIN (SELECT id, any_value(name) AS name FROM programs GROUP BY id) p
  ON g.program_id = p.id
"""
