"""Staged upload jobs: proposed groups, their summary, views and report bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF
from ..operators import staging
from ..session import stored
from ..tables import Tables, table_path


def stage_upload(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Per booking row: ability, age at program start and proposed group.

    With ``out`` set, the whole upload is carried out from this one grouping: the report bundle is written below ``reports``
    and the roster that the latest upload makes below ``roster``.
    """
    grouped = staging.stage_upload(Tables(spark, base).booking_export, as_of)
    if out:
        grouped = stored(grouped, "staged-upload")
        _write_bundle(staging.report_bundle(grouped), f"{out}/reports")
        _write_roster(staging.replace_roster(staging.latest_upload(grouped)), f"{out}/roster")
    return grouped.select("ingest_seq", "source_file", "ability", "age", "proposed_group")


# What puts the rows of each report table in ability, age and name order.
BUNDLE_ORDER = {
    "summary": ["Ability", "AvgAge", "ProposedGroupID"],
    "instructors": ["Ability", "ProposedGroupID"],
    "profiles": ["Ability", "Age", "CustomerName"],
    "groups": ["Ability", "Age", "CustomerName"],
}


def _write_bundle(bundle: dict[str, DataFrame], out: str) -> None:
    """One folder per table and file; part files follow each other in row order."""
    for name, table in bundle.items():
        table.orderBy("source_file", *BUNDLE_ORDER.get(name, [])) \
            .write.mode("errorifexists").partitionBy("source_file").parquet(f"{out}/{name}")


def _write_roster(tables: dict[str, DataFrame], out: str) -> None:
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(table_path(out, name))


def group_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per file and proposed group: ability, students with a customer id, mean age."""
    grouped = staging.stage_upload(Tables(spark, base).booking_export, as_of)
    return staging.group_summary(grouped)


def student_profiles(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile view of every booking row with its proposed group."""
    grouped = staging.stage_upload(Tables(spark, base).booking_export, as_of)
    return staging.student_profiles(grouped)


def export_report_bundle(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                         out: str | None = None) -> DataFrame:
    """Row count and column list of each of the six report tables per file.

    With ``out`` set, each table is also written, one folder per table,
    partitioned by file, its rows in ability, age and name order.
    """
    grouped = staging.stage_upload(Tables(spark, base).booking_export, as_of)
    bundle = staging.report_bundle(grouped)
    files = grouped.select("source_file").distinct()
    parts = []
    if out:
        _write_bundle(bundle, out)
    for name, table in bundle.items():
        columns = [c for c in table.columns if c != "source_file"]
        counts = table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(files.join(counts, "source_file", "left").select(
            "source_file", F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.array(*[F.lit(c) for c in columns]).alias("columns")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def replace_roster(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """Memberships of the roster rebuilt from the latest upload, all in week 1.

    With ``out`` set, the new students, groups and memberships are written to
    that folder, which must not hold such tables yet, with the rejected rows beside them.
    """
    tables = staging.replace_roster(staging.stage_upload(staging.latest_upload(Tables(spark, base).booking_export), as_of))
    if out:
        _write_roster(tables, out)
    return tables["memberships"]


# DuckDB statement of the staged grouping, shared by the staged-upload checks.
STAGED_GROUPING_SQL = r"""
WITH starts AS (
  SELECT source_file,
         coalesce(CASE WHEN regexp_matches(regexp_replace(string_split(inv, ':')[-1], '^\s+|\s+$', '', 'g'),
                                         '^\d{1,2}/\d{1,2}/\d{4}$')
                       THEN try_strptime(regexp_replace(string_split(inv, ':')[-1], '^\s+|\s+$', '', 'g'),
                                         '%d/%m/%Y')::DATE END,
                  DATE '2025-09-01') AS program_start
  FROM (SELECT source_file, arg_min_null(InventoryDate, ingest_seq) AS inv
        FROM booking_export GROUP BY source_file)
), staged AS (
  SELECT b.*,
         CASE WHEN ProductDescription_1 IS NULL
                   OR regexp_replace(ProductDescription_1, '^\s+|\s+$', '', 'g') = '' THEN 'UNKNOWN'
              ELSE regexp_extract(regexp_replace(ProductDescription_1, '^\s+|\s+$', '', 'g'), '(\S+)$', 1)
         END AS ability,
         CASE WHEN regexp_matches(BirthDate, '^\d{1,2}-[A-Za-z]{3}-\d{2}$')
              THEN try_strptime(BirthDate, '%d-%b-%y')::DATE END AS birth_date,
         s.program_start
  FROM booking_export b JOIN starts s USING (source_file)
), aged AS (
  SELECT *, coalesce(date_diff('day', birth_date, program_start), 0) AS age_days FROM staged
), ranked AS (
  SELECT *, age_days / 365.25 AS age,
         row_number() OVER (PARTITION BY source_file, ability
                            ORDER BY age_days ASC, CustomerName ASC NULLS LAST, ingest_seq ASC) AS rn
  FROM aged
)
SELECT *, ability || '-' || CAST((rn - 1) // 6 + 1 AS VARCHAR) AS proposed_group FROM ranked
"""

STAGE_UPLOAD_SQL = f"""
SELECT ingest_seq, source_file, ability, age, proposed_group FROM ({STAGED_GROUPING_SQL})
"""

GROUP_SUMMARY_SQL = f"""
SELECT source_file, proposed_group, any_value(ability) AS ability,
       count(CustomerID) AS num_students,
       sum(age_days) / count(*) / 365.25 AS avg_age
FROM ({STAGED_GROUPING_SQL}) GROUP BY source_file, proposed_group
"""

STUDENT_PROFILES_SQL = f"""
SELECT ingest_seq, CustomerID, CustomerName, birth_date AS BirthDate, age AS Age,
       ability AS Ability, ParentName, Textbox37 AS Email,
       PrimaryEmergencyContact AS EmergencyName, PrimaryEmergencyPhone AS EmergencyPhone,
       FoodAllergy, DrugAllergy, Medication, SpecialCondition, proposed_group AS ProposedGroupID
FROM ({STAGED_GROUPING_SQL})
"""
