"""Landing-zone, workbook-grid and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import profiling as pf
from ..sources import grid as gd
from ..sources.landing import route_files
from ..tables import REPORT_COLUMNS, Tables


def route_input_files(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    names = t.booking_export.select(F.col("source_file").alias("file_name")) \
        .unionByName(t.export_cells.select("file_name"))
    return route_files(names)


def preview_sources(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every landed file (a per-file top-n, limited before the shuffle)."""
    b = Tables(spark, base).booking_export
    w = Window.partitionBy("source_file").orderBy("ingest_seq")
    ranked = b.select("source_file", "ingest_seq", "CustomerID", "CustomerName", "BirthDate") \
        .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("source_file", F.col("rank").cast("int"), "ingest_seq", "CustomerID", "CustomerName",
                         "BirthDate")


def promote_marker_header(spark: SparkSession, base: str) -> DataFrame:
    return gd.promote_marker_header(Tables(spark, base).export_cells)


def skip_blank_preamble(spark: SparkSession, base: str) -> DataFrame:
    return gd.skip_blank_preamble(Tables(spark, base).export_cells)


def drop_blank_rows_and_repeats(spark: SparkSession, base: str) -> DataFrame:
    return gd.records(Tables(spark, base).export_cells)


def normalize_headers(spark: SparkSession, base: str) -> DataFrame:
    return gd.normalize_headers(Tables(spark, base).export_cells)


def workbook_inventory(spark: SparkSession, base: str) -> DataFrame:
    return gd.workbook_inventory(Tables(spark, base).export_cells)


def convert_workbooks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every sheet as headed CSV lines; with ``out``, one CSV per file and sheet plus a Parquet copy."""
    grid = Tables(spark, base).export_cells
    lines = gd.convert_rows(grid)
    if out:
        from ..sources.files import write_sheet_csvs
        write_sheet_csvs(lines, gd.preamble_headers(grid, 10), f"{out.rstrip('/')}/csv")
        lines.write.mode("errorifexists").partitionBy("file_name", "sheet_name").parquet(f"{out.rstrip('/')}/parquet")
    return lines


def ingest_workbooks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Canonical roster fields of every workbook data row; with ``out`` set, empty sheets and refused files are listed."""
    grid = Tables(spark, base).export_cells
    if out:
        gd.sheets_without_data(grid).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/empty_sheets")
        grid.filter(~gd.is_workbook("file_name")).select("file_name").distinct() \
            .write.mode("errorifexists").parquet(f"{out.rstrip('/')}/refused_files")
    return gd.ingest_rows(grid)


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    return pf.profile_columns(Tables(spark, base).booking_export, REPORT_COLUMNS)


def profile_columns_approx(spark: SparkSession, base: str) -> DataFrame:
    return pf.profile_columns_approx(Tables(spark, base).booking_export, REPORT_COLUMNS)


def profile_grouping_columns(spark: SparkSession, base: str) -> DataFrame:
    return pf.profile_grouping_columns(Tables(spark, base).booking_export)


def profile_value_domains(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    return pf.profile_value_domains(Tables(spark, base).booking_export, limit)


ROUTE_INPUT_FILES_SQL = """
SELECT file_name, lower(string_split(file_name, '.')[-1]) AS extension,
  CASE lower(string_split(file_name, '.')[-1]) WHEN 'csv' THEN 'csv' WHEN 'xlsx' THEN 'workbook'
       WHEN 'xls' THEN 'unsupported' ELSE 'rejected' END AS reader
FROM (SELECT source_file AS file_name FROM booking_export UNION SELECT file_name FROM export_cells)
"""

PREVIEW_SOURCES_SQL = """
SELECT source_file, CAST(rank AS INTEGER) AS rank, ingest_seq, CustomerID, CustomerName, BirthDate FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY ingest_seq) AS rank FROM booking_export)
WHERE rank <= 5
"""

_SHEETS = """(SELECT DISTINCT ON (file_name, sheet_name, row_no) * FROM export_cells)"""

PROMOTE_MARKER_HEADER_SQL = rf"""
WITH g AS {_SHEETS},
h AS (SELECT file_name, sheet_name,
        coalesce(min(row_no) FILTER (WHERE len(list_filter(cells, lambda c: strpos(c, 'Product Date') > 0)) > 0),
                 min(row_no)) AS header_row
      FROM g GROUP BY ALL)
SELECT h.file_name, h.sheet_name, CAST(h.header_row AS INTEGER) AS header_row,
  list_transform(g.cells, lambda c: CASE WHEN c IS NULL OR strpos(c, 'Unnamed:') > 0 THEN ''
                                         ELSE regexp_replace(c, '^\s+|\s+$', '', 'g') END) AS header,
  (SELECT count(*) FROM g g2 WHERE g2.file_name = h.file_name AND g2.sheet_name = h.sheet_name
     AND g2.row_no > h.header_row AND len(list_filter(g2.cells, lambda c: c IS NOT NULL)) > 0) AS data_rows
FROM h JOIN g ON g.file_name = h.file_name AND g.sheet_name = h.sheet_name AND g.row_no = h.header_row
"""

SKIP_BLANK_PREAMBLE_SQL = f"""
WITH g AS (SELECT *, row_number() OVER (PARTITION BY file_name, sheet_name ORDER BY row_no) AS pos FROM {_SHEETS}),
h AS (SELECT file_name, sheet_name,
        coalesce(min(row_no) FILTER (WHERE len(list_filter(cells, lambda c: c IS NOT NULL)) > 0), min(row_no))
          AS header_row
      FROM g WHERE pos <= 20 GROUP BY ALL)
SELECT h.file_name, h.sheet_name, CAST(h.header_row AS INTEGER) AS header_row, g.cells AS header
FROM h JOIN g ON g.file_name = h.file_name AND g.sheet_name = h.sheet_name AND g.row_no = h.header_row
"""

WORKBOOK_INVENTORY_SQL = f"""
WITH g AS {_SHEETS}
SELECT file_name, sheet_name, arg_min_null(cells, row_no) AS columns, count(*) - 1 AS rows,
  (SELECT count(DISTINCT sheet_name) FROM g g2 WHERE g2.file_name = g.file_name) AS sheets
FROM g GROUP BY file_name, sheet_name
"""

NORMALIZE_HEADERS_SQL = rf"""
WITH g AS {_SHEETS},
h AS (SELECT file_name, sheet_name,
        coalesce(min(row_no) FILTER (WHERE len(list_filter(cells, lambda c: strpos(c, 'Product Date') > 0)) > 0),
                 min(row_no)) AS header_row
      FROM g GROUP BY ALL),
cells AS (SELECT h.file_name, h.sheet_name, unnest(g.cells) AS original,
            unnest(range(0, len(g.cells))) AS position
          FROM h JOIN g ON g.file_name = h.file_name AND g.sheet_name = h.sheet_name AND g.row_no = h.header_row)
SELECT file_name, sheet_name, CAST(position AS INTEGER) AS position, original,
  CASE WHEN original IS NULL THEN NULL ELSE regexp_replace(regexp_replace(
    lower(regexp_replace(original, '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END
    AS normalized
FROM cells
"""

PROFILE_GROUPING_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('upload_program_name', (SELECT count(DISTINCT upload_program_name) FROM booking_export)),
  ('CustomerName', (SELECT count(DISTINCT CustomerName) FROM booking_export)),
  ('ParentName', (SELECT count(DISTINCT ParentName) FROM booking_export))) AS t(column_name, "distinct")
"""
