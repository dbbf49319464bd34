"""Writers for converted sheets: one headed CSV per workbook file and sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHEET = ["file_name", "sheet_name"]


def csv_field(c: Column) -> Column:
    """One CSV field: empty for null; quoted, with quotes doubled, when it holds a comma, quote or line break."""
    needs = c.rlike('[",\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)


def csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, csv_field), ",")


def write_sheet_csvs(lines: DataFrame, headers: DataFrame, out: str) -> None:
    """Header line plus data lines per (file, sheet), one folder each, lines in order.

    ``lines`` holds ``(file_name, sheet_name, line_no, cells)``; ``headers`` holds
    ``(file_name, sheet_name, header_cells)``.
    """
    head = headers.select(*SHEET, F.lit(0).alias("line_no"), csv_line(F.col("header_cells")).alias("value"))
    body = lines.select(*SHEET, "line_no", csv_line(F.col("cells")).alias("value"))
    (head.unionByName(body).repartition(*SHEET).sortWithinPartitions(*SHEET, "line_no")
     .select(*SHEET, "value").write.mode("errorifexists").partitionBy(*SHEET).text(out))
