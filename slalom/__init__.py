"""slalom: roster and cohort analytics for lesson schools, built on Spark DataFrames.

The package turns raw booking exports and workbook grids into a typed roster,
matches new bookings against known students, splits students into size-limited
groups, tracks weekly memberships, moves and overlays, and produces rosters,
summaries and data-quality reports.  Every operator is a DataFrame transform, so
one job handles every program at once; the program is a column, never a loop.

Sub-packages:

* ``functions``  column expressions (cleaning names, emails, dates, abilities, ages)
* ``sources``    readers and writers (CSV landing zones, workbooks, cell grids, tables)
* ``operators``  grouping, matching, imports, reports, changes and quality checks
* ``plans``      end-to-end jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming forms of the upload and board loops
"""

__version__ = "0.1.0"
