"""Readers and writers: landing zones, CSV exports, workbooks, cell grids and tables."""
