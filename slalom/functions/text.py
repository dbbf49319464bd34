"""Blank handling and header normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end, tabs and no-break spaces included.
_EDGE_WS = r"(?U)^\s+|\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space of any kind from both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    c = col(c)
    return c.isNull() | (strip_ws(c) == "")


def non_blank(c) -> Column:
    """The value itself when it holds any non-space character, else null."""
    c = col(c)
    return F.when(~is_blank(c), c)


def first_non_blank(*cols) -> Column:
    """Per row, the first of the columns that is not blank (null when all are)."""
    return F.coalesce(*[non_blank(c) for c in cols])


def or_empty(c) -> Column:
    """Blank text becomes ''; other text is kept as given."""
    return F.coalesce(non_blank(c), F.lit(""))


def normalize_header_expr(c) -> Column:
    """Lower snake case: trim, lower, runs outside a-z0-9 to '_', edge '_' removed."""
    lowered = F.lower(strip_ws(col(c)))
    snake = F.regexp_replace(lowered, "[^a-z0-9]+", "_")
    return F.regexp_replace(snake, "^_+|_+$", "")


def normalize_header(name: str) -> str:
    """The same rule for a column name known on the driver."""
    snake = re.sub(r"[^a-z0-9]+", "_", name.strip().lower())
    return snake.strip("_")
