"""The ability vocabularies used by the different grouping modes.

Product descriptions end in an ability code (``Ski School - BZ1``).  Each mode of
the product reads that code its own way; all of them are kept, by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, is_blank, strip_ws

# Seven-level labels of single-file mode, looked up case-sensitively by code.
LABELS = {
    "FT": "First Time",
    "BZ1": "Beginner 1",
    "BZ2": "Beginner 2",
    "NZ": "Novice",
    "IZ1": "Blue Intermediate",
    "IZ2": "Red Intermediate",
    "AZ": "Advanced",
}

# Sort rank of each label in single-file grouping; any other label ranks 9.
LABEL_RANKS = {
    "First Time": 1,
    "Beginner 1": 2,
    "Beginner 2": 3,
    "Novice": 4,
    "Blue Intermediate": 5,
    "Red Intermediate": 6,
    "Advanced": 7,
    "Unknown": 8,
}

# Tiers of the second batch script, by the code after a final hyphen.
TIERS = {"FT": "Beginner", "BZ": "Bronze", "SL": "Silver", "GLD": "Gold", "PLT": "Platinum"}

# Weekly grouping codes: upper-cased spellings folded onto a code.
CODE_ALIASES = {
    "FT": ["FT", "FIRST TIMER", "FIRST-TIMER", "BEGINNER0", "B0"],
    "BZ1": ["BZ1", "BEGINNER1", "BEGINNER 1", "B1"],
    "BZ2": ["BZ2", "BEGINNER2", "BEGINNER 2", "B2"],
    "IZ": ["IZ", "INTERMEDIATE", "INT", "I"],
    "AZ": ["AZ", "ADVANCED", "ADV", "A"],
    "MIXED": ["", "UNKNOWN", "N/A", "NA", "NONE"],
}

KEYWORDS = ["beginner", "intermediate", "advanced"]


def lookup(mapping: dict, key: Column) -> Column:
    """Map literal lookup that yields null for keys not in the mapping."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def ability_label(c) -> Column:
    """Text after the last hyphen (or all of it), trimmed, looked up; else 'Unknown'."""
    code = strip_ws(F.substring_index(col(c), "-", -1))
    return F.coalesce(lookup(LABELS, code), F.lit("Unknown"))


def label_rank(label) -> Column:
    return F.coalesce(lookup(LABEL_RANKS, col(label)), F.lit(9))


def ability_last_token(c) -> Column:
    """Last white-space-separated token, case kept; 'UNKNOWN' for blank input."""
    c = col(c)
    token = F.regexp_extract(strip_ws(c), r"(?U)(\S+)$", 1)
    return F.when(is_blank(c), F.lit("UNKNOWN")).otherwise(token)


def ability_keyword(c) -> Column:
    """Leftmost beginner, intermediate or advanced in any case, as written."""
    found = F.regexp_extract(col(c), r"(?iu)(" + "|".join(KEYWORDS) + ")", 1)
    return F.nullif(found, F.lit(""))


def ability_tier(c) -> Column:
    """Word characters right after a final hyphen, mapped to a tier; else 'Beginner'."""
    code = F.nullif(F.regexp_extract(col(c), r"(?U)-(\w+)\z", 1), F.lit(""))
    return F.coalesce(lookup(TIERS, code), F.lit("Beginner"))


def ability_code(c) -> Column:
    """Trim and upper-case, fold aliases onto a code; blanks are MIXED; else kept."""
    v = F.upper(strip_ws(F.coalesce(col(c), F.lit(""))))
    folded = {alias: code for code, aliases in CODE_ALIASES.items() for alias in aliases}
    return F.coalesce(lookup(folded, v), v)
