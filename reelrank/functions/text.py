"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def has_content(col: Column | str) -> Column:
    """True when the string holds at least one non-white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(r"(?U)\S")


def is_blank(col: Column | str) -> Column:
    """True for an empty or all-white-space string (false for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.rlike(r"(?U)\S")
