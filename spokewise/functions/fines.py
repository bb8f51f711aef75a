"""Fine expressions.

Fines are stored as INT and may be NULL, negative or close to the INT maximum.
Sums are widened to BIGINT first, because ANSI mode raises on INT overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_fine(col: str | Column) -> Column:
    """A missing fine read as zero, type unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast("int"))


def wide(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint")


def wide_default(col: str | Column) -> Column:
    """A fine as BIGINT with NULL read as zero, ready to be added."""
    return F.coalesce(wide(col), F.lit(0).cast("bigint"))


def sum_or_zero(col: str | Column) -> Column:
    """Exact 64-bit sum skipping NULLs; zero when every value is NULL."""
    return F.coalesce(F.sum(wide(col)), F.lit(0).cast("bigint"))
