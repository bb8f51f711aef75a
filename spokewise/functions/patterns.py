"""SQL LIKE matching as the rental search uses it.

Patterns cover the whole value: ``%`` matches any run, ``_`` any one character,
and a backslash escapes the next character; no wildcard is implied.  By default
case is ignored by lower-casing both sides (Unicode lower-casing, spaces and
accents still count).  Both forms stay JVM expressions inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_escapes(pattern: str) -> str:
    """The pattern with only those escapes that Spark accepts.

    Spark takes a backslash before ``%``, ``_`` or another backslash.  Before any other
    character it changes nothing and goes; at the end it stands for itself.
    """
    return re.sub(r"\\(.?)", lambda m: m[0] if m[1] and m[1] in "%_\\" else m[1] or "\\\\", pattern, flags=re.DOTALL)


def like(col: str | Column, pattern: str, case_sensitive: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    pattern = plain_escapes(pattern)
    if case_sensitive:
        return c.like(pattern)
    return c.ilike(pattern)
