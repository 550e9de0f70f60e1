"""Text helpers that treat white space the Unicode way.

Spark's ``trim`` removes only ASCII spaces; tabs, newlines and other Unicode
white space must be stripped too, so these use a Unicode-aware regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"(?U)^\s+|\s+$"
_ALL_WS = r"(?U)^\s*$"


def strip_ws(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True for NULL, the empty string and white-space-only text."""
    return c.isNull() | c.rlike(_ALL_WS)
