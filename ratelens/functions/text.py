"""Whitespace and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII white space plus Unicode space separators.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_ws(col: Column | str) -> Column:
    """Trim white space of every kind from both ends (``trim`` only removes spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")
