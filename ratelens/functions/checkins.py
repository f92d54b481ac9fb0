"""Packed check-in text: ``yyyy-MM-dd HH:mm:ss`` visit times joined by ``, ``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.text import strip_ws

VISIT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def pieces(date: Column) -> Column:
    """The comma-separated pieces of the packed text, untrimmed (null text gives null)."""
    return F.split(date, ",")


def visit_count(date: Column) -> Column:
    """Pieces that are not blank after trimming; null text gives 0."""
    return F.coalesce(
        F.size(F.filter(pieces(date), lambda p: strip_ws(p) != "")), F.lit(0)
    ).cast("long")


def token_count(date: Column) -> Column:
    """Pieces after dropping trailing commas, blank ones included.

    Null or commas-only text gives 0, the empty string gives 1 and ``a,b,`` gives 2.
    """
    stripped = F.regexp_replace(date, ",+$", "")
    n = F.size(F.split(stripped, ","))
    return (
        F.when(date.isNull() | F.regexp_like(date, F.lit("^,+$")), F.lit(0))
        .otherwise(n)
        .cast("long")
    )


def record_count(date: Column) -> Column:
    """1 when the text before the first comma is not blank, else 0 (one check-in per row)."""
    first = F.substring_index(date, ",", 1)
    return F.when(date.isNotNull() & (strip_ws(first) != ""), 1).otherwise(0).cast("long")


def visit_hour(piece: Column) -> Column:
    """Hour text of one piece: the text before the first ':' of its second space-separated
    part ('19', '02'). Date-only or blank pieces give null."""
    parts = F.split(strip_ws(piece), " ")
    return F.when(F.size(parts) >= 2, F.substring_index(F.get(parts, 1), ":", 1))


def _visit_part(piece: Column, i: int) -> Column:
    return F.regexp_extract(strip_ws(piece), VISIT_PATTERN, i).try_cast("int")


def visit_time(piece: Column) -> Column:
    """Wall-clock visit time (timestamp without zone) of a well-formed piece, else null."""
    p = strip_ws(piece)
    parts = [_visit_part(piece, i) for i in range(1, 7)]
    return F.when(F.regexp_like(p, F.lit(VISIT_PATTERN)), F.try_make_timestamp_ntz(*parts))


def visit_clock_hour(piece: Column) -> Column:
    """Hour of day (0-23) of a well-formed piece, taken from its text, else null."""
    return F.when(visit_time(piece).isNotNull(), _visit_part(piece, 4))
