"""Category-list parsing.

Businesses list categories as ``A, B, C`` text, as ``;``-separated text, or as JSON array
text such as ``["A", "B"]``. These expressions turn any of those into an array of pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.text import strip_ws

ANY_SEPARATOR = "[,;]"
SEMICOLON = ";"
COMMA = ","


def raw_pieces(categories: Column, sep: str) -> Column:
    """Split category text into untrimmed pieces; JSON array text yields its elements."""
    as_json = F.when(
        F.regexp_like(categories, F.lit(r"^\s*\[")),
        F.from_json(categories, "array<string>"),
    )
    return F.coalesce(as_json, F.split(categories, sep))


def category_pieces(categories: Column, sep: str = ANY_SEPARATOR) -> Column:
    """Trimmed, non-blank pieces, repeats kept. Null or blank text gives an empty array."""
    trimmed = F.transform(raw_pieces(categories, sep), lambda x: strip_ws(x))
    return F.coalesce(
        F.filter(trimmed, lambda x: x.isNotNull() & (x != "")),
        F.array().cast("array<string>"),
    )


def canonical_categories(categories: Column) -> Column:
    """Comma pieces trimmed, sorted by code point and joined with ', '.

    Duplicates and blank pieces stay, so the text round-trips the list's content while
    making ``Food, Cafes`` and ``Cafes, Food`` equal. Null stays null.
    """
    trimmed = F.transform(raw_pieces(categories, COMMA), lambda x: strip_ws(x))
    return F.array_join(F.array_sort(trimmed), ", ")
