"""Date text helpers. Dates are kept as text; only leading characters are interpreted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_text(date: Column) -> Column:
    """First four characters, or '' when the text is null or shorter."""
    return F.when(F.length(date) >= 4, F.substring(date, 1, 4)).otherwise(F.lit(""))


def leading_int(text: Column, n: int = 4) -> Column:
    """The integer written in the first ``n`` characters, null when it is not a number."""
    return F.substring(text, 1, n).try_cast("int")


def four_digit_year(text: Column) -> Column:
    """Year from the first four characters when they are four digits, else null."""
    head = F.substring(text, 1, 4)
    return F.when(F.regexp_like(head, F.lit(r"^\d{4}$")), head.try_cast("int"))


def month_text(date: Column) -> Column:
    """``yyyy-MM`` from the first seven characters when they have that form, else null."""
    head = F.substring(date, 1, 7)
    return F.when(F.regexp_like(head, F.lit(r"^\d{4}-\d{2}$")), head)


def calendar_day(text: Column) -> Column:
    """The day in the first ten characters when they are a valid ``yyyy-MM-dd``, else null."""
    head = F.substring(text, 1, 10)
    return F.when(F.regexp_like(head, F.lit(r"^\d{4}-\d{2}-\d{2}$")), head.try_cast("date"))
