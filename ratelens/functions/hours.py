"""Opening-hours arithmetic on the ``hours`` map (day name -> ``H:M-H:M``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.text import strip_ws

MINUTES_PER_DAY = 24 * 60
DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _clock_minutes(part: Column) -> Column:
    """Minutes after midnight of an ``H:M`` text (extra ``:`` parts ignored); null if malformed."""
    hm = F.split(part, ":")
    hour = F.get(hm, 0).try_cast("int")
    minute = F.get(hm, 1).try_cast("int")
    return F.when(F.size(hm) >= 2, hour * 60 + minute)


def range_minutes(value: Column, wrap_overnight: bool = False) -> Column:
    """Close minus open of one ``H:M-H:M`` value in minutes, null when it does not parse.

    By default a range that closes before it opens is negative (``18:0-2:0`` is -960).
    With ``wrap_overnight`` a close at or before the opening time runs past midnight.
    """
    parts = F.split(value, "-")
    opens = _clock_minutes(F.get(parts, 0))
    closes = _clock_minutes(F.get(parts, 1))
    diff = F.when(F.size(parts) == 2, closes - opens)
    if wrap_overnight:
        diff = F.when(closes <= opens, diff + MINUTES_PER_DAY).otherwise(diff)
    return diff


def weekly_hours(hours: Column, wrap_overnight: bool = False) -> Column:
    """Sum of open hours over every map value; unparsed values add 0. Null map gives null."""
    total = F.aggregate(
        F.map_values(hours),
        F.lit(0).cast("long"),
        lambda acc, v: acc + F.coalesce(range_minutes(v, wrap_overnight), F.lit(0)),
    )
    return F.when(hours.isNotNull(), total / F.lit(60.0))


def parsed_days(hours: Column) -> Column:
    """Number of map values that parse as an opening range."""
    return F.size(F.filter(F.map_values(hours), lambda v: range_minutes(v).isNotNull()))


def hours_bucket(total_hours: Column) -> Column:
    """low_hours under 40, medium_hours from 40 to under 80, else high_hours."""
    return (
        F.when(total_hours < 40, "low_hours")
        .when(total_hours < 80, "medium_hours")
        .otherwise("high_hours")
    )


def weekly_intervals(hours: Column) -> Column:
    """Opening times as ``array<struct<opens, closes>>`` in minutes since Monday 0:00.

    Keys are English day names in any case. Closing at or before opening is the next day, so
    an interval may run past the end of the week. Entries that name no day or no time between
    0:00 and 24:59 are left out.
    """

    def clock(part: Column) -> Column:
        hour, minute = (F.get(F.split(part, ":"), i).try_cast("int") for i in range(2))
        return F.when(hour.between(0, 24) & minute.between(0, 59), hour * 60 + minute)

    def interval(entry: Column) -> Column:
        day = F.array_position(F.lit(DAYS), F.lower(strip_ws(entry["key"]))) - 1
        parts = F.split(entry["value"], "-")
        opens = F.when((day >= 0) & (F.size(parts) == 2), day * MINUTES_PER_DAY + clock(F.get(parts, 0)))
        length = range_minutes(entry["value"], wrap_overnight=True)
        length = F.when(clock(F.get(parts, 1)).isNotNull(), length)
        return F.struct(opens.alias("opens"), (opens + length).alias("closes"))

    return F.filter(F.transform(F.map_entries(hours), interval), lambda i: i["closes"].isNotNull())
