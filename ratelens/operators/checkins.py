"""Check-in patterns: visits per hour, per rating band and per city.

Packed check-in text is exploded to one row per visit inside the scan stage; visits are then
counted per (business, hour) before any join, so even businesses with thousands of visits
contribute one small row per hour to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions import checkins as ck
from ratelens.functions.ratings import band_low, star_range
from ratelens.operators.common import one_per_key
from ratelens.operators.markets import checkin_totals
from ratelens.functions.text import strip_ws


def rated_businesses(businesses: DataFrame) -> DataFrame:
    """Businesses (copies once) with a listed rating, labelled with their half-star band."""
    return (
        one_per_key(businesses, "business_id", ["business_id", "stars"])
        .filter(F.col("stars").isNotNull())
        .select(
            "business_id",
            star_range(F.col("stars")).alias("star_range"),
            band_low(F.col("stars")).alias("range_low"),
        )
    )


def business_checkins(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per rated business: its band and the check-in tokens over its rows (0 without any)."""
    return (
        rated_businesses(businesses)
        .join(checkin_totals(checkins, "tokens"), "business_id", "left")
        .select(
            "business_id",
            "star_range",
            F.coalesce("checkin_count", F.lit(0)).cast("long").alias("checkin_count"),
        )
    )


def checkins_by_star_range(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per band: its lower bound, total check-ins (a sum) and number of rated businesses."""
    per_business = rated_businesses(businesses).join(
        checkin_totals(checkins, "tokens"), "business_id", "left"
    )
    return per_business.groupBy("star_range").agg(
        F.first("range_low").alias("range_low"),
        F.coalesce(F.sum("checkin_count"), F.lit(0)).cast("long").alias("total_checkins"),
        F.count("*").alias("businesses"),
    )


def visit_pieces(checkins: DataFrame) -> DataFrame:
    """One row per comma piece of every check-in row: (business_id, piece)."""
    return checkins.select(
        "business_id", F.explode(ck.pieces(F.col("date"))).alias("piece")
    )


def checkin_events(checkins: DataFrame) -> DataFrame:
    """One typed row per well-formed visit: business_id, visit_time and hour (0-23).

    visit_time is the local wall-clock time without a zone, so the session's zone changes neither.
    """
    events = visit_pieces(checkins).select(
        "business_id",
        ck.visit_time(F.col("piece")).alias("visit_time"),
        ck.visit_clock_hour(F.col("piece")).alias("hour"),
    )
    return events.filter(F.col("hour").isNotNull())


def visit_hours(checkins: DataFrame) -> DataFrame:
    """(business_id, hour) for every piece that has an hour text."""
    return (
        visit_pieces(checkins)
        .select("business_id", ck.visit_hour(F.col("piece")).alias("hour"))
        .filter(F.col("hour").isNotNull())
    )


def checkins_by_hour(checkins: DataFrame) -> DataFrame:
    """Visits per hour text over all check-ins; hours without visits have no row."""
    return visit_hours(checkins).groupBy("hour").agg(F.count("*").alias("checkin_count"))


def peak_hour(by_hour: DataFrame) -> DataFrame:
    """The busiest hour (smallest hour text on a tie); no row without visits."""
    return by_hour.orderBy(F.desc("checkin_count"), F.asc("hour")).limit(1)


def hourly_visits_per_business(checkins: DataFrame) -> DataFrame:
    """Visits per (business, hour), pre-aggregated before any join."""
    return visit_hours(checkins).groupBy("business_id", "hour").agg(F.count("*").alias("visits"))


def checkins_by_star_range_hour(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Visits per (rating band, hour) over check-ins of rated businesses."""
    return (
        hourly_visits_per_business(checkins)
        .join(rated_businesses(businesses), "business_id", "inner")
        .groupBy("star_range", "hour")
        .agg(F.sum("visits").cast("long").alias("visits"))
    )


def peak_hour_per_city(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per city: the busiest hour (ties: smallest hour text), its visits, and all visits."""
    cities = (
        one_per_key(businesses, "business_id", ["business_id", "city"])
        .select("business_id", strip_ws(F.col("city")).alias("city"))
        .filter(F.col("city").isNotNull() & (F.col("city") != ""))
    )
    per_hour = (
        hourly_visits_per_business(checkins)
        .join(cities, "business_id", "inner")
        .groupBy("city", "hour")
        .agg(F.sum("visits").cast("long").alias("visits"))
    )
    per_city = Window.partitionBy("city")
    ordered = per_city.orderBy(F.desc("visits"), F.asc("hour"))
    return (
        per_hour.withColumn("total_visits", F.sum("visits").over(per_city))
        .withColumn("pos", F.row_number().over(ordered))
        .filter(F.col("pos") == 1)
        .select(
            "city",
            F.col("hour").alias("peak_hour"),
            F.col("visits").alias("peak_visits"),
            F.col("total_visits").cast("long"),
        )
    )


def checkins_by_weekday_hour(checkins: DataFrame) -> DataFrame:
    """Well-formed visits per ISO weekday (1 = Monday .. 7 = Sunday) and hour of day.

    Extends the hour-of-day view to peak periods of the week; visits of businesses missing
    from the business table are kept.
    """
    events = visit_pieces(checkins).select(
        ck.visit_time(F.col("piece")).alias("local_time"),
        ck.visit_clock_hour(F.col("piece")).alias("hour"),
    ).filter(F.col("hour").isNotNull())
    weekday = ((F.dayofweek("local_time") + 5) % 7 + 1).cast("int")
    return events.groupBy(weekday.alias("weekday"), "hour").agg(F.count("*").alias("visits"))
