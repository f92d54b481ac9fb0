"""Check-in jobs: peak hours and visits by rating band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import checkins as c
from ratelens.sources.results import publish_tsv
from ratelens.sources.tables import Tables


def business_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated business: half-star band and check-in tokens; also written as TSV."""
    t = Tables(spark, base_dir)
    return publish_tsv(c.business_checkins(t.businesses, t.checkins), "business_checkins")


def checkins_by_star_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-in tokens and rated businesses per half-star band."""
    t = Tables(spark, base_dir)
    return c.checkins_by_star_range(t.businesses, t.checkins)


def checkin_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per well-formed check-in visit, with its hour."""
    return c.checkin_events(Tables(spark, base_dir).checkins)


def checkins_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per hour of day over all check-ins; also written as TSV."""
    return publish_tsv(c.checkins_by_hour(Tables(spark, base_dir).checkins), "checkins_by_hour")


def peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour of day with the most visits (smallest hour on a tie)."""
    return c.peak_hour(c.checkins_by_hour(Tables(spark, base_dir).checkins))


def checkins_by_star_range_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per half-star band and hour of day."""
    t = Tables(spark, base_dir)
    return c.checkins_by_star_range_hour(t.businesses, t.checkins)


def peak_hour_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest check-in hour, its visits and all visits per city."""
    t = Tables(spark, base_dir)
    return c.peak_hour_per_city(t.businesses, t.checkins)


def checkins_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per ISO weekday and hour of day."""
    return c.checkins_by_weekday_hour(Tables(spark, base_dir).checkins)
