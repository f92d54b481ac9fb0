"""Per-business profiles and monthly volume per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import profiles as p
from ratelens.operators.neighbourhoods import neighbourhood_scorecard as scorecard_by_square
from ratelens.operators.regression import least_squares
from ratelens.sources.tables import Tables


def business_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per business: hours, ratings, sentiment and visits."""
    t = Tables(spark, base_dir)
    return p.business_scorecard(t.businesses, t.reviews, t.checkins)


def monthly_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, rated reviews and mean rating per city and month."""
    t = Tables(spark, base_dir)
    return p.monthly_review_volume(t.businesses, t.reviews)


def review_volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business and year: volume, rating and change against the previous year."""
    return p.review_volume_trend(Tables(spark, base_dir).reviews)


def neighbourhood_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity, rating and best category per map square of a hundredth of a degree."""
    t = Tables(spark, base_dir)
    return scorecard_by_square(t.businesses, t.reviews, t.checkins)


def rating_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How hours, review volume and visits relate to the mean rating, each with the others fixed."""
    measures = ["weekly_hours", "review_count", "visits"]
    fit = least_squares(business_scorecard(spark, base_dir), "avg_stars", measures)
    return fit.withColumnRenamed("n", "businesses")
