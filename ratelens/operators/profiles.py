"""Per-business profiles and per-city monthly review volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.dates import four_digit_year, month_text
from ratelens.functions.hours import weekly_hours
from ratelens.functions.ratings import star_level
from ratelens.functions.sentiment import sentiment_score
from ratelens.functions.text import strip_ws
from ratelens.operators.common import one_per_key
from ratelens.operators.markets import checkin_totals


def business_scorecard(
    businesses: DataFrame, reviews: DataFrame, checkins: DataFrame
) -> DataFrame:
    """One row per business: hours, rated-review count and mean, five-star share,
    net sentiment over all its review rows, and check-in visits.

    Reviews are scanned once and reduced to one row per business before the joins.
    """
    rated_star = F.when(F.col("stars").isNotNull(), F.col("stars"))
    texts = reviews.select("business_id", "stars", "text")
    per_business = texts.groupBy("business_id").agg(
        F.count(rated_star).alias("review_count"),
        F.avg(rated_star).alias("avg_stars"),
        F.count_if(star_level(rated_star) == 5).alias("fives"),
        F.sum(sentiment_score(F.col("text"))).alias("net_sentiment"),
    )
    listed = one_per_key(
        businesses.select(
            "business_id", "name", "city", "state", weekly_hours(F.col("hours")).alias("weekly_hours")
        ),
        "business_id",
    )
    return (
        listed.join(per_business, "business_id", "left")
        .join(checkin_totals(checkins, "visits"), "business_id", "left")
        .select(
            "business_id",
            "name",
            "city",
            "state",
            "weekly_hours",
            F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
            "avg_stars",
            F.try_divide(F.col("fives"), F.col("review_count")).cast("double").alias("five_star_share"),
            F.coalesce("net_sentiment", F.lit(0)).cast("long").alias("net_sentiment"),
            F.coalesce("checkin_count", F.lit(0)).cast("long").alias("visits"),
        )
    )


def business_cities(businesses: DataFrame) -> DataFrame:
    """(business_id, trimmed city) for businesses (copies once) with a non-blank city."""
    return (
        one_per_key(businesses, "business_id", ["business_id", "city"])
        .select("business_id", strip_ws(F.col("city")).alias("city"))
        .filter(F.col("city").isNotNull() & (F.col("city") != ""))
    )


def monthly_partials(reviews: DataFrame) -> DataFrame:
    """Per (business, month): all reviews, rated reviews and their star sum."""
    return (
        reviews.select("business_id", month_text(F.col("date")).alias("month"), "stars")
        .filter(F.col("month").isNotNull())
        .groupBy("business_id", "month")
        .agg(
            F.count("*").alias("reviews"),
            F.count("stars").alias("rated"),
            F.sum("stars").alias("star_sum"),
        )
    )


def monthly_review_volume(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (trimmed city, yyyy-MM): reviews, rated reviews and mean rating (null if none)."""
    return (
        monthly_partials(reviews)
        .join(business_cities(businesses), "business_id", "inner")
        .groupBy("city", "month")
        .agg(
            F.sum("reviews").cast("long").alias("reviews"),
            F.sum("rated").cast("long").alias("rated"),
            F.sum("star_sum").alias("star_sum"),
        )
        .select(
            "city",
            "month",
            "reviews",
            "rated",
            F.try_divide(F.col("star_sum"), F.col("rated")).cast("double").alias("avg_stars"),
        )
    )


def review_volume_trend(reviews: DataFrame) -> DataFrame:
    """Per business and review year: reviews, rated reviews, mean rating and the change in
    review count against the previous calendar year (0 reviews when that year had none).

    Reviews are first reduced to one row per (business, year); the year-over-year window then
    runs over at most a few dozen rows per business, however many reviews it has.
    """
    yearly = (
        reviews.filter(F.col("business_id").isNotNull())
        .select("business_id", four_digit_year(F.col("date")).alias("year"), "stars")
        .filter(F.col("year").isNotNull())
        .groupBy("business_id", "year")
        .agg(
            F.count("*").alias("reviews"),
            F.count("stars").alias("rated"),
            F.avg("stars").alias("avg_stars"),
        )
    )
    by_year = Window.partitionBy("business_id").orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("reviews").over(by_year))
    return yearly.select(
        "business_id",
        F.col("year").cast("int"),
        F.col("reviews").cast("long"),
        F.col("rated").cast("long"),
        "avg_stars",
        (F.col("reviews") - F.coalesce(previous, F.lit(0))).cast("long").alias("reviews_change"),
    )
