"""Markets: per-business activity rolled up by city and state, and market rankings.

Plan shape: reviews and check-ins are each aggregated to one row per business *before* the
join (partial aggregation on the map side absorbs hot businesses), then joined to the
known-city businesses, then rolled up by (city, state). No fact table is ever joined raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions import checkins as ck
from ratelens.functions.categories import category_pieces
from ratelens.functions.ratings import half_up_ratio, to_units
from ratelens.functions.sentiment import sentiment_score
from ratelens.functions.text import strip_ws
from ratelens.operators.common import one_per_key, rated, top_k

MARKET_ORDER_TIEBREAK = ("city", "state")


def known_city_businesses(businesses: DataFrame) -> DataFrame:
    """Businesses (copies once) with a usable city: trimmed, non-empty, not 'UnknownCity'.

    City and state are trimmed; a missing or empty state becomes 'UnknownState'.
    """
    city = strip_ws(F.col("city"))
    state = strip_ws(F.col("state"))
    return (
        one_per_key(businesses, "business_id", ["business_id", "city", "state"])
        .select(
            "business_id",
            city.alias("city"),
            F.when(state.isNull() | (state == ""), "UnknownState").otherwise(state).alias("state"),
        )
        .filter(F.col("city").isNotNull() & (F.col("city") != "") & (F.col("city") != "UnknownCity"))
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per business: rated review count and star sum."""
    return rated(reviews).groupBy("business_id").agg(
        F.count("*").alias("review_count"), F.sum("stars").alias("star_sum")
    )


def checkin_totals(checkins: DataFrame, count: str = "visits") -> DataFrame:
    """Per business: check-ins summed over its rows.

    ``count`` picks the per-row measure: ``visits`` (non-blank pieces), ``tokens`` (pieces
    after trailing commas, blanks included) or ``records`` (at most one per row).
    """
    measure = {
        "visits": ck.visit_count,
        "tokens": ck.token_count,
        "records": ck.record_count,
    }[count]
    return checkins.groupBy("business_id").agg(
        F.sum(measure(F.col("date"))).cast("long").alias("checkin_count")
    )


def business_activity(
    businesses: DataFrame, reviews: DataFrame, checkins: DataFrame, count: str = "visits"
) -> DataFrame:
    """One row per known-city business: review count, star sum (1 decimal) and check-ins."""
    return (
        known_city_businesses(businesses)
        .join(review_totals(reviews), "business_id", "left")
        .join(checkin_totals(checkins, count), "business_id", "left")
        .transform(_activity_columns)
    )


def activity_from_totals(businesses: DataFrame, totals: DataFrame) -> DataFrame:
    """Business activity from per-business (review_count, star_sum, checkin_count) totals."""
    return (
        known_city_businesses(businesses)
        .join(totals, "business_id", "left")
        .transform(_activity_columns)
    )


def _activity_columns(joined: DataFrame) -> DataFrame:
    return (
        joined.select(
            "business_id",
            "city",
            "state",
            F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
            F.round(F.coalesce("star_sum", F.lit(0.0)), 1).alias("sum_stars"),
            F.coalesce("checkin_count", F.lit(0)).cast("long").alias("checkin_count"),
        )
    )


def market_summary(activity: DataFrame) -> DataFrame:
    """Per (city, state): businesses, reviews, review-weighted mean rating and check-ins.

    The mean is the sum of per-business star sums over the review count, rounded half up to
    two decimals in exact integer arithmetic (star sums are held in tenths), 0.0 without
    reviews.
    """
    return (
        activity.groupBy("city", "state")
        .agg(
            F.count("*").alias("total_businesses"),
            F.sum("review_count").alias("total_reviews"),
            F.sum(to_units(F.col("sum_stars"), 10)).alias("star_tenths"),
            F.sum("checkin_count").alias("total_checkins"),
        )
        .select(
            "city",
            "state",
            F.col("total_businesses").cast("long"),
            F.col("total_reviews").cast("long"),
            half_up_ratio(F.col("star_tenths"), F.col("total_reviews"), 10).alias("avg_stars"),
            F.col("total_checkins").cast("long"),
        )
    )


def top_markets_by_reviews(markets: DataFrame, k: int = 10) -> DataFrame:
    return top_k(markets, [F.desc("total_reviews"), F.asc("city"), F.asc("state")], k)


def top_markets_by_checkins(markets: DataFrame, k: int = 10) -> DataFrame:
    return top_k(markets, [F.desc("total_checkins"), F.asc("city"), F.asc("state")], k)


def best_rated_markets(markets: DataFrame, k: int = 10, more_than: int = 100) -> DataFrame:
    """Highest rounded mean rating among markets with more than ``more_than`` reviews."""
    qualified = markets.filter(F.col("total_reviews") > more_than)
    return top_k(qualified, [F.desc("avg_stars"), F.asc("city"), F.asc("state")], k)


def worst_rated_markets(markets: DataFrame, k: int = 10, more_than: int = 100) -> DataFrame:
    """Lowest rounded mean rating among markets with more than ``more_than`` reviews."""
    qualified = markets.filter(F.col("total_reviews") > more_than)
    return top_k(qualified, [F.asc("avg_stars"), F.asc("city"), F.asc("state")], k)


def city_scorecard(
    businesses: DataFrame, reviews: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Market summary extended with net word-list sentiment and the best-rated category.

    One per-business aggregate of the reviews (rated count, star sum, sentiment) feeds the
    market totals, the market sentiment and the per-category means. Only the sentiment needs
    the text, which the other branches leave out of their scans.
    """
    known = known_city_businesses(businesses)
    texts = reviews.select("business_id", "stars", "text")
    per_business = texts.groupBy("business_id").agg(
        F.count("stars").alias("review_count"),
        F.sum("stars").alias("star_sum"),
        F.sum(sentiment_score(F.col("text"))).alias("sentiment"),
    )
    totals = per_business.join(checkin_totals(checkins, "visits"), "business_id", "full")
    markets = market_summary(activity_from_totals(businesses, totals))

    scored = known.join(per_business, "business_id", "inner")
    sentiment = scored.groupBy("city", "state").agg(
        F.sum("sentiment").cast("long").alias("net_sentiment")
    )
    pieces = one_per_key(businesses, "business_id", ["business_id", "categories"]).select(
        "business_id", F.explode(category_pieces(F.col("categories"))).alias("category")
    )
    by_category = (
        scored.filter(F.col("review_count") > 0)
        .join(pieces, "business_id", "inner")
        .groupBy("city", "state", "category")
        .agg((F.sum("star_sum") / F.sum("review_count")).alias("mean_rating"))
    )
    best = by_category.groupBy("city", "state").agg(
        F.min_by(
            F.col("category"),
            F.struct(-F.col("mean_rating"), F.col("category")),
        ).alias("top_category")
    )
    return (
        markets.join(sentiment, ["city", "state"], "left")
        .join(best, ["city", "state"], "left")
        .select(
            *markets.columns,
            F.coalesce("net_sentiment", F.lit(0)).cast("long").alias("net_sentiment"),
            "top_category",
        )
    )
