"""Word-list sentiment per review, business, category combination, star level and tenure.

Review text is reduced to a single score in the scan stage (two ``regexp_count`` passes), so
only (id, score) pairs ever reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.categories import canonical_categories
from ratelens.functions.dates import four_digit_year
from ratelens.functions.ratings import star_level
from ratelens.functions.sentiment import sentiment_score
from ratelens.operators.common import one_per_key, top_k


def review_sentiment_scores(reviews: DataFrame) -> DataFrame:
    """One row per distinct review: review_id, business_id and its score.

    Copies of a review have equal scores, so the score is computed in the scan stage and
    only (review_id, business_id, score) rows are de-duplicated; text never shuffles.
    """
    scored = reviews.select("review_id", "business_id", "text").select(
        "review_id", "business_id", sentiment_score(F.col("text")).alias("sentiment")
    )
    return scored.distinct()


def business_sentiment(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Full outer join of businesses and summed review scores.

    A review without a business id is filed under 'unknown'; categories are the stored text,
    'unknown' when null or when the id has no business row; sentiment is 0 without reviews.
    """
    texts = reviews.select("business_id", "text")
    totals = texts.groupBy(
        F.coalesce(F.col("business_id"), F.lit("unknown")).alias("business_id")
    ).agg(F.sum(sentiment_score(F.col("text"))).alias("review_sentiment"))
    listed = one_per_key(businesses, "business_id", ["business_id", "categories"])
    return listed.join(totals, "business_id", "full").select(
        "business_id",
        F.coalesce("categories", F.lit("unknown")).alias("categories"),
        F.coalesce("review_sentiment", F.lit(0)).cast("long").alias("sentiment"),
    )


def canonical_category_sets(businesses: DataFrame) -> DataFrame:
    """Each business's category list in canonical (code-point sorted) order."""
    return one_per_key(businesses, "business_id", ["business_id", "categories"]).select(
        "business_id", canonical_categories(F.col("categories")).alias("categories")
    )


def category_sentiment(per_business: DataFrame) -> DataFrame:
    """Total sentiment per canonical category combination."""
    return per_business.groupBy(
        canonical_categories(F.col("categories")).alias("categories")
    ).agg(F.sum("sentiment").cast("long").alias("total_sentiment"))


def best_categories(totals: DataFrame, k: int = 20) -> DataFrame:
    return top_k(totals, [F.desc("total_sentiment"), F.asc("categories")], k)


def worst_categories(totals: DataFrame, k: int = 20) -> DataFrame:
    return top_k(totals, [F.asc("total_sentiment"), F.asc("categories")], k)


def sentiment_by_star(reviews: DataFrame) -> DataFrame:
    """Per whole-star level 1..5: reviews, mean score and share of positive scores."""
    level = star_level(F.col("stars"))
    rated_texts = reviews.filter(F.col("stars").isNotNull()).select("stars", "text")
    scored = rated_texts.select(
        level.alias("stars_level"), sentiment_score(F.col("text")).alias("score")
    )
    return (
        scored.filter(F.col("stars_level").between(1, 5))
        .groupBy("stars_level")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("score").alias("avg_sentiment"),
            (F.count_if(F.col("score") > 0) / F.count("*")).alias("positive_share"),
        )
    )


def tenure_sentiment(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score by calendar years between the author's join and the review.

    Scores are summed per (user, review year) before meeting the user table, so the join
    runs at user-year grain instead of review grain.
    """
    per_user_year = (
        reviews.select("user_id", "date", "text")
        .select(
            "user_id",
            four_digit_year(F.col("date")).alias("review_year"),
            sentiment_score(F.col("text")).alias("score"),
        )
        .filter(F.col("review_year").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "review_year")
        .agg(F.count("*").alias("n"), F.sum("score").alias("s"))
    )
    joined = one_per_key(users, "user_id", ["user_id", "yelping_since"]).select(
        "user_id", four_digit_year(F.col("yelping_since")).alias("join_year")
    )
    years = (
        per_user_year.join(joined, "user_id", "inner")
        .withColumn("years_active", (F.col("review_year") - F.col("join_year")).cast("int"))
        .filter(F.col("years_active") >= 0)
    )
    return years.groupBy("years_active").agg(
        F.sum("n").cast("long").alias("reviews"),
        (F.sum("s") / F.sum("n")).alias("avg_sentiment"),
    )
