"""Reviewer engagement and how reviewers change with time on the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.dates import four_digit_year, leading_int, year_text
from ratelens.functions.ratings import half_up_ratio, to_units
from ratelens.functions.text import strip_ws
from ratelens.operators.common import one_per_key, salted_join, top_k
from ratelens.operators.profiles import business_cities

COMPLIMENTS = ("compliment_hot", "compliment_more", "compliment_profile")


def user_engagement(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per user (copies once): name, reviews written (rated or not) and three compliments."""
    written = reviews.groupBy("user_id").agg(F.count("*").alias("written"))
    people = one_per_key(users, "user_id", ["user_id", "name", *COMPLIMENTS])
    return people.join(written, "user_id", "left").select(
        "user_id",
        F.coalesce("name", F.lit("unknown")).alias("user_name"),
        F.coalesce("written", F.lit(0)).cast("long").alias("total_reviews"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COMPLIMENTS],
    )


def engagement_totals(engagement: DataFrame) -> DataFrame:
    """Users, their reviews and mean reviews per user (0.0 without users)."""
    return engagement.agg(
        F.count("*").alias("total_users"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("long").alias("total_reviews"),
    ).select(
        "total_users",
        "total_reviews",
        F.coalesce(F.try_divide(F.col("total_reviews"), F.col("total_users")), F.lit(0.0))
        .cast("double")
        .alias("avg_reviews_per_user"),
    )


def top_reviewers(engagement: DataFrame, k: int = 10) -> DataFrame:
    cols = engagement.select("user_id", "user_name", "total_reviews")
    return top_k(cols, [F.desc("total_reviews"), F.asc("user_id")], k)


def most_complimented(engagement: DataFrame, k: int = 10) -> DataFrame:
    total = F.col(COMPLIMENTS[0]) + F.col(COMPLIMENTS[1]) + F.col(COMPLIMENTS[2])
    cols = engagement.select("user_id", "user_name", total.alias("total_compliments"))
    return top_k(cols, [F.desc("total_compliments"), F.asc("user_id")], k)


def full_length(text: Column) -> Column:
    """Characters of the review text, 0 when missing."""
    return F.coalesce(F.length(text), F.lit(0))


def first_clause_length(text: Column) -> Column:
    """Characters before the first comma, double quote or closing brace, trimmed."""
    return F.coalesce(F.length(strip_ws(F.regexp_extract(text, r'^[^,"}]*', 0))), F.lit(0))


def user_year_history(users: DataFrame, reviews: DataFrame, length=full_length) -> DataFrame:
    """Per (user, review year): reviews, mean rating and mean length, with the join date.

    Missing ratings count as 0; means are rounded half up to two decimals exactly (sums
    held in hundredths of a star and whole characters). Reviews of unknown users are kept
    with an empty join date.
    """
    stats = (
        reviews.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .select(
            "user_id",
            year_text(F.col("date")).alias("year"),
            to_units(F.coalesce(F.col("stars"), F.lit(0.0)), 100).alias("star_units"),
            length(F.col("text")).alias("len"),
        )
        .groupBy("user_id", "year")
        .agg(
            F.count("*").alias("review_count"),
            F.sum("star_units").alias("star_units"),
            F.sum("len").alias("len_sum"),
        )
    )
    people = one_per_key(users, "user_id", ["user_id", "yelping_since"]).withColumn(
        "known", F.lit(True)
    )
    return stats.join(people, "user_id", "left").select(
        "user_id",
        "year",
        F.when(F.col("known"), F.col("yelping_since")).otherwise(F.lit("")).alias("yelping_since"),
        F.col("review_count").cast("long"),
        half_up_ratio(F.col("star_units"), F.col("review_count"), 100).alias("avg_stars"),
        half_up_ratio(F.col("len_sum"), F.col("review_count"), 1).alias("avg_review_len"),
    )


def _with_tenure(history: DataFrame) -> DataFrame:
    years = F.col("year").try_cast("int") - leading_int(F.col("yelping_since"))
    return history.withColumn("years_active", years.cast("int")).filter(
        F.col("years_active") >= 0
    )


def _tenure_trend(history: DataFrame, value: str, out: str) -> DataFrame:
    """Unweighted mean of already rounded means per years active, rounded again."""
    return (
        _with_tenure(history)
        .groupBy("years_active")
        .agg(
            F.sum(to_units(F.col(value), 100)).alias("units"),
            F.count("*").alias("rows"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select(
            "years_active",
            half_up_ratio(F.col("units"), F.col("rows"), 100).alias(out),
            F.col("user_count").cast("long"),
        )
    )


def rating_by_tenure(history: DataFrame) -> DataFrame:
    return _tenure_trend(history, "avg_stars", "avg_stars_evolution")


def length_by_tenure(history: DataFrame) -> DataFrame:
    return _tenure_trend(history, "avg_review_len", "avg_len_evolution")


def reviewer_cohorts(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (join year, review year): distinct reviewers, rated reviews and mean rating.

    Reviews are first reduced to (user, review year) partials, so the distinct-reviewer
    count is a plain count after the join.
    """
    per_user_year = (
        reviews.filter(F.col("stars").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", four_digit_year(F.col("date")).alias("review_year"), "stars")
        .filter(F.col("review_year").isNotNull())
        .groupBy("user_id", "review_year")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("s"))
    )
    joined = (
        one_per_key(users, "user_id", ["user_id", "yelping_since"])
        .select("user_id", four_digit_year(F.col("yelping_since")).alias("join_year"))
        .filter(F.col("join_year").isNotNull())
    )
    return (
        per_user_year.join(joined, "user_id", "inner")
        .groupBy("join_year", "review_year")
        .agg(
            F.count("*").alias("reviewers"),
            F.sum("n").cast("long").alias("reviews"),
            (F.sum("s") / F.sum("n")).alias("avg_stars"),
        )
        .select(
            F.col("join_year").cast("int"),
            F.col("review_year").cast("int"),
            F.col("reviewers").cast("long"),
            "reviews",
            "avg_stars",
        )
    )


def user_rating_bias(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewer: rated reviews and mean (stars - business mean) over their reviews.

    mean_deviation = (sum of stars - sum over rows of the business mean) / rows. The means come
    straight from the reviews, so partial sums absorb a business with very many of them. They
    meet the reviews in one join that splits such businesses over many tasks.
    """
    known = one_per_key(businesses, "business_id", ["business_id"])
    rows = reviews.filter(F.col("stars").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "business_id", "stars"
    )
    means = (
        rows.groupBy("business_id")
        .agg(F.avg("stars").alias("business_mean"))
        .join(known, "business_id", "left_semi")
    )
    return (
        salted_join(rows, means, "business_id", salt_by=["user_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rated_reviews"),
            ((F.sum("stars") - F.sum("business_mean")) / F.count("*")).alias("mean_deviation"),
        )
    )


def elite_rating_gap(businesses: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per trimmed city: rated reviews and mean rating by reviewers with at least one elite
    year versus all other known reviewers, and the difference of the two means.

    Reviews are reduced to (user, business) partials, which take the user's flag, and then to
    two rows per business at most, which take the city.
    """
    pairs = (
        reviews.filter(F.col("stars").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "business_id")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("s"))
    )
    flags = one_per_key(users, "user_id", ["user_id", "elite"]).select(
        "user_id", (F.coalesce(strip_ws(F.col("elite")), F.lit("")) != "").alias("is_elite")
    )
    per_business = (
        pairs.join(flags, "user_id", "inner")
        .groupBy("business_id", "is_elite")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    joined = per_business.join(business_cities(businesses), "business_id", "inner")
    elite_n = F.sum(F.when(F.col("is_elite"), F.col("n")))
    elite_s = F.sum(F.when(F.col("is_elite"), F.col("s")))
    other_n = F.sum(F.when(~F.col("is_elite"), F.col("n")))
    other_s = F.sum(F.when(~F.col("is_elite"), F.col("s")))
    per_city = joined.groupBy("city").agg(
        F.coalesce(elite_n, F.lit(0)).cast("long").alias("elite_reviews"),
        (elite_s / elite_n).alias("elite_avg_stars"),
        F.coalesce(other_n, F.lit(0)).cast("long").alias("other_reviews"),
        (other_s / other_n).alias("other_avg_stars"),
    )
    return per_city.withColumn("gap", F.col("elite_avg_stars") - F.col("other_avg_stars"))


def reviewer_retention(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (join year, review year): reviewers active that year, how many of them review
    again in the next calendar year, and that share.

    The share is null for the last year with reviews, whose next year is not known yet.
    Reviews are reduced to distinct (user, year) pairs first; the next-year check is a join
    of those pairs with themselves shifted by one year, so no join runs at review grain.
    """
    active = (
        reviews.filter(F.col("user_id").isNotNull())
        .select("user_id", four_digit_year(F.col("date")).alias("year"))
        .filter(F.col("year").isNotNull())
        .distinct()
    )
    again = active.select("user_id", (F.col("year") - 1).alias("year"), F.lit(True).alias("again"))
    last_year = active.agg(F.max("year")).scalar()
    cohorts = (
        one_per_key(users, "user_id", ["user_id", "yelping_since"])
        .select("user_id", four_digit_year(F.col("yelping_since")).alias("join_year"))
        .filter(F.col("join_year").isNotNull())
    )
    return (
        active.join(again, ["user_id", "year"], "left")
        .join(cohorts, "user_id", "inner")
        .groupBy("join_year", F.col("year").alias("review_year"))
        .agg(
            F.count("*").alias("active_reviewers"),
            F.count_if(F.col("again")).alias("returning_reviewers"),
        )
        .select(
            F.col("join_year").cast("int"),
            F.col("review_year").cast("int"),
            F.col("active_reviewers").cast("long"),
            F.col("returning_reviewers").cast("long"),
            F.when(
                F.col("review_year") < last_year, F.col("returning_reviewers") / F.col("active_reviewers")
            ).alias("retention_rate"),
        )
    )
