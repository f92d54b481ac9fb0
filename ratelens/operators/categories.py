"""Category-level analyses.

Most category questions are answered at business grain: reviews are aggregated per business
first (count, star sum, star-level counts), then the (usually few) category pieces of each
business are joined on. This replaces a review x category fan-out with a business x category
one, which is both smaller and free of the hot-business skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.categories import ANY_SEPARATOR, category_pieces
from ratelens.functions.dates import four_digit_year
from ratelens.functions.ratings import star_level
from ratelens.operators.common import one_per_key, rated, salted_join, seeded_unit
from ratelens.operators.markets import checkin_totals
from ratelens.sources.storage import new_output_dir, save_parquet


def business_category_pairs(businesses: DataFrame, sep: str = ANY_SEPARATOR) -> DataFrame:
    """One row per business and category piece; a piece listed twice gives two rows."""
    return one_per_key(businesses, "business_id", ["business_id", "categories"]).select(
        "business_id", F.explode(category_pieces(F.col("categories"), sep)).alias("category")
    )


def _city_pieces(businesses: DataFrame, sep: str) -> DataFrame:
    return one_per_key(businesses, "business_id", ["business_id", "city", "categories"]).select(
        "business_id",
        F.coalesce(F.col("city"), F.lit("Unknown")).alias("city"),
        F.explode(category_pieces(F.col("categories"), sep)).alias("category"),
    )


def city_category_reviews(
    businesses: DataFrame, reviews: DataFrame, sep: str = ANY_SEPARATOR
) -> DataFrame:
    """Every rated review once per category piece of its business, with the city.

    This is the review-grain fan-out itself, so it is the one place where raw reviews meet
    the business table: a salted join splits businesses that hold a large share of all
    reviews over many tasks. Aggregate questions should use :func:`city_category_ratings`,
    which never builds the fan-out.
    """
    facts = rated(reviews).select("review_id", "business_id", F.col("stars").alias("rating"))
    joined = salted_join(facts, _city_pieces(businesses, sep), "business_id", salt_by=["review_id"])
    return joined.select("city", "category", "rating")


def city_category_ratings(
    businesses: DataFrame, reviews: DataFrame, sep: str = ANY_SEPARATOR
) -> DataFrame:
    """Review-weighted mean rating (unrounded) and review count per (city, category).

    Equal to averaging :func:`city_category_reviews`, computed from per-business partial
    sums. Ratings are whole or half stars, so the sums are exact and equal fractions give
    equal means.
    """
    per_business = rated(reviews).groupBy("business_id").agg(
        F.count("*").alias("n"), F.sum("stars").alias("s")
    )
    return (
        _city_pieces(businesses, sep)
        .join(per_business, "business_id", "inner")
        .groupBy("city", "category")
        .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").cast("long").alias("review_count"))
    )


def top_category_per_city(ratings: DataFrame) -> DataFrame:
    """Rows whose mean rating equals the best in their city; every tie is kept."""
    best = F.max("avg_rating").over(Window.partitionBy("city"))
    return (
        ratings.withColumn("best", best)
        .filter(F.col("avg_rating") == F.col("best"))
        .select("city", "category", "avg_rating", "review_count")
    )


def all_cities_top_category(businesses: DataFrame, winners: DataFrame) -> DataFrame:
    """Every city that businesses name, with its rows of :func:`top_category_per_city`.

    A null city is ``Unknown``. Cities without a rated category have one row of nulls.
    """
    cities = businesses.select(F.coalesce("city", F.lit("Unknown")).alias("city")).distinct()
    return cities.join(winners, "city", "left")


def random_city_winners(winners: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """``min(n, rows)`` rows picked by a seeded hash of (city, category).

    The pick depends only on the seed and the row's key, never on partitioning, and is
    planned as a distributed top-n.
    """
    pick = seeded_unit(seed, F.col("city"), F.col("category"))
    return (
        winners.withColumn("_pick", pick)
        .orderBy("_pick", "city", "category")
        .limit(n)
        .drop("_pick")
    )


def category_polarization(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: rated reviews and the shares of one-star and five-star ratings.

    A review counts once per *distinct* piece of its business.
    """
    level = star_level(F.col("stars"))
    per_business = rated(reviews).groupBy("business_id").agg(
        F.count("*").alias("n"),
        F.count_if(level == 1).alias("n1"),
        F.count_if(level == 5).alias("n5"),
    )
    distinct_pieces = one_per_key(businesses, "business_id", ["business_id", "categories"]).select(
        "business_id",
        F.explode(F.array_distinct(category_pieces(F.col("categories")))).alias("category"),
    )
    totals = (
        distinct_pieces.join(per_business, "business_id", "inner")
        .groupBy("category")
        .agg(F.sum("n").alias("reviews"), F.sum("n1").alias("ones"), F.sum("n5").alias("fives"))
    )
    return totals.select(
        "category",
        F.col("reviews").cast("long"),
        (F.col("ones") / F.col("reviews")).alias("one_star_share"),
        (F.col("fives") / F.col("reviews")).alias("five_star_share"),
        ((F.col("ones") + F.col("fives")) / F.col("reviews")).alias("polar_share"),
    )


def category_checkins(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per category: listing businesses, their total visits and visits per business."""
    distinct_pieces = one_per_key(businesses, "business_id", ["business_id", "categories"]).select(
        "business_id",
        F.explode(F.array_distinct(category_pieces(F.col("categories")))).alias("category"),
    )
    totals = (
        distinct_pieces.join(checkin_totals(checkins, "visits"), "business_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("businesses"),
            F.coalesce(F.sum("checkin_count"), F.lit(0)).cast("long").alias("visits"),
        )
    )
    return totals.select(
        "category",
        F.col("businesses").cast("long"),
        "visits",
        (F.col("visits") / F.col("businesses")).alias("visits_per_business"),
    )


def category_rating_trend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category and review year: rated reviews, mean rating and change from the year before.

    A piece listed twice counts twice. Dates that don't start with a year are left out, and
    ``change`` is null where the calendar year before has no row.
    """
    yearly = (
        rated(reviews)
        .withColumn("year", four_digit_year(F.col("date")))
        .filter(F.col("year").isNotNull())
        .groupBy("business_id", "year")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("s"))
    )
    means = (
        business_category_pairs(businesses)
        .join(yearly, "business_id")
        .groupBy("category", "year")
        .agg(F.sum("n").cast("long").alias("review_count"), (F.sum("s") / F.sum("n")).alias("avg_stars"))
    )
    by_year = Window.partitionBy("category").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("avg_stars").over(by_year))
    return means.withColumn("change", F.col("avg_stars") - before)


def category_affinity(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pairs of categories with common customers, and how much more often than by chance.

    A customer knows the categories of all businesses they reviewed. Customers who know the same
    categories are counted together, so a pair is counted once per such set. A set is dealt out
    by its first categories before pairs form, which spreads even a set of all categories.
    """
    visited = reviews.filter("user_id != ''").select("user_id", "business_id").distinct()
    known = visited.join(business_category_pairs(businesses), "business_id").groupBy("user_id")
    sets = known.agg(F.array_sort(F.collect_set("category")).alias("categories")).groupBy("categories")
    sets = save_parquet(
        sets.agg(F.count("*").alias("customers")), new_output_dir(reviews.sparkSession, "category_sets")
    )
    single = sets.select(F.explode("categories").alias("category"), "customers").groupBy("category")
    single = single.agg(F.sum("customers").alias("customers"))
    firsts = sets.select("categories", "customers", F.posexplode("categories").alias("place", "category_a"))
    rest = F.slice("categories", F.col("place") + 2, F.size("categories"))
    pairs = (
        firsts.select("category_a", "customers", rest.alias("others"))
        .repartition("category_a", F.xxhash64("others"))
        .select("category_a", F.explode("others").alias("category_b"), "customers")
        .groupBy("category_a", "category_b")
        .agg(F.sum("customers").cast("long").alias("shared_customers"))
    )
    for side in ("a", "b"):
        own = single.select(F.col("category").alias(f"category_{side}"), F.col("customers").alias(f"customers_{side}"))
        pairs = pairs.join(own, f"category_{side}")
    everyone = sets.agg(F.sum("customers").cast("double")).scalar()
    lift = F.col("shared_customers") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    columns = ["category_a", "category_b", "shared_customers", "customers_a", "customers_b"]
    return pairs.select(*columns, lift.alias("lift"))
