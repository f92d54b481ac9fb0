"""Rating distributions: star counts per business, five-star leaders and polarisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.ratings import star_level
from ratelens.operators.common import one_per_key, rated, top_k

COUNT_COLUMNS = [f"count_{k}star" for k in range(1, 6)]


def star_counts(reviews: DataFrame) -> DataFrame:
    """Per business id: reviews at each whole-star level 1..5 (ratings are floored).

    Ratings outside 1..5 count nowhere but still create the business's row.
    """
    level = star_level(F.col("stars"))
    return rated(reviews).groupBy("business_id").agg(
        *[F.count_if(level == k).alias(f"count_{k}star") for k in range(1, 6)]
    )


def rating_distribution(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Full outer join of named businesses and per-business star counts.

    Names have commas replaced by spaces; ids without a named business are 'UNKNOWN';
    businesses without reviews have five zeros. Both sides are one row per id before the
    join, so no hot business can skew it.
    """
    return distribution_from_counts(businesses, star_counts(reviews))


def distribution_from_counts(businesses: DataFrame, counts: DataFrame) -> DataFrame:
    """The rating distribution from per-business star counts (see :func:`star_counts`)."""
    named = one_per_key(
        businesses.filter(F.col("name").isNotNull()), "business_id", ["business_id", "name"]
    )
    joined = named.join(counts, "business_id", "full")
    return joined.select(
        "business_id",
        F.coalesce(F.translate(F.col("name"), ",", " "), F.lit("UNKNOWN")).alias("business_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS],
    )


def _total(cols=COUNT_COLUMNS):
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def top_five_star_count(distribution: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most five-star reviews (ties by id)."""
    cols = distribution.select("business_id", "business_name", "count_5star")
    return top_k(cols, [F.desc("count_5star"), F.asc("business_id")], k)


def top_five_star_ratio(distribution: DataFrame, k: int = 10, at_least: int = 100) -> DataFrame:
    """Highest five-star share among businesses with at least ``at_least`` counted reviews."""
    shares = (
        distribution.withColumn("total_reviews", _total())
        .filter(F.col("total_reviews") >= at_least)
        .select(
            "business_id",
            "business_name",
            "count_5star",
            F.col("total_reviews").cast("long"),
            (F.col("count_5star") / F.col("total_reviews")).alias("five_star_ratio"),
        )
    )
    return top_k(shares, [F.desc("five_star_ratio"), F.asc("business_id")], k)


def polarization_histogram(distribution: DataFrame) -> DataFrame:
    """Businesses per tenth of polarisation (1-star + 5-star share).

    The bin is computed in integers, ``(10 * (c1 + c5)) div total``, so exactly 1.0 is an
    eleventh bin and no floating error moves a business across a boundary.
    """
    total = " + ".join(COUNT_COLUMNS)
    tenth = F.expr(f"(10 * (count_1star + count_5star)) div ({total})")
    bins = distribution.filter(_total() > 0).select((tenth / 10.0).alias("pol_bin"))
    return bins.groupBy("pol_bin").agg(F.count("*").alias("freq"))
