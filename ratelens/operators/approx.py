"""Approximate aggregates with bounded state per group.

These use mergeable sketches (HyperLogLog++, Greenwald-Khanna quantiles) so the state of a
group never grows with the group's size, which matters when one city or business holds a
large share of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.ratings import star_level
from ratelens.functions.text import strip_ws
from ratelens.operators.common import one_per_key


def approx_reviewers_per_city(
    businesses: DataFrame, reviews: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct reviewers per trimmed city.

    Each business's reviewers are summarised in a HyperLogLog sketch (at most 2^k registers,
    relative error about 1.04 / sqrt(2^k), 0.8% for k = 14) before the join, so the join and
    the per-city merge move one small sketch per business instead of one row per review.
    """
    cities = (
        one_per_key(businesses, "business_id", ["business_id", "city"])
        .select("business_id", strip_ws(F.col("city")).alias("city"))
        .filter(F.col("city").isNotNull() & (F.col("city") != ""))
    )
    sketches = (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("business_id")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    return (
        sketches.join(cities, "business_id", "inner")
        .groupBy("city")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("city", F.hll_sketch_estimate("sketch").cast("long").alias("reviewers"))
    )


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per whole-star level: exact review count and approximate median / p90 of text length."""
    level = star_level(F.col("stars"))
    q = F.percentile_approx(F.col("len"), [0.5, 0.9], accuracy)
    return (
        reviews.filter(F.col("stars").isNotNull())
        .select(level.alias("stars_level"), F.coalesce(F.length("text"), F.lit(0)).alias("len"))
        .filter(F.col("stars_level").between(1, 5))
        .groupBy("stars_level")
        .agg(F.count("*").alias("reviews"), q.alias("q"))
        .select(
            "stars_level",
            "reviews",
            F.col("q")[0].cast("long").alias("p50_len"),
            F.col("q")[1].cast("long").alias("p90_len"),
        )
    )


def hot_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses drawing at least ``share`` of all reviews that name a business.

    Counts are exact: a partial/final hash aggregate per business is as cheap as a sketch
    and removes the estimation error. The total is a scalar subquery.
    """
    counts = (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count("*").alias("reviews"))
    )
    total = counts.select(F.sum("reviews")).scalar()
    return counts.filter(F.col("reviews") >= total * F.lit(share))
