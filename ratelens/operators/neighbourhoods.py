"""Activity per map square, where cities are too coarse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.categories import business_category_pairs
from ratelens.operators.common import one_per_key
from ratelens.operators.markets import checkin_totals, review_totals

CELLS_PER_DEGREE = 100


def neighbourhood_scorecard(businesses: DataFrame, reviews: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per square of a hundredth of a degree: businesses, reviews, rating, visits, best category.

    Squares are numbered towards north and east, so that southern and western ones are negative.
    Reviews and visits are summed per business before they meet a place. Businesses without
    finite coordinates are left out. ``top_category`` has the highest mean rating, the first
    by code point among equals, and is null without a rated category.
    """
    square = ["lat_cell", "lon_cell"]
    finite = [F.abs(c) < float("inf") for c in ("latitude", "longitude")]
    located = one_per_key(businesses, "business_id", ["business_id", "latitude", "longitude", "is_open"])
    located = located.filter(finite[0] & finite[1]).select(
        "business_id",
        F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("long").alias("lat_cell"),
        F.floor(F.col("longitude") * CELLS_PER_DEGREE).cast("long").alias("lon_cell"),
        "is_open",
    )
    active = located.join(review_totals(reviews), "business_id", "left").join(
        checkin_totals(checkins, "visits"), "business_id", "left"
    )
    squares = active.groupBy(*square).agg(
        F.count("*").alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("long").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("review_count")).cast("double").alias("avg_stars"),
        F.coalesce(F.sum("checkin_count"), F.lit(0)).cast("long").alias("visits"),
    )
    by_category = (
        active.filter("review_count > 0")
        .join(business_category_pairs(businesses), "business_id")
        .groupBy(*square, "category")
        .agg((F.sum("star_sum") / F.sum("review_count")).alias("mean_rating"))
    )
    best = by_category.groupBy(*square).agg(
        F.min_by("category", F.struct(-F.col("mean_rating"), F.col("category"))).alias("top_category")
    )
    return squares.join(best, square, "left")
