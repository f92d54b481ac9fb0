"""Review figures for every mix of city, category and year, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.categories import category_pieces
from ratelens.functions.dates import year_text
from ratelens.operators.common import one_per_key, salted_join


def dashboard_cube(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``city, category, year, reviews, reviewers, avg_stars``; null in one of the first three means all.

    A review counts once in each row, however many categories its business lists: it meets each
    different category once, and once more the row for all of them. Totals are first formed per
    user, so that reviewers are counted without gathering their ids in one task.
    """
    pieces = F.array_distinct(category_pieces(F.col("categories")))
    pieces = F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit("unknown")))
    places = one_per_key(businesses, "business_id", ["business_id", "city", "categories"]).select(
        "business_id",
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        F.concat(F.array(F.lit(None).cast("string")), pieces).alias("categories"),
    )
    written = one_per_key(reviews, "review_id", ["business_id", "user_id", "date", "stars"])
    written = written.withColumn("year", year_text(F.col("date"))).drop("date")
    cells = salted_join(written, places, "business_id", salt_by=["review_id"]).withColumn("category", F.explode("categories"))
    city, year, rest = F.col("city"), F.col("year"), [F.col("category"), F.col("user_id")]
    per_user = cells.groupingSets([[city, year, *rest], [city, *rest], [year, *rest], rest], city, year, *rest).agg(
        F.count("*").alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars")
    )
    return per_user.groupBy("city", "category", "year").agg(
        F.sum("n").alias("reviews"),
        F.count("user_id").alias("reviewers"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"),
    )
