"""Category jobs: best category per city, polarisation and visits per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.functions.categories import SEMICOLON
from ratelens.operators import categories as c
from ratelens.sources.results import publish_tsv
from ratelens.sources.tables import Tables


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.city_category_ratings(t.businesses, t.reviews)


def business_category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per business and category it lists."""
    return c.business_category_pairs(Tables(spark, base_dir).businesses)


def city_category_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rated review once per category of its business, with the city; also TSV."""
    t = Tables(spark, base_dir)
    return publish_tsv(c.city_category_reviews(t.businesses, t.reviews), "city_category_reviews")


def city_category_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and review count per city and category; also written as TSV."""
    return publish_tsv(_ratings(spark, base_dir), "city_category_ratings")


def city_category_ratings_semicolon(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and category ratings with categories split on ';' only."""
    t = Tables(spark, base_dir)
    return c.city_category_ratings(t.businesses, t.reviews, sep=SEMICOLON)


def top_category_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-rated categories of each city, ties kept."""
    return c.top_category_per_city(_ratings(spark, base_dir))


def all_cities_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city with its best-rated categories; cities without any have a row of nulls."""
    winners = c.top_category_per_city(_ratings(spark, base_dir))
    return c.all_cities_top_category(Tables(spark, base_dir).businesses, winners)


def random_city_winners(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Ten seeded picks from the best categories per city."""
    return c.random_city_winners(c.top_category_per_city(_ratings(spark, base_dir)), seed=seed)


def category_polarization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: rated reviews and one-star / five-star shares."""
    t = Tables(spark, base_dir)
    return c.category_polarization(t.businesses, t.reviews)


def category_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: listing businesses, their visits and visits per business."""
    t = Tables(spark, base_dir)
    return c.category_checkins(t.businesses, t.checkins)


def category_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per category and year, and its change from the year before."""
    t = Tables(spark, base_dir)
    return c.category_rating_trend(t.businesses, t.reviews)


def category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of categories that share customers, with their lift over chance."""
    t = Tables(spark, base_dir)
    return c.category_affinity(t.businesses, t.reviews)
