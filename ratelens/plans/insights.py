"""Jobs that compare, recommend and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import competitors, cube, keywords, recommendations, visits
from ratelens.sources.tables import Tables


def business_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Businesses that each reviewer has not been to and would probably like."""
    t = Tables(spark, base_dir)
    return recommendations.business_recommendations(t.businesses, t.reviews, k)


def category_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The words that set each category's reviews apart."""
    t = Tables(spark, base_dir)
    return keywords.category_keywords(t.businesses, t.reviews, k)


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, reviewers and mean rating for every mix of city, category and year."""
    t = Tables(spark, base_dir)
    return cube.dashboard_cube(t.businesses, t.reviews)


def local_competitors(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each open business's nearest rivals and how they are rated."""
    t = Tables(spark, base_dir)
    return competitors.local_competitors(t.businesses, t.reviews, k)


def review_impact_on_visits(spark: SparkSession, base_dir: str, window: int = 30) -> DataFrame:
    """Visits in the weeks before and after reviews of each rating."""
    t = Tables(spark, base_dir)
    return visits.review_impact_on_visits(t.reviews, t.checkins, window)


def visit_forecast(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """Expected visits of every business on each of the coming days."""
    return visits.visit_forecast(Tables(spark, base_dir).checkins, days)
