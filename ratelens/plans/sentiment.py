"""Sentiment jobs: which category combinations get the best and worst wording?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import sentiment as s
from ratelens.sources.results import publish_labelled
from ratelens.sources.storage import new_output_dir
from ratelens.sources.tables import Tables
from ratelens.sources.text_layouts import read_labelled, write_labelled


def _business_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return s.business_sentiment(t.businesses, t.reviews)


def review_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-list sentiment score of each distinct review."""
    return s.review_sentiment_scores(Tables(spark, base_dir).reviews)


def business_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-business sentiment, also written as labelled text lines."""
    return publish_labelled(_business_sentiment(spark, base_dir), "business_sentiment")


def category_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sentiment per canonical category combination."""
    return s.category_sentiment(_business_sentiment(spark, base_dir))


def best_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 category combinations with the highest total sentiment."""
    return s.best_categories(s.category_sentiment(_business_sentiment(spark, base_dir)))


def worst_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 category combinations with the lowest total sentiment."""
    return s.worst_categories(s.category_sentiment(_business_sentiment(spark, base_dir)))


def canonical_category_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business's category list in canonical order."""
    return s.canonical_category_sets(Tables(spark, base_dir).businesses)


def labelled_sentiment_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write per-business sentiment as labelled lines to a new folder and read it back."""
    folder = new_output_dir(spark, "business_sentiment_labelled")
    write_labelled(_business_sentiment(spark, base_dir), folder)
    return read_labelled(spark, folder)


def sentiment_by_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment and positive share per whole-star level."""
    return s.sentiment_by_star(Tables(spark, base_dir).reviews)


def tenure_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review sentiment by the reviewer's years on the site."""
    t = Tables(spark, base_dir)
    return s.tenure_sentiment(t.users, t.reviews)
