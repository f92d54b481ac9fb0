"""Approximate-aggregate jobs and learned text models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import approx as a
from ratelens.operators import models
from ratelens.sources.tables import Tables


def approx_reviewers_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviewers per city from per-business HyperLogLog sketches."""
    t = Tables(spark, base_dir)
    return a.approx_reviewers_per_city(t.businesses, t.reviews)


def approx_review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and approximate median / 90th-percentile text length per whole-star level."""
    return a.approx_review_length_quantiles(Tables(spark, base_dir).reviews)


def approx_top_hot_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses drawing at least 1% of all reviews, with their review counts."""
    return a.hot_businesses(Tables(spark, base_dir).reviews)


def review_star_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out reviews with true and predicted whole-star level (naive Bayes)."""
    return models.review_star_model(Tables(spark, base_dir).reviews)


def review_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned per-word sentiment weights (smoothed log-odds)."""
    return models.word_sentiment_weights(Tables(spark, base_dir).reviews)
