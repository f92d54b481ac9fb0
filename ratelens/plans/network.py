"""Jobs that look at reviewers and businesses together, over many passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import effects, influence
from ratelens.sources.tables import Tables


def fair_business_ratings(spark: SparkSession, base_dir: str, penalty: float = 5.0) -> DataFrame:
    """Business ratings freed from the leniency or harshness of their reviewers."""
    t = Tables(spark, base_dir)
    return effects.fair_business_ratings(t.businesses, t.reviews, penalty)


def reviewer_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reviewer's place in the friend network."""
    return influence.reviewer_influence(Tables(spark, base_dir).users)
