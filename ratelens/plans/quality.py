"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import quality as q
from ratelens.sources.results import publish_table
from ratelens.sources.tables import Tables


def reference_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of broken references and idle entities per check."""
    t = Tables(spark, base_dir)
    return q.reference_integrity_report(t.businesses, t.reviews, t.users, t.checkins)


def distinct_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-delivered review rows removed; the table is written to a new folder."""
    return publish_table(q.distinct_reviews(Tables(spark, base_dir).reviews), "distinct_reviews")
