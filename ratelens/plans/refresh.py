"""The nightly job: fold the raw feed into the stored tables and recompute the markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import markets
from ratelens.operators.refresh import refresh_tables
from ratelens.sources.storage import new_output_dir
from ratelens.sources.tables import Tables


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market summary over the stored tables after the raw feed is merged into a new copy."""
    t = refresh_tables(Tables(spark, base_dir), new_output_dir(spark, "refreshed_tables"))
    return markets.market_summary(markets.business_activity(t.businesses, t.reviews, t.checkins))
