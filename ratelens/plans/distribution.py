"""Rating-distribution jobs: which businesses are loved, and how polarised are they?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import distribution as d
from ratelens.sources.results import publish_packed
from ratelens.sources.storage import new_output_dir
from ratelens.sources.tables import Tables
from ratelens.sources.text_layouts import read_packed, write_packed

PACKED_VALUES = ["business_name", *d.COUNT_COLUMNS]
PACKED_TYPES = [("business_name", "string")] + [(c, "bigint") for c in d.COUNT_COLUMNS]


def _distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return d.rating_distribution(t.businesses, t.reviews)


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star counts per business, also written as packed ``id<TAB>name,c1..c5`` lines."""
    return publish_packed(
        _distribution(spark, base_dir), "rating_distribution", "business_id", PACKED_VALUES
    )


def top_five_star_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 businesses with the most five-star reviews."""
    return d.top_five_star_count(_distribution(spark, base_dir))


def top_five_star_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 businesses with the highest five-star share (at least 100 reviews)."""
    return d.top_five_star_ratio(_distribution(spark, base_dir))


def polarization_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses per tenth of one-star plus five-star share."""
    return d.polarization_histogram(_distribution(spark, base_dir))


def packed_result_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the distribution as packed text to a new folder and read it back typed."""
    folder = new_output_dir(spark, "rating_distribution_packed")
    write_packed(_distribution(spark, base_dir), folder, "business_id", PACKED_VALUES)
    return read_packed(spark, folder, "business_id", PACKED_TYPES)
