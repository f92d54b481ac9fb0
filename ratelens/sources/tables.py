"""Typed scans of the four entity tables and the raw feed.

Each table is one Parquet dataset named ``<base_dir>/<table>.parquet``. Scans use a fixed
schema (no inference) so column pruning and filter pushdown reach the Parquet reader; the
operators only ever select the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", T.MapType(T.StringType(), T.StringType())),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("yelping_since", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("elite", T.StringType()),
        T.StructField("friends", T.StringType()),
        T.StructField("fans", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("compliment_hot", T.LongType()),
        T.StructField("compliment_more", T.LongType()),
        T.StructField("compliment_profile", T.LongType()),
    ]
)

CHECKIN_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "users": USER_SCHEMA,
    "checkins": CHECKIN_SCHEMA,
    "feed_lines": FEED_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one entity table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The entity tables under one base folder, scanned lazily on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def businesses(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "businesses")

    @property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "reviews")

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "users")

    @property
    def checkins(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "checkins")

    @property
    def feed_lines(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "feed_lines")
