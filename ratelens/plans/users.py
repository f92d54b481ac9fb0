"""Reviewer jobs: engagement, tenure trends, cohorts and rating bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratelens.operators import users as u
from ratelens.sources.results import publish_tsv
from ratelens.sources.storage import new_output_dir
from ratelens.sources.tables import Tables
from ratelens.sources.text_layouts import read_tsv, write_tsv

ENGAGEMENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("compliment_hot", T.LongType()),
        T.StructField("compliment_more", T.LongType()),
        T.StructField("compliment_profile", T.LongType()),
    ]
)


def _engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return u.user_engagement(t.users, t.reviews)


def _history(spark: SparkSession, base_dir: str, length=u.full_length) -> DataFrame:
    t = Tables(spark, base_dir)
    return u.user_year_history(t.users, t.reviews, length)


def user_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: name, reviews written and compliments; also written as TSV."""
    return publish_tsv(_engagement(spark, base_dir), "user_engagement")


def engagement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, their reviews and mean reviews per user."""
    return u.engagement_totals(_engagement(spark, base_dir))


def top_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 users who wrote the most reviews."""
    return u.top_reviewers(_engagement(spark, base_dir))


def most_complimented(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 users with the most tracked compliments."""
    return u.most_complimented(_engagement(spark, base_dir))


def result_tsv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write user engagement as headerless TSV to a new folder, read it back typed."""
    folder = new_output_dir(spark, "user_engagement_tsv")
    write_tsv(_engagement(spark, base_dir), folder)
    return read_tsv(spark, folder, ENGAGEMENT_SCHEMA)


def user_year_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and review year: reviews, mean rating and length; also TSV."""
    return publish_tsv(_history(spark, base_dir), "user_year_history")


def rating_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and reviewers by years on the site."""
    return u.rating_by_tenure(_history(spark, base_dir))


def length_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review length and reviewers by years on the site."""
    return u.length_by_tenure(_history(spark, base_dir))


def length_by_tenure_first_clause(spark: SparkSession, base_dir: str) -> DataFrame:
    """As length_by_tenure, measuring text up to the first comma, quote or brace."""
    return u.length_by_tenure(_history(spark, base_dir, u.first_clause_length))


def reviewer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewers, reviews and mean rating per join year and review year."""
    t = Tables(spark, base_dir)
    return u.reviewer_cohorts(t.users, t.reviews)


def user_rating_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: rated reviews and mean deviation from business means."""
    t = Tables(spark, base_dir)
    return u.user_rating_bias(t.businesses, t.reviews)


def elite_rating_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: mean rating of elite-year reviewers against other reviewers."""
    t = Tables(spark, base_dir)
    return u.elite_rating_gap(t.businesses, t.reviews, t.users)


def reviewer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per join-year cohort and review year: active reviewers and the share returning next year."""
    t = Tables(spark, base_dir)
    return u.reviewer_retention(t.users, t.reviews)
