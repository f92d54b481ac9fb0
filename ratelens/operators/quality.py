"""Data-quality reports: broken references, idle entities and re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.dates import calendar_day
from ratelens.operators.common import one_per_key


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; re-delivered rows are exact copies, so any one is kept.

    ``distinct`` over the whole row is a hash aggregate with map-side de-duplication.
    """
    return reviews.distinct()


def reference_integrity_report(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame, checkins: DataFrame
) -> DataFrame:
    """One row per check with its number of violations.

    Facts are counted per key before meeting a dimension: reviews per business id, reviews
    per (user id, date prefix), check-in rows per business id. Every join therefore runs
    on small, already-aggregated rows, and a business holding a tenth of all reviews is one
    row, not a skewed partition. Each check is a one-row aggregate; the rows are unioned.
    """
    business_ids = one_per_key(businesses, "business_id", ["business_id"]).withColumn(
        "has_business", F.lit(True)
    )
    people = one_per_key(users, "user_id", ["user_id", "yelping_since"]).withColumn(
        "has_user", F.lit(True)
    )
    per_business = reviews.groupBy("business_id").agg(F.count("*").alias("n"))
    per_user_day = reviews.groupBy("user_id", F.substring("date", 1, 10).alias("day")).agg(
        F.count("*").alias("n")
    )
    per_checkin_business = checkins.groupBy("business_id").agg(F.count("*").alias("n"))

    def check(name: str, df: DataFrame, violations) -> DataFrame:
        return df.agg(F.coalesce(violations, F.lit(0)).cast("long").alias("violations")).select(
            F.lit(name).alias("check"), "violations"
        )

    user_days = per_user_day.join(people, "user_id", "left")
    before_join = calendar_day(F.col("day")) < calendar_day(F.col("yelping_since"))
    return (
        check(
            "review_without_business",
            per_business.join(business_ids, "business_id", "left_anti"),
            F.sum("n"),
        )
        .unionByName(check("review_without_user", user_days.filter(F.col("has_user").isNull()), F.sum("n")))
        .unionByName(
            check(
                "business_without_review",
                business_ids.join(per_business, "business_id", "left_anti"),
                F.count("*"),
            )
        )
        .unionByName(
            check(
                "user_without_review",
                people.join(per_user_day.filter(F.col("user_id").isNotNull()), "user_id", "left_anti"),
                F.count("*"),
            )
        )
        .unionByName(
            check(
                "checkin_without_business",
                per_checkin_business.join(business_ids, "business_id", "left_anti"),
                F.sum("n"),
            )
        )
        .unionByName(
            check(
                "review_before_join",
                user_days.filter(F.col("has_user") & F.coalesce(before_join, F.lit(False))),
                F.sum("n"),
            )
        )
    )
