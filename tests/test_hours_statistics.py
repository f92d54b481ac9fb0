"""Statistics of weekly hours on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from ratelens.functions.checkins import visit_time
from ratelens.operators import users


def _activity(spark, rows, parts=1):
    df = spark.createDataFrame(rows, "business_id string, total_hours double, review_count long, avg_stars double")
    return df.repartition(parts)


def test_visits_with_sixty_seconds_are_no_visits(spark):
    df = spark.createDataFrame([("2016-12-31 23:59:60",), ("2016-12-31 23:59:59",)], "t string")
    assert df.select(visit_time(df.t).alias("v")).where("v is not null").count() == 1


def test_deviation_from_the_mean_of_each_business(spark):
    businesses = spark.createDataFrame([("b1",), ("b1",), ("b2",)], "business_id string")
    rows = [("u1", "b1", 5.0), ("u2", "b1", 3.0), ("u1", "b2", 2.0), ("u1", "gone", 1.0), (None, "b2", 5.0)]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    got = {r.user_id: (r.rated_reviews, r.mean_deviation) for r in users.user_rating_bias(businesses, reviews).collect()}
    assert got == {"u1": (2, 0.5), "u2": (1, -1.0)}


def test_the_last_year_has_no_retention_yet(spark):
    people = spark.createDataFrame([("u1", "2015-01-01"), ("u2", "2015-02-01")], "user_id string, yelping_since string")
    rows = [("u1", "2016-01-01"), ("u2", "2016-05-01"), ("u1", "2017-01-01")]
    reviews = spark.createDataFrame(rows, "user_id string, date string")
    got = {r.review_year: r.retention_rate for r in users.reviewer_retention(people, reviews).collect()}
    assert got == {2016: 0.5, 2017: None}
