"""Hand-derived answers on a handful of invented businesses, reviews, users and check-ins.

The records are made up for the test. They include a business listed twice, a missing
city, null and empty hours, an overnight range, JSON-free category orders that differ only
in order, an orphan review, an unrated review, a review without text, an idle user and
check-in text with a trailing comma, an empty value and a date-only visit.
"""

from __future__ import annotations

import pytest

from ratelens.plans import (
    categories,
    checkins,
    distribution,
    sentiment,
    users,
)
from tests.tables import write_tables

BUSINESSES = [
    {"business_id": "b1", "name": "Cafe, One", "city": "Alton", "state": "AA", "stars": 4.5,
     "categories": "Food, Cafes", "hours": {"Monday": "8:0-18:30", "Tuesday": "8:0-18:0"}},
    {"business_id": "b2", "name": "Night Bar", "city": "Alton", "state": "AA", "stars": 3.75,
     "categories": "Cafes, Food", "hours": {"Friday": "18:0-2:0", "Saturday": "0:0-0:0", "Sunday": "closed"}},
    {"business_id": "b3", "name": "Quiet Shop", "city": "Brook", "state": "BB", "stars": 5.0,
     "categories": None, "hours": {}},
    {"business_id": "b4", "name": "No City", "stars": 3.2, "categories": "Bars", "hours": None},
]
# b1 is delivered twice as an exact copy.
BUSINESSES = BUSINESSES + [dict(BUSINESSES[0])]

REVIEWS = [
    {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5.0, "date": "2016-03-09", "text": "Great food, love it"},
    {"review_id": "r2", "user_id": "u1", "business_id": "b1", "stars": 4.0, "date": "2016-07-01", "text": "not good"},
    {"review_id": "r3", "user_id": "u2", "business_id": "b2", "stars": 1.0, "date": "2017-01-05", "text": "BAD bad goodness"},
    {"review_id": "r4", "user_id": "u9", "business_id": "b9", "stars": 5.0, "date": "2018-02-02", "text": "amazing"},
    {"review_id": "r5", "user_id": "u2", "business_id": "b4", "stars": 2.5, "date": "2015-05-05"},
    {"review_id": "r6", "user_id": "u1", "business_id": "b2", "date": "2017-08-08", "text": "awful"},
]

USERS = [
    {"user_id": "u1", "name": "Ann", "yelping_since": "2015-01-01", "compliment_hot": 2, "compliment_more": 1, "compliment_profile": 0},
    {"user_id": "u2", "yelping_since": "2016-06-01", "compliment_hot": 5},
    {"user_id": "u3", "name": "Cy", "yelping_since": "2014-02-02"},
]

CHECKINS = [
    {"business_id": "b1", "date": "2016-05-02 19:10:00, 2016-06-03 18:20:00, 2016-07-04 19:30:00"},
    {"business_id": "b2", "date": "2017-01-01 02:00:00,"},
    {"business_id": "b3", "date": ""},
    {"business_id": "b9", "date": "2018-01-01 19:00:00, 2018-01-02"},
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, businesses=BUSINESSES, reviews=REVIEWS, users=USERS, checkins=CHECKINS)


def rows(df, digits=4):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def rows_of(items):
    return sorted(items, key=repr)


def test_business_sentiment(spark, golden):
    assert rows(sentiment.business_sentiment(spark, golden)) == rows_of([
        ("b1", "Food, Cafes", 3), ("b2", "Cafes, Food", -3), ("b3", "unknown", 0),
        ("b4", "Bars", 0), ("b9", "unknown", 1)])


def test_category_sentiment(spark, golden):
    assert rows(sentiment.category_sentiment(spark, golden)) == rows_of(
        [("Cafes, Food", 0), ("Bars", 0), ("unknown", 1)])


def test_city_category_ratings(spark, golden):
    assert rows(categories.city_category_ratings(spark, golden)) == rows_of([
        ("Alton", "Cafes", 3.3333, 3), ("Alton", "Food", 3.3333, 3), ("Unknown", "Bars", 2.5, 1)])
    assert rows(categories.city_category_ratings_semicolon(spark, golden)) == rows_of([
        ("Alton", "Food, Cafes", 4.5, 2), ("Alton", "Cafes, Food", 1.0, 1), ("Unknown", "Bars", 2.5, 1)])


def test_top_category_keeps_ties(spark, golden):
    assert rows(categories.top_category_per_city(spark, golden)) == rows_of([
        ("Alton", "Cafes", 3.3333, 3), ("Alton", "Food", 3.3333, 3), ("Unknown", "Bars", 2.5, 1)])


def test_checkins_by_star_range(spark, golden):
    assert rows(checkins.checkins_by_star_range(spark, golden)) == rows_of([
        ("3.0 - 3.5", 3.0, 0, 1), ("4.0 - 4.5", 4.0, 1, 1), ("4.5 - 5.0", 4.5, 3, 1), ("5.0 - 5.5", 5.0, 1, 1)])


def test_checkins_by_hour_and_peak(spark, golden):
    assert rows(checkins.checkins_by_hour(spark, golden)) == rows_of([("02", 1), ("18", 1), ("19", 3)])
    assert rows(checkins.peak_hour(spark, golden)) == [("19", 3)]


def test_rating_distribution(spark, golden):
    assert rows(distribution.rating_distribution(spark, golden)) == rows_of([
        ("b1", "Cafe  One", 0, 0, 0, 1, 1), ("b2", "Night Bar", 1, 0, 0, 0, 0),
        ("b3", "Quiet Shop", 0, 0, 0, 0, 0), ("b4", "No City", 0, 1, 0, 0, 0),
        ("b9", "UNKNOWN", 0, 0, 0, 0, 1)])


def test_polarization_histogram(spark, golden):
    assert rows(distribution.polarization_histogram(spark, golden)) == rows_of([(0.0, 1), (0.5, 1), (1.0, 2)])


def test_user_engagement_and_totals(spark, golden):
    assert rows(users.user_engagement(spark, golden)) == rows_of([
        ("u1", "Ann", 3, 2, 1, 0), ("u2", "unknown", 2, 5, 0, 0), ("u3", "Cy", 0, 0, 0, 0)])
    assert rows(users.engagement_totals(spark, golden)) == [(3, 5, 1.6667)]


def test_user_year_history(spark, golden):
    assert rows(users.user_year_history(spark, golden)) == rows_of([
        ("u1", "2016", "2015-01-01", 2, 4.5, 13.5), ("u1", "2017", "2015-01-01", 1, 0.0, 5.0),
        ("u2", "2015", "2016-06-01", 1, 2.5, 0.0), ("u2", "2017", "2016-06-01", 1, 1.0, 16.0),
        ("u9", "2018", "", 1, 5.0, 7.0)])


def test_tenure_trends(spark, golden):
    assert rows(users.rating_by_tenure(spark, golden)) == rows_of([(1, 2.75, 2), (2, 0.0, 1)])
    assert rows(users.length_by_tenure(spark, golden)) == rows_of([(1, 14.75, 2), (2, 5.0, 1)])
    assert rows(users.length_by_tenure_first_clause(spark, golden)) == rows_of([(1, 12.5, 2), (2, 5.0, 1)])


def test_cities_without_rated_categories_have_a_row(spark, golden):
    winners = rows(categories.top_category_per_city(spark, golden))
    assert rows(categories.all_cities_top_category(spark, golden)) == rows_of([*winners, ("Brook", None, None, None)])


def test_reviewer_retention(spark, golden):
    assert rows(users.reviewer_retention(spark, golden)) == rows_of([
        (2015, 2016, 1, 1, 1.0), (2015, 2017, 1, 0, 0.0), (2016, 2015, 1, 0, 0.0), (2016, 2017, 1, 0, 0.0)])
