"""Keywords, cube, visits and recommendations on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratelens.operators import competitors
from ratelens.operators.competitors import local_competitors
from ratelens.operators.cube import dashboard_cube
from ratelens.operators.keywords import category_keywords
from ratelens.operators.recommendations import business_recommendations, rating_errors
from ratelens.operators.visits import daily_visits, forecast_errors, review_impact_on_visits, visit_forecast


def test_keywords_are_the_words_a_category_has_in_excess(spark):
    businesses = spark.createDataFrame(
        [("a", "Bars, Bars"), ("a", "Bars, Bars"), ("b", "Cafes"), ("c", None)], "business_id string, categories string"
    )
    texts = [
        ("1", "a", "Beer, BEER and ale"), ("1", "a", "Beer, BEER and ale"), ("2", "a", "beer"), ("3", "b", "cake and tea"),
        ("4", "b", "tea"), ("5", "c", "beer"), ("6", "a", "!?"), ("7", "a", None), ("8", None, "beer"),
    ]
    reviews = spark.createDataFrame(texts, "review_id string, business_id string, text string")
    found = sorted(map(tuple, category_keywords(businesses, reviews).collect()))
    assert found == [
        ("Bars", 1, "beer", 2, 1.0), ("Bars", 2, "ale", 1, 0.5), ("Cafes", 1, "tea", 2, 1.0), ("Cafes", 2, "cake", 1, 0.5),
    ]
    assert {r["word"] for r in category_keywords(businesses, reviews, 1).collect()} == {"beer", "tea"}
    assert not category_keywords(businesses, reviews.limit(0)).count()


def test_cube_counts_a_review_once_in_every_row(spark):
    businesses = spark.createDataFrame(
        [("a", "Rome", "Bars, Cafes, Bars"), ("b", None, None)], "business_id string, city string, categories string"
    )
    rows = [
        ("1", "a", "u", "2020-01-01", 4.0), ("1", "a", "u", "2020-01-01", 4.0), ("2", "a", "u", "2021-01-01", 1.0),
        ("3", "b", None, None, None), ("4", "gone", "v", "2020-01-01", 5.0),
    ]
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, user_id string, date string, stars double")
    found = {tuple(r[:3]): tuple(r[3:]) for r in dashboard_cube(businesses, reviews).collect()}
    assert found[None, None, None] == (3, 1, 2.5)
    assert found["Rome", None, None] == found[None, "Bars", None] == found["Rome", "Cafes", None] == (2, 1, 2.5)
    assert found["Rome", None, "2021"] == found["Rome", "Bars", "2021"] == (1, 1, 1.0)
    assert found["Unknown", "unknown", ""] == found[None, None, ""] == (1, 0, None)
    assert len(found) == 3 * 3 + 2 * 2 + 4 + 3 + 3 + 2  # Rome, Unknown, then all cities by category
    assert not dashboard_cube(businesses, reviews.limit(0)).count()


def test_visits_before_and_after_a_review(spark):
    days = ["2020-01-01", "2020-01-08", "2020-01-09", "2020-01-09", "2020-01-10", "2020-01-12", "2020-01-13", "2020-01-31"]
    checkins = spark.createDataFrame(
        [("a", ", ".join(f"{d} 12:00:00" for d in days)), ("b", "2020-01-10 09:00:00")], "business_id string, date string"
    )
    rows = [
        ("1", "a", "2020-01-10 18:00:00", 4.5), ("1", "a", "2020-01-10 18:00:00", 4.5), ("2", "b", "2020-01-11", 4.0),
        ("3", "b", "2020-01-20", 2.0), ("4", "a", "2020-01-02", 5.0), ("5", "a", "2020-01-30", 5.0), ("6", "a", "2020-02-31", 5.0),
        ("7", "c", "2020-01-10", 5.0), ("8", "a", None, 5.0), ("9", "a", "2020-01-10", None), ("10", "a", "2020-01-10", 0.5),
    ]
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, date string, stars double")
    found = sorted(map(tuple, review_impact_on_visits(reviews, checkins, 2).collect()))
    assert found == [(2, 1, 0, 0, None), (4, 2, 4, 1, -0.75)]
    assert not review_impact_on_visits(reviews, checkins.limit(0)).count()


def test_forecasts_follow_each_business_and_its_weekdays(spark):
    draw = random.Random(3)
    rates = {"busy": 6, "quiet": 1, "mondays": 0}
    start, visits = dt.date(2021, 1, 4), defaultdict(list)
    for day in (start + dt.timedelta(i) for i in range(280)):
        for business, rate in rates.items():
            n = draw.randrange(2 * rate + 1) if rate else 7 * (day.weekday() == 0)
            visits[business] += [f"{day} 10:00:00"] * n
    visits["busy"].append(f"{start + dt.timedelta(279)} 11:00:00")
    checkins = spark.createDataFrame([(b, ", ".join(v)) for b, v in visits.items()], "business_id string, date string")
    found = defaultdict(dict)
    for business, day, expected in visit_forecast(checkins, 14).collect():
        found[business][day] = expected
    ahead = [start + dt.timedelta(280 + i) for i in range(14)]
    assert all(sorted(found[b]) == ahead for b in rates) and len(found) == 3
    assert sum(found["busy"].values()) / 14 == pytest.approx(6, rel=0.15)
    assert sum(found["quiet"].values()) / 14 == pytest.approx(1, rel=0.3)
    mondays = [e for day, e in found["mondays"].items() if day.weekday() == 0]
    assert min(mondays) > 5 and min(min(f.values()) for f in found.values()) >= 0
    errors = forecast_errors(daily_visits(checkins), ahead[0] - dt.timedelta(1), 14).first()
    assert min(errors[1:]) < errors["naive"]
    one = spark.createDataFrame([("a", "2021-01-01 10:00:00")], checkins.schema)
    assert visit_forecast(one).count() == 28 and not visit_forecast(one.limit(0)).count()


def test_recommendations_follow_taste(spark):
    draw = random.Random(1)
    shops = [f"b{i:02}" for i in range(60)]  # one half of the users loves even shops, the other half odd ones
    rows = []
    for user in range(80):
        for shop in draw.sample(range(60), 20):
            rows.append((f"r{len(rows)}", f"u{user}", shops[shop], 5.0 if shop % 2 == user % 2 else 1.0))
    rows += [(f"x{i}", "u0", shops[i], None) for i in range(55)]  # seen, not rated
    rows += [("y1", None, "b01", 5.0), ("y2", "u1", "gone", 5.0), ("y3", "only", "b01", None), rows[0]]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double")
    is_open = {shop: int(i % 10 > 1) for i, shop in enumerate(shops)}
    businesses = spark.createDataFrame([*is_open.items(), ("new", 1), ("b02", 1)], "business_id string, is_open int")

    result = [tuple(r) for r in business_recommendations(businesses, reviews).collect()]
    seen = {(u, b) for _, u, b, _ in rows}
    lists = defaultdict(list)
    for user, rank, business, score in sorted(result):
        assert is_open[business] and (user, business) not in seen and rank == len(lists[user]) + 1
        lists[user].append((business, score))
    assert len(lists) in (79, 80) and "only" not in lists
    for user, own in lists.items():
        left = sum(is_open[b] and (user, b) not in seen for b in shops)
        assert len({b for b, _ in own}) == len(own) == min(10, left)
        assert [s for _, s in own] == sorted((s for _, s in own), reverse=True)
    liked = [int(b[1:]) % 2 == int(u[1:]) % 2 for u, own in lists.items() if u != "u0" for b, _ in own]
    assert sum(liked) > 0.95 * len(liked)
    assert sorted(map(tuple, business_recommendations(businesses, reviews.orderBy("stars").repartition(5)).collect())) == sorted(result)
    rated = reviews.filter("stars is not null and user_id is not null").drop("review_id")
    errors = rating_errors(rated).first()
    assert errors["model_error"] < errors["mean_error"] / 2
    assert not business_recommendations(businesses, reviews.limit(0)).count()


def test_rivals_are_the_nearest_on_the_globe(spark):
    draw = random.Random(2)
    spots = [(90.0, 10.0), (-89.9, 170.0), (0.0, 179.999), (0.0, -179.999), (41.9, 12.5)]
    spots += [(41.9 + draw.gauss(0, 0.01), 12.5 + draw.gauss(0, 0.01)) for _ in range(60)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(30)] + [(41.9, 12.5)] * 20
    rows = [(f"b{i:03}", 1, *spot, draw.choice(["Bars", "Cafes", "Bars; Cafes"])) for i, spot in enumerate(spots)]
    odd = [("x1", 0, 41.9, 12.5, "Bars"), ("x2", 1, 91.0, 12.5, "Bars"), ("x3", 1, math.nan, 12.5, "Bars"), ("x4", 1, 41.9, 12.5, None)]
    few = [("y1", 1, 1.0, 1.0, "Zoos"), ("y2", 1, -50.0, 100.0, "Zoos"), ("z", 1, 1.0, 1.0, "bars")]
    schema = "business_id string, is_open int, latitude double, longitude double, categories string"
    businesses = spark.createDataFrame([*rows, *odd, *few, rows[0]], schema)
    reviews = spark.createDataFrame([("y1", 4.0), ("y1", 4.0), ("y1", 1.0), ("y1", None)], "business_id string, stars double")

    def km(a, b):
        (lat, lon), (to_lat, to_lon) = (map(math.radians, spot) for spot in (a, b))
        h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    found = defaultdict(list)
    for r in sorted(map(tuple, local_competitors(businesses, reviews, 4).collect())):
        found[r[0]].append(r[1:])
    kinds = {r[0]: set(r[4].split("; ")) for r in [*rows, *few]}
    for business, _, *spot, _ in [*rows, *few]:
        near = sorted((km(spot, o[2:4]), o[0]) for o in [*rows, *few] if o[0] != business and kinds[o[0]] & kinds[business])[:4]
        assert [(rank, rival) for rank, rival, *_ in found[business]] == [(i + 1, rival) for i, (_, rival) in enumerate(near)]
        assert [r[2] for r in found[business]] == pytest.approx([d for d, _ in near], abs=1e-6)
    assert found["y2"][0][3:] == (3, 3.0) and found["y1"][0][3:] == (0, None) and not found["z"]


def test_rivals_in_a_dense_town_are_found_among_few(spark, monkeypatch):
    draw = random.Random(3)
    town = [(f"b{i:04}", 1, draw.uniform(41.8, 42.0), draw.uniform(12.4, 12.6), "Bars") for i in range(1500)]
    businesses = spark.createDataFrame(town, "business_id string, is_open int, latitude double, longitude double, categories string")
    reviews = spark.createDataFrame([], "business_id string, stars double")
    compared, distance = spark.sparkContext.accumulator(0), competitors._distance_km

    @F.udf("double")
    def counted(km):
        compared.add(1)
        return km

    monkeypatch.setattr(competitors, "_distance_km", lambda *ends: counted.asNondeterministic()(distance(*ends)))
    assert len(local_competitors(businesses, reviews).collect()) == 5 * len(town)
    assert compared.value < 100 * len(town)
