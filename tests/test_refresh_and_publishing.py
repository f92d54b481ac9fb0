"""Merging a feed into stored tables and publishing results as text, on rows made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from ratelens.operators.markets import business_activity, market_summary
from ratelens.operators.refresh import refresh_tables
from ratelens.sources.exchange import LabelledLayout, Layout, publish_all
from ratelens.sources.tables import Tables
from tests.tables import write_tables

FEED = [
    ("business.json", {"business_id": "b1", "name": "Old line", "city": "Wrong"}),
    # Filed with the reviews, but its keys are those of a business; null city replaces the stored one.
    ("review.json", {"business_id": "b2", "name": "Moved", "city": None, "latitude": "1.5", "is_open": 1}),
    ("business.json", {"business_id": "b1", "name": "New", "city": "Town", "state": "TT", "categories": ["A"]}),
    ("review.json", {"review_id": "r1", "business_id": "b3", "stars": "2"}),
    ("review.json", {"review_id": "", "business_id": "b3", "stars": 5}),
    ("review.json", {"review_id": 7, "business_id": "b3", "stars": 5}),
    ("checkin.json", {"business_id": "b3", "date": "2020-01-01 10:00:00, 2020-01-02 10:00:00"}),
    ("user.json", {"user_id": "u1", "business_id": "b1"}),
    ("business.json", "  "),
    ("business.json", '{"business_id": "b3"'),
]


@pytest.fixture()
def stored(spark, scratch) -> Tables:
    lines = [
        {"line_id": i, "file": file, "line": line if isinstance(line, str) else json.dumps(line)}
        for i, (file, line) in enumerate(FEED)
    ]
    businesses = [{"business_id": b, "name": b, "city": "City", "state": "CC"} for b in ("b1", "b2", "b3", "b3")]
    reviews = [{"review_id": r, "business_id": "b1", "stars": 5.0} for r in ("r1", "r2", "r2")]
    checkins = [{"business_id": "b3", "date": "2020-01-01 10:00:00"}] * 2
    folder = write_tables(
        spark, f"{scratch}/stored", businesses=businesses, reviews=reviews, checkins=checkins, feed_lines=lines
    )
    return Tables(spark, folder)


def test_newest_lines_replace_stored_rows(spark, stored, scratch):
    before = [sorted(map(str, t.collect())) for t in (stored.businesses, stored.reviews, stored.checkins)]
    fresh = refresh_tables(stored, f"{scratch}/fresh")
    businesses = {r["business_id"]: r for r in fresh.businesses.collect()}
    assert fresh.businesses.count() == 3
    assert (businesses["b1"]["name"], businesses["b1"]["categories"]) == ("New", '["A"]')
    assert (businesses["b2"]["city"], businesses["b2"]["latitude"], businesses["b2"]["is_open"]) == (None, 1.5, 1)
    reviews = sorted((r["review_id"], r["business_id"], r["stars"]) for r in fresh.reviews.collect())
    assert reviews == [("r1", "b3", 2.0), ("r2", "b1", 5.0)]
    markets = market_summary(business_activity(fresh.businesses, fresh.reviews, fresh.checkins)).collect()
    assert sorted(map(tuple, markets)) == [("City", "CC", 1, 1, 2.0, 4), ("Town", "TT", 1, 1, 5.0, 0)]
    damaged = spark.read.parquet(f"{scratch}/fresh/quarantine").collect()
    assert sorted((r["line_id"], r["reason"]) for r in damaged) == [(8, "blank"), (9, "not_object")]
    after = [sorted(map(str, t.collect())) for t in (stored.businesses, stored.reviews, stored.checkins)]
    assert before == after


TRICKY = [None, "", "a,b", "a\tb", "a\nb\r", '"', "\\", "\\N", "\\c,\\t", "x | Sentiment: 3", "\u0085"]


def test_published_results_read_back_whole(spark, scratch):
    rows = [(a, b, 0.1 * i, i if i % 3 else None) for i, a in enumerate(TRICKY) for b in (*TRICKY, "")]
    table = spark.createDataFrame(rows, "city string, state string, avg double, total_checkins long")
    labelled = table.selectExpr("city business_id", "state categories", "cast(avg as long) sentiment")
    results = {
        "tabs": (table, Layout()),
        "packed": (table, Layout(keys=("city", "state"))),
        "labelled": (labelled, LabelledLayout()),
        "none": (table.limit(0), Layout()),
    }
    report = publish_all(results, f"{scratch}/out")
    n = len(rows)
    assert sorted(map(tuple, report.collect())) == [("labelled", n, n, 0), ("none", 0, 0, 0), ("packed", n, n, 0), ("tabs", n, n, 0)]
    with pytest.raises(AnalysisException):
        publish_all(results, f"{scratch}/out")


def test_short_lines_lack_a_count_and_others_are_set_aside(spark, scratch):
    spark.createDataFrame([("a,b\t1,2",), ("a,b\t1",), ("a,b",), ("a,b\t1,2,3",)], "value string").write.text(f"{scratch}/t")
    schema = spark.createDataFrame([], "city string, state string, n long, total_checkins long").schema
    rows, rejected = Layout(keys=("city", "state")).read(spark, f"{scratch}/t", schema)
    assert sorted(map(tuple, rows.collect())) == [("a", "b", 1, 0), ("a", "b", 1, 2)]
    assert sorted(r["line"] for r in rejected.collect()) == ["a,b", "a,b\t1,2,3"]
