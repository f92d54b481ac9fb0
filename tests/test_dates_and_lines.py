"""Dates that are no days, visits in skipped hours and lines that pretend to end, made up for the test."""

from __future__ import annotations

from ratelens.operators.checkins import checkin_events
from ratelens.operators.quality import reference_integrity_report
from ratelens.sources.feed import malformed_lines
from ratelens.sources.text_layouts import read_labelled, write_labelled


def test_visits_keep_their_local_time_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = checkin_events(spark.createDataFrame([("b", "2021-03-14 02:30:00")], "business_id string, date string"))
        assert row.selectExpr("cast(visit_time as string)", "hour").first() == ("2021-03-14 02:30:00", 2)
        assert dict(row.dtypes)["visit_time"] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_real_days_can_be_before_the_join_date(spark):
    joined = ["2020-01-02 00:00:00", "unknown", None, "2020-01-02"]
    users = spark.createDataFrame([(f"u{i}", day) for i, day in enumerate(joined)], "user_id string, yelping_since string")
    days = ["", None, "2020-01-01", "2020-13-01", "1999", "2020-01-02 10:00:00"]
    rows = [(f"u{i}", "b", day) for i in range(4) for day in days]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, date string")
    businesses = spark.createDataFrame([("b",)], "business_id string")
    report = reference_integrity_report(businesses, reviews, users, businesses)
    assert {r["check"]: r["violations"] for r in report.collect()}["review_before_join"] == 2


def test_text_after_the_object_makes_a_line_invalid(spark):
    line = '{"business_id":"b1"},"end of line"] junk'
    lines = spark.createDataFrame([(1, "business.json", line)], "line_id long, file string, line string")
    assert [r["reason"] for r in malformed_lines(lines).collect()] == ["not_object"]


def test_labelled_lines_keep_rare_line_separators(spark, scratch):
    rows = [("b\u0085", "Food\u0085,  Bars", 3), ("c", "\r\n", -1)]
    table = spark.createDataFrame(rows, "business_id string, categories string, sentiment long")
    write_labelled(table, f"{scratch}/lines")
    assert sorted(map(tuple, read_labelled(spark, f"{scratch}/lines").collect())) == sorted(rows)
