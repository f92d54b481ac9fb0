"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratelens.functions import checkins as ck
from ratelens.functions.categories import canonical_categories, category_pieces
from ratelens.functions.hours import parsed_days, weekly_hours
from ratelens.functions.ratings import half_up_ratio, star_range
from ratelens.functions.sentiment import sentiment_score


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sentiment_examples(spark):
    texts = ["GOOD food, love it", "not good", "goodness", "good_x", "Bad bad", None, "", "égood!",
             "worst.WORST", "I love-love-LOVE it", "amazing\ngreat\tterrible"]
    assert one_col(spark, texts, "string", sentiment_score) == [2, 1, 0, 0, -2, 0, 0, 1, -2, 3, 1]


def test_weekly_hours_signed_and_wrapped(spark):
    df = spark.createDataFrame(
        [({"Monday": "8:0-18:30"},), ({"Friday": "18:0-2:0"},), ({"Saturday": "0:0-0:0"},),
         ({"Sunday": "closed", "monday": "9-17", "x": "", "y": "7:0-", "z": "9:00-17:00-18:00"},),
         ({},), (None,), ({"a": "9:15:30-17:45"},)],
        "h map<string,string>",
    )
    got = df.select(
        weekly_hours(F.col("h")).alias("signed"),
        weekly_hours(F.col("h"), wrap_overnight=True).alias("wrapped"),
        parsed_days(F.col("h")).alias("days"),
    ).collect()
    assert [r.signed for r in got] == [10.5, -16.0, 0.0, 0.0, 0.0, None, 8.5]
    assert [r.wrapped for r in got] == [10.5, 8.0, 24.0, 0.0, 0.0, None, 8.5]
    assert [r.days for r in got][:5] == [1, 1, 1, 0, 0]


def test_star_range_rounds_to_nearest_half(spark):
    got = one_col(spark, [3.75, 5.0, 1.0, 3.2, 4.25, 0.0], "double", star_range)
    assert got == ["4.0 - 4.5", "5.0 - 5.5", "1.0 - 1.5", "3.0 - 3.5", "4.5 - 5.0", "0.0 - 0.5"]


def test_checkin_counts(spark):
    dates = [None, "", ",", ",,", "a,b,", "2016-01-01 10:00:00, 2016-01-02", " , x", "a,,b"]
    assert one_col(spark, dates, "string", ck.token_count) == [0, 1, 0, 0, 2, 2, 2, 3]
    assert one_col(spark, dates, "string", ck.visit_count) == [0, 0, 0, 0, 2, 2, 1, 2]
    assert one_col(spark, dates, "string", ck.record_count) == [0, 0, 0, 0, 1, 1, 0, 1]


def test_visit_hour_and_time(spark):
    pieces = [" 2016-05-02 19:10:00", "2018-01-02", "", "2017-01-01 02:00:00 ", "2017-02-30 10:00:00",
              "2017-01-01 7:5:1"]
    assert one_col(spark, pieces, "string", ck.visit_hour) == ["19", None, None, "02", "10", "7"]
    times = one_col(spark, pieces, "string", ck.visit_time)
    assert [t.isoformat() if t else None for t in times] == [
        "2016-05-02T19:10:00", None, None, "2017-01-01T02:00:00", None, None]


def test_category_pieces(spark):
    cats = ["Food, Cafes", "Cafes; Food ;", '["Bars", "Pubs", " "]', None, "", "  ", "A, A, a",
            "Food ,  Burgers , , Food , "]
    got = one_col(spark, cats, "string", category_pieces)
    assert got == [["Food", "Cafes"], ["Cafes", "Food"], ["Bars", "Pubs"], [], [], [],
                   ["A", "A", "a"], ["Food", "Burgers", "Food"]]
    semi = one_col(spark, ["Food, Cafes", "Food; Cafes"], "string", lambda c: category_pieces(c, ";"))
    assert semi == [["Food, Cafes"], ["Food", "Cafes"]]


def test_canonical_categories(spark):
    cats = [" Food ,Cafes", '["Bars", "Pubs"]', None, "", "b, A, a, B", "x, , y"]
    assert one_col(spark, cats, "string", canonical_categories) == [
        "Cafes, Food", "Bars, Pubs", None, "", "A, B, a, b", ", x, y"]


@pytest.mark.parametrize(
    "num,den,unit,expected",
    [(41, 40, 1, 1.03), (1025, 1000, 1, 1.03), (100, 3, 1, 33.33), (200, 3, 1, 66.67),
     (0, 5, 1, 0.0), (5, 0, 1, 0.0), (-41, 40, 1, -1.03), (135, 4, 10, 3.38), (1350, 3, 100, 4.5)],
)
def test_half_up_ratio(spark, num, den, unit, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(half_up_ratio(F.col("n"), F.col("d"), unit)).first()[0] == expected
