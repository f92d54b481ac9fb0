"""Exact round trips of the text layouts, with awkward values, and refusal to overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from ratelens.sources.text_layouts import (
    read_labelled,
    read_packed,
    read_tsv,
    write_labelled,
    write_packed,
    write_tsv,
)

ENGAGEMENT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

# Made-up names with separators, quotes, pipes, accents, padding and empties.
AWKWARD = [
    ("u1", "Ann", 3, 1.5),
    ("u2", None, 0, None),
    ("u3", "", 7, -0.1),
    ("u4", 'Jo "JJ" | Smith, Jr.', 12, 1e-9),
    ("u5", "  padded  ", 1, 3.3333333333333335),
    ("u6", "Zoë \\ back\\slash", 2, 0.0),
    ("u7", "\\N", 2, 0.0),
    ("u8", "tab\tline\r\nbreak \\t \\\\n \\", 2, 0.0),
]


def test_tsv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(AWKWARD, ENGAGEMENT)
    path = os.path.join(scratch, "tsv")
    write_tsv(df, path)
    back = read_tsv(spark, path, ENGAGEMENT)
    assert sorted(back.collect()) == sorted(df.collect())


def test_tsv_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame(AWKWARD, ENGAGEMENT)
    path = os.path.join(scratch, "tsv")
    write_tsv(df, path)
    with pytest.raises(Exception):
        write_tsv(df, path)


def test_packed_round_trip(spark, scratch):
    rows = [("b1", "Cafe  One", 0, 0, 0, 1, 1), (None, "UNKNOWN", 1, 2, 3, 4, 5), ("", "É | x", 0, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "business_id string, business_name string, c1 long, c2 long, c3 long, c4 long, c5 long")
    path = os.path.join(scratch, "packed")
    write_packed(df, path, "business_id", ["business_name", "c1", "c2", "c3", "c4", "c5"])
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert "b1\tCafe  One,0,0,0,1,1" in lines
    back = read_packed(spark, path, "business_id", [("business_name", "string")] + [(f"c{i}", "bigint") for i in range(1, 6)])
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_packed_with_two_key_columns(spark, scratch):
    # Made-up markets; one city name holds a comma, one value reads like the null mark.
    rows = [("Reno", "NV", 5), ("St. Mary, North", "PA", 7), ("\\N", None, 1)]
    df = spark.createDataFrame(rows, "city string, state string, reviews long")
    path = os.path.join(scratch, "markets")
    write_packed(df, path, ["city", "state"], ["reviews"])
    assert "Reno,NV\t5" in [r[0] for r in spark.read.text(path).collect()]
    back = read_packed(spark, path, ["city", "state"], [("reviews", "bigint")])
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_labelled_round_trip_and_bad_lines(spark, scratch):
    rows = [("b1", "Food, Cafes", 3), ("b2", "A | Sentiment: 5 | B", -3), ("unknown", "unknown", 0)]
    df = spark.createDataFrame(rows, "business_id string, categories string, sentiment long")
    path = os.path.join(scratch, "labelled")
    write_labelled(df, path)
    assert "b1\tCategories: Food, Cafes | Sentiment: 3" in [r[0] for r in spark.read.text(path).collect()]
    back = read_labelled(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    junk = os.path.join(scratch, "junk")
    spark.createDataFrame([("no tab here",), ("x\tCategories: y | Sentiment: z",)], "value string").write.text(junk)
    assert [tuple(r) for r in read_labelled(spark, junk).collect()] == [("unknown", "unknown", 0)] * 2


def test_split_lines_by_position(spark, scratch):
    path = os.path.join(scratch, "lines")
    lines = ["4.0 - 4.5\t3", "5.0 - 5.5\t", "bad line", "3.0 - 3.5\tx", "a\tb\tc"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    from ratelens.sources.text_layouts import read_split_lines

    got = read_split_lines(spark, path, [("star_range", "string"), ("n", "bigint")], {"n": 0})
    assert sorted(tuple(r) for r in got.collect()) == [("3.0 - 3.5", 0), ("4.0 - 4.5", 3), ("5.0 - 5.5", 0)]


def test_sql_over_result_tables(spark):
    from ratelens.sources.sql import sql_over

    markets = spark.createDataFrame([("A", 150), ("B", 90)], "city string, total_reviews long")
    got = sql_over(
        spark,
        "WITH big AS (SELECT * FROM m WHERE total_reviews > 100) SELECT city FROM big",
        m=markets,
    )
    assert [r.city for r in got.collect()] == ["A"]
