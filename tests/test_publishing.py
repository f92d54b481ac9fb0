"""Published results: a fresh folder per run holding the table and its text layout."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from ratelens.sources.results import publish_labelled, publish_packed, publish_tsv
from ratelens.sources.storage import shared_dir
from ratelens.sources.text_layouts import read_labelled, read_packed, read_tsv


def _folder_of(spark, name: str) -> list[str]:
    root = shared_dir(spark).replace("file:", "")
    return sorted(glob.glob(os.path.join(root, "ratelens-results", f"{name}-*")))


def test_publish_tsv_writes_new_folder_each_run(spark):
    schema = T.StructType([T.StructField("hour", T.StringType()), T.StructField("checkin_count", T.LongType())])
    df = spark.createDataFrame([("19", 3), ("02", 1), (None, 0)], schema)
    before = _folder_of(spark, "publish_test_tsv")
    first = publish_tsv(df, "publish_test_tsv")
    second = publish_tsv(df, "publish_test_tsv")
    after = _folder_of(spark, "publish_test_tsv")
    assert len(after) == len(before) + 2
    assert sorted(first.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert sorted(second.collect(), key=repr) == sorted(df.collect(), key=repr)
    text = read_tsv(spark, os.path.join(after[-1], "text"), schema)
    assert sorted(text.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_publish_packed_and_labelled(spark):
    dist = spark.createDataFrame([("b1", "Cafe  One", 0, 0, 0, 1, 1)],
                                 "business_id string, business_name string, c1 long, c2 long, c3 long, c4 long, c5 long")
    publish_packed(dist, "publish_test_packed", "business_id", ["business_name", "c1", "c2", "c3", "c4", "c5"])
    folder = _folder_of(spark, "publish_test_packed")[-1]
    lines = [r[0] for r in spark.read.text(os.path.join(folder, "text")).collect()]
    assert lines == ["b1\tCafe  One,0,0,0,1,1"]
    back = read_packed(spark, os.path.join(folder, "text"), "business_id",
                       [("business_name", "string")] + [(f"c{i}", "bigint") for i in range(1, 6)])
    assert [tuple(r) for r in back.collect()] == [("b1", "Cafe  One", 0, 0, 0, 1, 1)]

    sent = spark.createDataFrame([("b1", "Food, Cafes", 3)], "business_id string, categories string, sentiment long")
    publish_labelled(sent, "publish_test_labelled")
    folder = _folder_of(spark, "publish_test_labelled")[-1]
    assert [tuple(r) for r in read_labelled(spark, os.path.join(folder, "text")).collect()] == [("b1", "Food, Cafes", 3)]
