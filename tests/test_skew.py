"""Salted joins give the same rows as plain joins, with a key holding a third of the facts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratelens.operators.common import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    # Made-up facts: key 'hot' holds a third of the rows, 'gone' has no dimension row,
    # and one fact has a null key.
    facts = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 3 == 1, F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .when(F.col("id") == 2, F.lit(None))
        .otherwise(F.lit("gone"))
        .alias("key"),
        (F.col("id") % 7).alias("v"),
    )
    dims = spark.createDataFrame(
        [("hot", "A"), ("hot", "B")] + [(f"k{i}", "C") for i in range(50)], "key string, cat string"
    )
    plain = facts.join(dims, "key", "inner").collect()
    salted = salted_join(facts, dims, "key", rows_per_task=100).collect()
    assert sorted(plain) == sorted(salted)
    left_plain = facts.join(dims, "key", "left").collect()
    left_salted = salted_join(facts, dims, "key", how="left", rows_per_task=100).collect()
    assert sorted(left_plain, key=repr) == sorted(left_salted, key=repr)


def test_a_key_far_below_one_percent_of_the_rows_is_split(spark):
    facts = spark.range(100_000).select(F.when(F.col("id") < 400, "a").otherwise(F.col("id").cast("string")).alias("key"))
    assert [tuple(r) for r in hot_keys(facts, "key", rows_per_task=150).collect()] == [("a", 3)]


def test_salt_spreads_a_hot_key_by_row_id(spark):
    # Made-up facts: one key, only two distinct values, many row ids.
    facts = spark.range(2000).select(
        F.lit("hot").alias("key"), (F.col("id") % 2).alias("v"), F.col("id").alias("row_id")
    )
    dims = spark.createDataFrame([("hot", "A")], "key string, cat string")
    hot = hot_keys(facts, "key", rows_per_task=100)
    assert [tuple(r) for r in hot.collect()] == [("hot", 20)]
    salts = (
        facts.withColumn("_salt", F.pmod(F.xxhash64("row_id"), F.lit(20)))
        .select("_salt").distinct().count()
    )
    assert salts == 20
    joined = salted_join(facts, dims, "key", rows_per_task=100, salt_by=["row_id"])
    assert joined.count() == 2000
