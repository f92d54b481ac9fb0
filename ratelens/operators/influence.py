"""How central reviewers are in the network of friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.text import strip_ws
from ratelens.sources.storage import Scratch

STAYS = 0.85  # share of influence that passes on to friends; the rest is spread over everyone
TOLERANCE = 1e-4  # largest relative change in a pass at which the ranks are settled


def friend_links(users: DataFrame) -> DataFrame:
    """``user_id, friend_id``: friends who are users themselves, each once; copies of users count once."""
    listed = users.select("user_id", F.explode(F.split("friends", ",")).alias("friend_id"))
    links = listed.select("user_id", strip_ws("friend_id").alias("friend_id")).filter("user_id != friend_id").distinct()
    return links.join(users.select(F.col("user_id").alias("friend_id")).distinct(), "friend_id", "left_semi")


def reviewer_influence(users: DataFrame) -> DataFrame:
    """``user_id, friends, listed_by, influence`` of every user; influence sums to 1.

    A user passes 0.85 of their influence to their friends in equal parts, or to everyone if they
    have no friends; the rest is shared by all. Passes go on until no value changes by more
    than TOLERANCE of itself. Later changes shrink by 0.85 each, so that what is missing then
    stays below a thousandth. Each pass is one join and one aggregation, whose
    result is written.
    """
    spark = users.sparkSession
    keep = Scratch(spark, "friend_links").keep
    links = keep(friend_links(users))
    own = links.groupBy("user_id").agg(F.count("*").alias("friends"))
    others = links.groupBy(F.col("friend_id").alias("user_id")).agg(F.count("*").alias("listed_by"))
    people = users.select("user_id").distinct().join(own, "user_id", "left").join(others, "user_id", "left")
    people = keep(people.fillna(0, ["friends", "listed_by"]))
    total = people.count()
    ranks, passes = people.withColumn("influence", F.lit(1.0 / max(1, total))), Scratch(spark, "influence")
    while total:
        alone = ranks.filter("friends = 0").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        passed = F.sum(F.col("influence") / F.col("friends"))
        received = (
            links.join(ranks.filter("friends > 0").select("user_id", "friends", "influence"), "user_id")
            .groupBy(F.col("friend_id").alias("user_id"))
            .agg(passed.alias("received"))
        )
        value = (1 - STAYS) / total + STAYS * (F.coalesce("received", F.lit(0.0)) + alone / total)
        following = Scratch(spark, "influence")
        moved = following.keep(
            ranks.withColumnRenamed("influence", "before").join(received, "user_id", "left").withColumn("influence", value)
        )
        change = moved.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        ranks = moved.select("user_id", "friends", "listed_by", "influence")
        passes.clear()
        passes = following
        if change <= TOLERANCE:
            break
    return ranks
