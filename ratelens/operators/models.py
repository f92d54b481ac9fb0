"""Learned text models over review text, trained and scored on Spark.

* :func:`review_star_model` -- multinomial naive Bayes from hashed term counts to the whole-star
  rating, trained on a seeded hash split of the reviews and scored on the rest. Training
  counts terms per rating with an ordinary aggregate, so no task meets all rows of a rating.
* :func:`word_sentiment_weights` -- per-word log-odds of appearing in positive (4-5 star)
  versus negative (1-2 star) reviews with add-one smoothing: a learned counterpart to the
  fixed word lists, computed entirely with distributed aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.ratings import star_level
from ratelens.functions.sentiment import tokens
from ratelens.operators.common import distinct_by_key, seeded_unit
from ratelens.sources.storage import new_output_dir, save_parquet


def labelled_reviews(reviews: DataFrame, distinct: bool = False) -> DataFrame:
    """Reviews with a whole-star level 1..5 and their token arrays.

    With ``distinct`` re-delivered copies are removed first. Without it they stay in: they
    share a review_id, so a copy never lands on the other side of the train / test split.
    """
    texts = reviews.select("review_id", "stars", "text")
    texts = distinct_by_key(texts, "review_id") if distinct else texts
    return (
        texts.select(
            "review_id",
            star_level(F.col("stars")).alias("stars_level"),
            tokens(F.coalesce(F.col("text"), F.lit(""))).alias("words"),
        )
        .filter(F.col("stars_level").between(1, 5))
    )


def split_by_id(df: DataFrame, test_fraction: float = 0.2, seed: int = 7):
    """Deterministic train / test split by a seeded hash of review_id."""
    u = seeded_unit(seed, F.col("review_id"))
    return df.filter(u >= test_fraction), df.filter(u < test_fraction)


def review_star_model(
    reviews: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0, seed: int = 7
) -> DataFrame:
    """Held-out reviews with their true level and the predicted level.

    Returns review_id, stars_level, predicted_level and the predicted level's probability.
    Words are hashed to ``num_features`` terms, which bounds the table of weights that is sent
    to all tasks. A term's weight for a level is relative to a term never seen at that level.
    """
    levels = range(1, 6)
    train, test = split_by_id(labelled_reviews(reviews), seed=seed)
    term = F.pmod(F.xxhash64("word"), F.lit(num_features)).alias("term")
    at = [F.col("stars_level") == level for level in levels]

    seen = train.select("stars_level", F.explode("words").alias("word"))
    weights = seen.groupBy(term).agg(
        *[F.log1p(F.count_if(here) / smoothing).alias(f"w{level}") for level, here in zip(levels, at)]
    )
    totals = train.agg(
        *[F.count_if(here).alias(f"n{level}") for level, here in zip(levels, at)],
        *[F.coalesce(F.sum(F.when(here, F.size("words"))), F.lit(0)).alias(f"t{level}") for level, here in zip(levels, at)],
    ).first()

    # Copies of a review fall into one group: what is summed over them is divided by their number.
    words = test.select("review_id", "stars_level", F.xxhash64("words").alias("text_hash"), F.posexplode_outer("words").alias("pos", "word"))
    copies = F.count_if(F.coalesce("pos", F.lit(0)) == 0)
    summed = (
        words.select("*", term)
        .join(F.broadcast(weights), "term", "left")
        .groupBy("review_id", "stars_level", "text_hash")
        .agg(
            (F.count("word") / copies).alias("length"),
            *[(F.coalesce(F.sum(f"w{level}"), F.lit(0.0)) / copies).alias(f"w{level}") for level in levels],
        )
    )
    scores = []
    for level in levels:
        prior = math.log(totals[f"n{level}"] + smoothing)
        unseen = math.log(smoothing / (totals[f"t{level}"] + smoothing * num_features))
        score = F.col(f"w{level}") + F.col("length") * unseen + prior
        scores.append(F.struct(score.alias("score"), F.lit(level).alias("level")))
    scored = summed.select("review_id", "stars_level", F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - best["score"]))
    return scored.select(
        "review_id", "stars_level", best["level"].alias("predicted_level"), (1 / odds).alias("confidence")
    ).distinct()


def word_sentiment_weights(
    reviews: DataFrame, positive_from: int = 4, negative_to: int = 2
) -> DataFrame:
    """Per word: positive and negative review counts and the smoothed log-odds weight.

    A review counts once per distinct word it contains (copies of a review count once).
    weight = log((pos + 1) / (P + V)) - log((neg + 1) / (N + V)), where P and N are the
    summed positive and negative counts and V the vocabulary size. Every word is returned;
    the smoothing keeps the weights of rare ones small.
    """
    labelled = labelled_reviews(reviews, distinct=True).select(
        F.when(F.col("stars_level") >= positive_from, 1)
        .when(F.col("stars_level") <= negative_to, 0)
        .alias("positive"),
        F.array_distinct("words").alias("words"),
    ).filter(F.col("positive").isNotNull())
    counts = (
        labelled.select("positive", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("positive") == 1).alias("pos"),
            F.count_if(F.col("positive") == 0).alias("neg"),
        )
    )
    # The totals and the weights both need the counts: write them once to the shared
    # folder so the token aggregation is not recomputed for the scalar subquery.
    counts = save_parquet(counts, new_output_dir(reviews.sparkSession, "word_counts"))
    totals = counts.select(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count("*").alias("V")
    )
    sums = totals.select(F.struct("P", "N", "V")).scalar()
    p_total, n_total, vocab = sums["P"], sums["N"], sums["V"]
    weight = F.log((F.col("pos") + 1) / (p_total + vocab)) - F.log(
        (F.col("neg") + 1) / (n_total + vocab)
    )
    return counts.select(
        "word",
        F.col("pos").cast("long").alias("positive_count"),
        F.col("neg").cast("long").alias("negative_count"),
        weight.alias("weight"),
    )
