"""Approximate aggregates against exact brute force, and held-out quality of the models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratelens.operators import approx, models
from ratelens.sources.tables import Tables
from ratelens.functions.text import strip_ws


def test_reviewers_per_city_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    est = {r.city: r.reviewers for r in approx.approx_reviewers_per_city(t.businesses, t.reviews).collect()}
    b = t.businesses.dropDuplicates(["business_id"]).select("business_id", strip_ws(F.col("city")).alias("city"))
    exact = {
        r.city: r.n
        for r in t.reviews.filter(F.col("user_id").isNotNull())
        .join(b, "business_id")
        .filter(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_length_quantiles_rank_error(spark, sf001):
    reviews = Tables(spark, sf001).reviews
    got = {r.stars_level: r for r in approx.approx_review_length_quantiles(reviews).collect()}
    data = (
        reviews.filter(F.col("stars").isNotNull())
        .select(F.floor("stars").alias("lvl"), F.coalesce(F.length("text"), F.lit(0)).alias("len"))
        .filter(F.col("lvl").between(1, 5)).collect()
    )
    for lvl in range(1, 6):
        lens = [r.len for r in data if r.lvl == lvl]
        assert got[lvl].reviews == len(lens)
        assert _rank_ok(lens, 0.5, got[lvl].p50_len)
        assert _rank_ok(lens, 0.9, got[lvl].p90_len)


def test_hot_businesses_bounds(spark, sf001):
    reviews = Tables(spark, sf001).reviews
    named = reviews.filter(F.col("business_id").isNotNull())
    n = named.count()
    exact = {r.business_id: r["count"] for r in named.groupBy("business_id").count().collect()}
    got = {r.business_id: r.reviews for r in approx.hot_businesses(reviews).collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.005 * n and abs(exact[b] - c) <= 0.005 * n for b, c in got.items())


def test_star_model_beats_majority_class(spark, sf001):
    reviews = Tables(spark, sf001).reviews
    scored = models.review_star_model(reviews)
    rows = scored.collect()
    assert rows
    accuracy = sum(r.stars_level == r.predicted_level for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r.stars_level] = counts.get(r.stars_level, 0) + 1
    majority = max(counts.values()) / len(rows)
    assert accuracy > majority


def test_learned_word_weights_agree_with_word_lists(spark, sf001):
    weights = {r.word: r.weight for r in models.word_sentiment_weights(Tables(spark, sf001).reviews).collect()}
    for w in ("great", "amazing", "love"):
        if w in weights:
            assert weights[w] > 0
    for w in ("terrible", "awful", "worst"):
        if w in weights:
            assert weights[w] < 0


def test_random_city_winners_is_a_seeded_subset(spark, sf001):
    from ratelens.operators import categories

    t = Tables(spark, sf001)
    winners = categories.top_category_per_city(categories.city_category_ratings(t.businesses, t.reviews))
    every = {tuple(r) for r in winners.collect()}
    a = [tuple(r) for r in categories.random_city_winners(winners, seed=0).collect()]
    b = [tuple(r) for r in categories.random_city_winners(winners.repartition(7), seed=0).collect()]
    c = [tuple(r) for r in categories.random_city_winners(winners, seed=1).collect()]
    assert len(a) == min(10, len(every)) and len(set(a)) == len(a)
    assert set(a) <= every and sorted(a) == sorted(b)
    assert set(c) <= every and set(c) != set(a)
    few = winners.limit(3)
    assert len(categories.random_city_winners(few).collect()) == 3
