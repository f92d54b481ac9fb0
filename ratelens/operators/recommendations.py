"""Personal recommendations learned from everyone's ratings.

A rating is modelled as mean + business effect + user effect + the product of a user's and a
business's taste factors. Factors come from alternating least squares: each half pass sums products
per user or per business, partly before the shuffle, so a business with a third of all ratings is no
single task. Effects and factors are kept in whole steps of 1/1024: sums are then exact and do not
depend on the order of rows.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ratelens.operators.common import one_per_key, seeded_unit
from ratelens.sources.storage import Scratch

FACTORS = 4
PASSES = 3
PENALTY = 5.0  # ratings at the mean that every effect starts with
TASTE_PENALTY = 10.0  # the same for factors
LEAST_WEIGHT = 0.1  # of taste, so that lists stay personal where it explains little
SPARE = 50  # businesses scored for each user beyond those already reviewed

log = logging.getLogger(__name__)


class Model(NamedTuple):
    mean: float
    users: DataFrame  # user_id, user_effect, user_taste
    businesses: DataFrame  # business_id, business_effect, business_taste


def _steps(value: Column) -> Column:
    return F.rint(value * 1024) / 1024


@pandas_udf(T.ArrayType(T.DoubleType()))
def _solve(sums: pd.Series) -> pd.Series:
    """Taste factors from the upper triangle of the summed products, then the summed targets."""
    values = np.stack(sums.to_numpy()) if len(sums) else np.zeros((0, FACTORS * (FACTORS + 3) // 2))
    rows, columns = np.triu_indices(FACTORS)
    products = np.zeros((len(values), FACTORS, FACTORS))
    products[:, rows, columns] = products[:, columns, rows] = values[:, : len(rows)]
    products += TASTE_PENALTY * np.eye(FACTORS)
    factors = np.linalg.solve(products, values[:, len(rows) :, None])[:, :, 0]
    return pd.Series(list(np.rint(factors * 1024) / 1024))


def _tastes(errors: DataFrame, known: DataFrame, by: str) -> DataFrame:
    """Factors of each ``by`` value that fit ``errors`` best, given the factors of the other side."""
    f = [F.col("taste")[i] for i in range(FACTORS)]
    products = [F.sum(f[i] * f[j]) for i in range(FACTORS) for j in range(i, FACTORS)]
    targets = [F.sum(F.col("error") * f[i]) for i in range(FACTORS)]
    sums = errors.join(known, next(c for c in known.columns if c != "taste")).groupBy(by)
    return sums.agg(F.array(*products, *targets).alias("sums")).select(by, _solve("sums").alias("taste"))


def fit(ratings: DataFrame, seed: int = 0) -> Model:
    """Learn from ``user_id, business_id, stars``, all of them set."""
    keep = Scratch(ratings.sparkSession, "recommendation_model").keep
    mean = ratings.select(_steps(F.avg("stars"))).first()[0] or 0.0

    def effects(rest: DataFrame, by: str, name: str) -> DataFrame:
        return keep(rest.groupBy(by).agg(_steps(F.sum("error") / (F.count("*") + PENALTY)).alias(name)))

    errors = ratings.select("user_id", "business_id", (F.col("stars") - mean).alias("error"))
    businesses = effects(errors, "business_id", "business_effect")
    errors = errors.join(businesses, "business_id").withColumn("error", F.col("error") - F.col("business_effect"))
    users = effects(errors, "user_id", "user_effect")
    errors = errors.join(users, "user_id").withColumn("error", F.col("error") - F.col("user_effect"))
    errors = keep(errors.select("user_id", "business_id", "error"))

    start = [_steps(2 * seeded_unit(seed * FACTORS + i, "business_id") - 1) for i in range(FACTORS)]
    of_businesses = businesses.select("business_id", F.array(*start).alias("taste"))
    for _ in range(PASSES):
        of_users = keep(_tastes(errors, of_businesses, "user_id"))
        of_businesses = keep(_tastes(errors, of_users, "business_id"))
    return Model(
        mean,
        users.join(of_users.withColumnRenamed("taste", "user_taste"), "user_id"),
        businesses.join(of_businesses.withColumnRenamed("taste", "business_taste"), "business_id"),
    )


def _match(taste: str = "user_taste") -> Column:
    """How well a taste fits a business; 0 if the model has not met one of them."""
    return F.coalesce(sum((F.col(taste)[i] * F.col("business_taste")[i] for i in range(FACTORS)), F.lit(0.0)), F.lit(0.0))


def rating_errors(ratings: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """One row ``ratings, taste_weight, model_error, mean_error``, measured on withheld ratings.

    ``share`` of the (user, business) pairs is withheld from learning. ``taste_weight``, from
    LEAST_WEIGHT to 1, is the weight of taste with the smallest mean squared error ``model_error``.
    ``mean_error`` is that of always predicting the mean of the other ratings.
    """
    withheld = seeded_unit(seed, "user_id", "business_id") < share
    model = fit(ratings.filter(~withheld), seed)
    tested = ratings.filter(withheld).join(model.users, "user_id", "left").join(model.businesses, "business_id", "left")
    off = F.col("stars") - model.mean
    rest = off - F.coalesce("user_effect", F.lit(0.0)) - F.coalesce("business_effect", F.lit(0.0))
    tested = tested.select(off.alias("off"), rest.alias("rest"), _match().alias("match"))
    means = {f"{a}_{b}": F.avg(F.col(a) * F.col(b)) for a, b in (("off", "off"), ("rest", "rest"), ("rest", "match"), ("match", "match"))}
    best = F.coalesce(F.try_divide("rest_match", "match_match"), F.lit(0.0))
    weight = F.col("taste_weight")
    return (
        tested.agg(F.count("*").alias("ratings"), *[mean.alias(name) for name, mean in means.items()])
        .withColumn("taste_weight", F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(1.0), best)))
        .withColumn("model_error", F.col("rest_rest") - 2 * weight * F.col("rest_match") + weight * weight * F.col("match_match"))
        .select("ratings", "taste_weight", "model_error", F.col("off_off").alias("mean_error"))
    )


def business_recommendations(businesses: DataFrame, reviews: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """``user_id, rank, business_id, score``: up to ``k`` open businesses new to each user.

    ``score`` is the predicted rating. Users of like taste share one ranking of all businesses. Each
    of them scores its first places again by their own taste: as many as they have reviewed, plus
    SPARE (at least ``k``). So nobody gets fewer than ``k`` while enough are left, and the work grows
    with users and reviews, not with users times businesses. Errors on withheld ratings are
    measured first: they decide how much taste counts, and are logged, as a warning if the model is no
    better than the mean.
    """
    keep = Scratch(reviews.sparkSession, "recommendations").keep
    known = one_per_key(businesses, "business_id", ["business_id", "is_open"])
    written = one_per_key(reviews, "review_id", ["user_id", "business_id", "stars"]).filter("user_id is not null")
    written = keep(written.join(known, "business_id").drop("review_id"))
    ratings = written.filter("stars is not null").select("user_id", "business_id", "stars")

    errors = rating_errors(ratings, seed=seed).first()
    better = errors["ratings"] and errors["model_error"] < errors["mean_error"]
    log.log(logging.INFO if better else logging.WARNING, "errors on withheld ratings: %s", errors.asDict())

    model = fit(ratings, seed)
    weight = _steps(F.lit(errors["taste_weight"]))
    seen = written.select("user_id", "business_id").distinct()
    places = seen.groupBy("user_id").agg((F.count("*") + max(SPARE, k)).cast("int").alias("places"))
    signs = [F.when(F.col("user_taste")[i] > 0, 1 << i).otherwise(0) for i in range(FACTORS)]
    users = keep(model.users.join(places, "user_id").withColumn("circle", sum(signs, F.lit(0))))
    shared = F.array(*[F.avg(F.col("user_taste")[i]) for i in range(FACTORS)]).alias("taste")
    circles = users.groupBy("circle").agg(shared, F.max("places").alias("places"))

    # At most 2 ** FACTORS circles meet the open businesses.
    best_first = Window.partitionBy("circle").orderBy(F.desc("liking"), "business_id")
    open_now = model.businesses.join(known.filter("is_open = 1").select("business_id"), "business_id")
    each = F.explode(F.sequence(F.lit(0), F.lit(2**FACTORS - 1))).alias("circle")
    ranking = open_now.select("*", each).join(circles, "circle").withColumn("liking", F.col("business_effect") + weight * _match("taste"))
    ranking = ranking.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= F.col("places"))
    ranking = keep(ranking.select("circle", "place", "business_id", "business_effect", "business_taste"))

    offered = users.withColumn("place", F.explode(F.sequence(F.lit(1), "places"))).join(ranking, ["circle", "place"])
    offered = offered.join(seen, ["user_id", "business_id"], "left_anti")
    score = model.mean + F.col("user_effect") + F.col("business_effect") + weight * _match()
    own = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    scored = offered.select("user_id", "business_id", score.alias("score")).withColumn("rank", F.row_number().over(own))
    return scored.filter(F.col("rank") <= k).select("user_id", "rank", "business_id", "score")
