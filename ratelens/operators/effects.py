"""Business ratings without the leniency or harshness of the people who gave them.

Every rating is modelled as mean + business effect + user effect, with both kinds of effects
kept small by a penalty. Eliminating the user effects leaves one linear equation per business,
which conjugate gradients solve. Each pass is two aggregations over (business, user) totals, and
its result is written, so a lost executor costs one pass and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.common import one_per_key
from ratelens.sources.storage import Scratch

TOLERANCE = 1e-4  # stars


def fair_business_ratings(businesses: DataFrame, reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``business_id, rated_reviews, avg_stars, fair_stars`` of known businesses with rated reviews.

    ``fair_stars`` is the mean of all ratings plus the business's effect. Effects of businesses
    and users minimise the squared errors over all ratings plus ``penalty`` times the sum of
    squared effects, and are exact to within TOLERANCE. Reviews without a user are left out.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    spark = reviews.sparkSession

    keep = Scratch(spark, "rating_totals").keep
    known = one_per_key(businesses, "business_id", ["business_id"])
    rated = reviews.filter("stars is not null and user_id is not null").groupBy("business_id", "user_id")
    totals = rated.agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    pairs = keep(totals.join(known, "business_id"))
    ratings, stars = pairs.agg(F.sum("n"), F.sum("stars")).first()
    mean = stars / ratings if ratings else 0.0

    excess = (F.sum("stars") - mean * F.sum("n")) / (F.sum("n") + penalty)
    users = pairs.groupBy("user_id").agg((F.sum("n") + penalty).alias("weight"), excess.alias("effect"))
    links = keep(pairs.join(users, "user_id"))
    # For each business: its own total without the user effects that would hold if it had none,
    # the factor of its own effect, and the sum of its equation's factors, which is positive.
    passes = Scratch(spark, "rating_effects")
    state = passes.keep(
        links.groupBy("business_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("stars").alias("stars"),
            (F.sum("stars") - mean * F.sum("n") - F.sum(F.col("n") * F.col("effect"))).alias("rest"),
            (F.sum("n") + penalty - F.sum(F.col("n") * F.col("n") / F.col("weight"))).alias("own"),
            (penalty + F.sum(F.col("n") * penalty / F.col("weight"))).alias("row_sum"),
        )
        .withColumns({"value": F.lit(0.0), "step": F.col("rest") / F.col("own")})
    )
    while True:
        # Rows whose factors sum to ``row_sum`` and are negative off the diagonal: the largest
        # ratio of rest to ``row_sum`` bounds the error of every effect.
        error, fit = state.agg(
            F.max(F.abs(F.col("rest")) / F.col("row_sum")), F.sum(F.col("rest") * F.col("rest") / F.col("own"))
        ).first()
        if error is None or error <= TOLERANCE:
            break
        shared = links.select("business_id", "user_id", "n", "weight").join(state.select("business_id", "step"), "business_id")
        by_user = shared.groupBy("user_id").agg((F.sum(F.col("n") * F.col("step")) / F.max("weight")).alias("moved"))
        back = links.join(by_user, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("moved")).alias("moved"))
        change = (F.col("n") + penalty) * F.col("step") - F.col("moved")
        following = Scratch(spark, "rating_effects")
        moved = passes.keep(state.join(back, "business_id").withColumn("change", change).drop("moved"))
        length = fit / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        rest = F.col("rest") - length * F.col("change")
        moved = moved.withColumns({"value": F.col("value") + length * F.col("step"), "rest": rest})
        new_fit = moved.agg(F.sum(F.col("rest") * F.col("rest") / F.col("own"))).first()[0]
        step = F.col("rest") / F.col("own") + new_fit / fit * F.col("step")
        state = following.keep(moved.withColumn("step", step).drop("change"))
        passes.clear()
        passes = following
    return state.select(
        "business_id",
        F.col("n").cast("long").alias("rated_reviews"),
        (F.col("stars") / F.col("n")).alias("avg_stars"),
        (mean + F.col("value")).alias("fair_stars"),
    )
