"""Visits per calendar day: what reviews do to them, and how many to expect."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.dates import calendar_day
from ratelens.functions.ratings import star_level
from ratelens.operators.checkins import checkin_events
from ratelens.operators.common import one_per_key
from ratelens.sources.storage import new_output_dir, save_parquet

HALF_LIVES = (30, 90, 365, 3650)  # days after which a visit counts half; the best on withheld days is used
USUAL_VISITS = 50.0  # visits spread like everyone's over the week that each business starts with

log = logging.getLogger(__name__)


def daily_visits(checkins: DataFrame) -> DataFrame:
    """``business_id, day, visits`` for days with visits, written once for the passes that follow."""
    daily = checkin_events(checkins).groupBy("business_id", F.to_date("visit_time").alias("day"))
    return save_parquet(daily.agg(F.count("*").alias("visits")), new_output_dir(checkins.sparkSession, "daily_visits"))


def review_impact_on_visits(reviews: DataFrame, checkins: DataFrame, window: int = 30) -> DataFrame:
    """Per whole star: reviews, and visits in the ``window`` days before and after them.

    Visits and reviews are counted per business and day first, so a business never has more rows
    than days. Reviews within ``window`` days of the first or last visit of all are left out.
    """
    visits = daily_visits(checkins)
    first, last = (visits.select(f("day")).scalar() for f in (F.min, F.max))
    stars = range(1, 6)
    dated = one_per_key(reviews, "review_id", ["business_id", "date", "stars"]).select(
        "business_id", calendar_day(F.col("date")).alias("day"), star_level(F.col("stars")).alias("star")
    )
    within = F.col("day").between(F.date_add(first, window), F.date_sub(last, window))
    counts = dated.filter(within & F.col("star").between(1, 5)).groupBy("business_id", "day")
    counts = counts.agg(*[F.count_if(F.col("star") == s).alias(f"star{s}") for s in stars], F.lit(True).alias("reviewed"))

    days = Window.partitionBy("business_id").orderBy(F.unix_date("day").cast("long"))
    around = {"before": (-window, -1), "after": (1, window)}
    near = {name: F.coalesce(F.sum("visits").over(days.rangeBetween(*r)), F.lit(0)) for name, r in around.items()}
    near["ever"] = F.sum("visits").over(Window.partitionBy("business_id"))
    seen = visits.join(counts, ["business_id", "day"], "full").withColumns(near).filter("reviewed and ever > 0")
    by_star = F.explode(F.array(*[F.struct(F.lit(s).alias("star"), F.col(f"star{s}").alias("n")) for s in stars]))
    totals = (
        seen.select("before", "after", by_star.alias("of"))
        .filter("of.n > 0")
        .groupBy("of.star")
        .agg(
            F.sum("of.n").alias("reviews"),
            F.sum(F.col("of.n") * F.col("before")).alias("visits_before"),
            F.sum(F.col("of.n") * F.col("after")).alias("visits_after"),
        )
    )
    return totals.withColumn("change", F.try_divide("visits_after", "visits_before") - 1)



def _expected(daily: DataFrame, last: dt.date, days: int) -> DataFrame:
    """``business_id, day`` for the ``days`` after ``last``, with one forecast per half-life.

    A forecast is the business's recent visits a day times its share of visits on that weekday.
    """
    past = daily.filter(F.col("day") <= F.lit(last))
    age = F.datediff(F.lit(last), "day")
    week = [F.sum(F.when(F.weekday("day") == w, F.col("visits")).otherwise(0)) for w in range(7)]
    recent = [F.sum(F.col("visits") * F.pow(F.lit(0.5), age / h)).alias(f"recent{h}") for h in HALF_LIVES]
    everyone = past.agg(F.array(*week).alias("usual"), F.sum("visits").alias("all_visits"), (F.max(age) + 1).alias("span"))
    own = past.groupBy("business_id").agg(F.array(*week).alias("week"), F.sum("visits").alias("own_visits"), *recent)
    ahead = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), days))
    rows = own.crossJoin(F.broadcast(everyone)).withColumn("day", F.explode(ahead))  # ``everyone`` is one row
    usual = F.get("usual", F.weekday("day")) / F.col("all_visits")
    share = (F.get("week", F.weekday("day")) + USUAL_VISITS * usual) / (F.col("own_visits") + USUAL_VISITS)
    weights = {h: (1 - F.pow(F.lit(0.5), F.col("span") / h)) / (1 - 0.5 ** (1 / h)) for h in HALF_LIVES}
    forecasts = [F.round(7 * share * F.col(f"recent{h}") / weights[h], 9).alias(f"after{h}") for h in HALF_LIVES]
    return rows.select("business_id", "day", *forecasts)


def forecast_errors(daily: DataFrame, last: dt.date, days: int = 28) -> DataFrame:
    """One row of mean squared errors on the last ``days`` days, which are withheld from learning.

    ``naive`` repeats the visits of ``days`` days before; ``after<n>`` are forecasts by half-life.
    """
    forecast = _expected(daily, last - dt.timedelta(days), days)
    before = daily.select("business_id", F.date_add("day", days).alias("day"), F.col("visits").alias("naive"))
    both = forecast.join(daily, ["business_id", "day"], "left").join(before, ["business_id", "day"], "left")
    both = both.fillna(0, ["visits", "naive"])
    names = ["naive", *[f"after{h}" for h in HALF_LIVES]]
    return both.agg(*[F.avg(F.pow(F.col(n) - F.col("visits"), F.lit(2))).alias(n) for n in names])


def visit_forecast(checkins: DataFrame, days: int = 28) -> DataFrame:
    """``business_id, day, expected_visits`` for the ``days`` days after the latest visit of all.

    Forecasts with several half-lives are measured on withheld days, beside a naive one. The best
    is used, and the errors are logged, as a warning if the naive forecast was better.
    """
    daily = daily_visits(checkins)
    last = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    errors = forecast_errors(daily, last, days).first().asDict()
    ours = {name: e for name, e in errors.items() if name != "naive" and e is not None}
    best = min(ours, key=ours.get, default=f"after{HALF_LIVES[-1]}")
    better = bool(ours) and ours[best] < errors["naive"]
    log.log(logging.INFO if better else logging.WARNING, "errors on withheld days: %s", errors)
    return _expected(daily, last, days).select("business_id", "day", F.col(best).alias("expected_visits"))
