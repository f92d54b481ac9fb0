"""Questions over finished results: SQL by analysts, and the data behind charts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import checkins, distribution, hours, markets, sentiment, users
from ratelens.operators.reports import report_rows
from ratelens.sources.sql import sql_over
from ratelens.sources.storage import new_output_dir, save_parquet
from ratelens.sources.tables import Tables

STAR_MIX = """
WITH stars AS (
    SELECT city, state, sum(count_1star) AS s1, sum(count_2star) AS s2, sum(count_3star) AS s3,
           sum(count_4star) AS s4, sum(count_5star) AS s5
    FROM business_activity JOIN rating_distribution USING (business_id)
    GROUP BY city, state
)
SELECT city, state, coalesce(s1, 0) AS count_1star, coalesce(s2, 0) AS count_2star, coalesce(s3, 0) AS count_3star,
       coalesce(s4, 0) AS count_4star, coalesce(s5, 0) AS count_5star,
       s5 / nullif(s1 + s2 + s3 + s4 + s5, 0) AS five_star_share
FROM market_summary LEFT JOIN stars USING (city, state)
"""


def market_star_mix_sql(spark: SparkSession, base_dir: str, query: str = STAR_MIX) -> DataFrame:
    """Answer any SELECT over business_activity, market_summary and rating_distribution.

    The default question is the mix of star ratings in every market.
    """
    t = Tables(spark, base_dir)
    activity = markets.business_activity(t.businesses, t.reviews, t.checkins)
    return sql_over(
        spark,
        query,
        business_activity=activity,
        market_summary=markets.market_summary(activity),
        rating_distribution=distribution.rating_distribution(t.businesses, t.reviews),
    )


def report_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data behind all charts and rankings as one long table, ordered by report and position.

    What several reports share is computed once and written.
    """
    t = Tables(spark, base_dir)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return save_parquet(df, new_output_dir(spark, name))

    summary = keep(markets.market_summary(markets.business_activity(t.businesses, t.reviews, t.checkins)), "market_summary")
    stars = keep(distribution.rating_distribution(t.businesses, t.reviews), "rating_distribution")
    wording = keep(sentiment.category_sentiment(sentiment.business_sentiment(t.businesses, t.reviews)), "category_sentiment")
    engagement = keep(users.user_engagement(t.users, t.reviews), "user_engagement")
    history = keep(users.user_year_history(t.users, t.reviews), "user_year_history")
    activity = hours.hours_activity(t.businesses, t.reviews)

    market = F.concat("city", F.lit(", "), "state")
    years = F.col("years_active").cast("string")
    user, business, categories = F.col("user_name"), F.col("business_name"), F.col("categories")
    reports = [
        report_rows("checkins_by_hour", checkins.checkins_by_hour(t.checkins), F.col("hour"), "hour"),
        report_rows("hours_bucket_summary", hours.hours_bucket_summary(activity), F.col("hours_bucket"), "hours_bucket"),
        report_rows(
            "checkins_by_star_range",
            checkins.checkins_by_star_range(t.businesses, t.checkins),
            F.col("star_range"),
            "range_low",
        ),
        report_rows(
            "polarization_histogram", distribution.polarization_histogram(stars), F.format_string("%.1f", "pol_bin"), "pol_bin"
        ),
        report_rows("rating_by_tenure", users.rating_by_tenure(history), years, "years_active"),
        report_rows("length_by_tenure", users.length_by_tenure(history), years, "years_active"),
        report_rows("top_markets_by_reviews", markets.top_markets_by_reviews(summary), market),
        report_rows("top_markets_by_checkins", markets.top_markets_by_checkins(summary), market),
        report_rows("best_rated_markets", markets.best_rated_markets(summary), market),
        report_rows("worst_rated_markets", markets.worst_rated_markets(summary), market),
        report_rows("top_reviewers", users.top_reviewers(engagement), user),
        report_rows("most_complimented", users.most_complimented(engagement), user),
        report_rows("top_five_star_count", distribution.top_five_star_count(stars), business),
        report_rows("top_five_star_ratio", distribution.top_five_star_ratio(stars), business),
        report_rows("best_categories", sentiment.best_categories(wording), categories),
        report_rows("worst_categories", sentiment.worst_categories(wording), categories),
    ]
    series = reports[0]
    for report in reports[1:]:
        series = series.unionByName(report)
    return series.orderBy("report", "position", "measure")
