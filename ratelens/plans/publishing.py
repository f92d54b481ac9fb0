"""Publishing all result tables for reports that read text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import categories, checkins, distribution, hours, markets, sentiment, users
from ratelens.sources.exchange import LabelledLayout, Layout, publish_all
from ratelens.sources.storage import new_output_dir, save_parquet
from ratelens.sources.tables import Tables


def publish_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all result tables as text to a new folder; rows written, read back and changed."""
    t = Tables(spark, base_dir)
    folder = new_output_dir(spark, "published_results")
    activity = markets.business_activity(t.businesses, t.reviews, t.checkins)
    activity = save_parquet(activity, new_output_dir(spark, "business_activity"))
    tabs = Layout()
    return publish_all(
        {
            "hours_activity": (hours.hours_activity(t.businesses, t.reviews), tabs),
            "business_sentiment": (sentiment.business_sentiment(t.businesses, t.reviews), LabelledLayout()),
            "city_category_reviews": (categories.city_category_reviews(t.businesses, t.reviews), tabs),
            "city_category_ratings": (categories.city_category_ratings(t.businesses, t.reviews), tabs),
            "business_checkins": (checkins.business_checkins(t.businesses, t.checkins), tabs),
            "business_activity": (activity, tabs),
            "market_summary": (markets.market_summary(activity), Layout(keys=("city", "state"))),
            "checkins_by_hour": (checkins.checkins_by_hour(t.checkins), tabs),
            "rating_distribution": (distribution.rating_distribution(t.businesses, t.reviews), Layout(keys=("business_id",))),
            "user_engagement": (users.user_engagement(t.users, t.reviews), tabs),
            "user_year_history": (users.user_year_history(t.users, t.reviews), tabs),
        },
        folder,
    )
