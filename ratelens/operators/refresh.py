"""Bringing stored tables up to date with newer records of the same entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.common import one_per_key
from ratelens.sources import feed
from ratelens.sources.storage import save_parquet
from ratelens.sources.tables import SCHEMAS, Tables, table_path


def latest_per_key(records: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key`` the record with the highest ``order``, which is then left out."""
    columns = [c for c in records.columns if c != order]
    newest = records.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), order).alias("_newest"))
    return newest.select("_newest.*")


def merge_latest(stored: DataFrame, records: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the newest of ``records``, or the stored row where there is none.

    A newer record replaces the stored row whole, nulls included.
    """
    newest = latest_per_key(records, key, order)
    kept = one_per_key(stored, key).join(newest.select(key), key, "left_anti")
    return kept.select(*stored.columns).unionByName(newest)


def refresh_tables(tables: Tables, folder: str) -> Tables:
    """Write businesses, reviews and check-ins, brought up to date by the feed, to ``folder``.

    The line with the highest id replaces a stored business or review; check-ins are added.
    Lines count by the keys they carry, whatever file they came in. Lines that are no JSON
    object go to ``<folder>/quarantine`` with their reason. The stored tables stay as they are.
    """
    status = feed.parse_lines(tables.feed_lines).withColumn("kind", feed.record_kind())
    parsed = save_parquet(status, f"{folder}/parsed_lines")
    damaged = parsed.filter(F.col("kind") == "invalid")
    reason = F.when(F.col("is_blank"), "blank").otherwise("not_object")
    damaged.select("line_id", "file", reason.alias("reason")).write.parquet(f"{folder}/quarantine")

    def fresh(kind: str, table: str) -> DataFrame:
        return feed.entity_rows(parsed.filter(F.col("kind") == kind), kind, SCHEMAS[table])

    refreshed = {
        "businesses": merge_latest(tables.businesses, fresh("business", "businesses"), "business_id", "line_id"),
        "reviews": merge_latest(tables.reviews, fresh("review", "reviews"), "review_id", "line_id"),
        "checkins": tables.checkins.unionByName(fresh("checkin", "checkins").drop("line_id")),
    }
    for name, table in refreshed.items():
        table.write.mode("errorifexists").parquet(table_path(folder, name))
    return Tables(tables.spark, folder)
