"""Raw JSON-lines ingestion jobs: typed tables, quarantine and record routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.sources import feed as f
from ratelens.sources.storage import new_output_dir, save_parquet
from ratelens.sources.tables import Tables


def _ingest(spark: SparkSession, base_dir: str, file: str) -> DataFrame:
    """Typed rows of one input file written to a new folder; damaged lines are written to a
    quarantine folder beside it. Returns the written typed table.

    Lines are parsed once, into a table that both outputs are taken from."""
    folder = new_output_dir(spark, f"ingest_{f.FILE_KIND[file]}")
    lines = save_parquet(f.typed_lines(Tables(spark, base_dir).feed_lines, file), f"{folder}/lines")
    typed, quarantine = f.split_usable(lines)
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return save_parquet(typed, f"{folder}/table")


def ingest_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed business rows from raw JSON lines, damaged lines quarantined."""
    return _ingest(spark, base_dir, "business.json")


def ingest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed review rows from raw JSON lines, damaged lines quarantined."""
    return _ingest(spark, base_dir, "review.json")


def ingest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user rows from raw JSON lines, damaged lines quarantined."""
    return _ingest(spark, base_dir, "user.json")


def ingest_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed check-in rows from raw JSON lines, damaged lines quarantined."""
    return _ingest(spark, base_dir, "checkin.json")


def malformed_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unusable raw line with its reason."""
    return f.malformed_lines(Tables(spark, base_dir).feed_lines)


def route_mixed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record kind of each raw line from its keys, and whether it is misfiled."""
    return f.route_records(Tables(spark, base_dir).feed_lines)
