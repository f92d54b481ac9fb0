"""Reading the training-data tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.sources.storage import new_output_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and scan it back.

    The written copy survives lost executors, and what follows does not recompute it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
