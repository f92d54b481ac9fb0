"""Publishing job results: a Parquet table plus the text layout other tools read.

Each call writes under a fresh folder in the shared results area:
``<folder>/table`` (Parquet, exact values) and ``<folder>/text`` (the interchange layout).
The returned DataFrame scans the written Parquet table, so callers never recompute the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratelens.sources.storage import publish
from ratelens.sources.text_layouts import write_labelled, write_packed, write_tsv


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write the result as Parquet to a new folder and return the written table."""
    table, _ = publish(df, name)
    return table


def publish_tsv(df: DataFrame, name: str) -> DataFrame:
    """Write the result as Parquet and as headerless TSV; return the Parquet table."""
    table, folder = publish(df, name)
    write_tsv(table, f"{folder}/text")
    return table


def publish_packed(df: DataFrame, name: str, key: str, values: Sequence[str]) -> DataFrame:
    """Write the result as Parquet and as ``key<TAB>v1,v2,...`` lines."""
    table, folder = publish(df, name)
    write_packed(table, f"{folder}/text", key, values)
    return table


def publish_labelled(df: DataFrame, name: str) -> DataFrame:
    """Write per-business sentiment as Parquet and as labelled lines."""
    table, folder = publish(df, name)
    write_labelled(table, f"{folder}/text")
    return table
