"""Cutting a corpus into shards of bounded size by extendible hashing.

A document's shard is a prefix of its hash. The directory starts with one shard for all, and
only a shard above the byte limit is split, on its next hash bit. Bytes are summed per fine
prefix first, and the splits are decided on those sums, so no text moves before it is written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep

DEEPEST = 62  # hash bits that a directory may use


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text")), 64 - DEEPEST)


def _directory(rows: DataFrame, byte_limit: int) -> tuple[DataFrame, list[int]]:
    """The shard of each leaf, and the depths that leaves have, from ``hash, n_bytes``."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    shallow, deep = 0, min(DEEPEST, 6 + math.ceil(math.log2(max(1.0, total / byte_limit))))
    waiting, places, depths = rows.select("hash", "n_bytes"), None, []
    while True:
        leaf = F.shiftright("hash", DEEPEST - deep).alias("leaf")
        leaves = keep(
            waiting.groupBy(leaf).agg(
                F.sum("n_bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
            ),
            "shard-leaves",
        )
        prefixes = leaves.withColumn("depth", F.explode(F.sequence(F.lit(shallow), F.lit(deep)))).withColumn(
            "prefix", F.expr(f"shiftright(leaf, {deep} - depth)")
        )
        fits = (
            prefixes.groupBy("depth", "prefix")
            .agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
            .where((F.col("shard_bytes") <= byte_limit) | (F.col("low") == F.col("high")))
            .select("depth", "prefix", "shard_bytes")
        )
        found = (
            prefixes.select("leaf", "depth", "prefix")
            .join(fits, ["depth", "prefix"])
            .groupBy("leaf")
            .agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard"))
            .select(F.lit(deep).alias("leaf_depth"), "leaf", "shard.*")
        )
        found = keep(found, "shard-directory")
        places = found if places is None else places.union(found)
        depths.append(deep)
        full = leaves.join(found, "leaf", "left_anti").select("leaf")
        if deep == DEEPEST or full.isEmpty():
            break
        waiting = waiting.withColumn("leaf", leaf).join(full, "leaf", "left_semi").drop("leaf")
        shallow, deep = deep + 1, min(DEEPEST, deep + 8)
    return places, depths


def _placed(rows: DataFrame, places: DataFrame, depths: list[int]) -> DataFrame:
    """``rows``, which have a ``hash``, with the ``shard`` and ``shard_bytes`` of the directory."""
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return (
        rows.withColumn("leaf_depth", F.explode(F.lit(depths)))
        .withColumn("leaf", F.expr(f"shiftright(hash, {DEEPEST} - leaf_depth)"))
        .join(places, ["leaf_depth", "leaf"])
        .withColumn("shard", name)
    )


def shard_documents(docs: DataFrame, byte_limit: int) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_bytes, shard, shard_bytes``.

    ``shard`` spells the hash bits that its documents share; the single shard of a small
    table has the empty name. A shard exceeds ``byte_limit`` only if it holds one document, or
    repeated rows, which cannot be told apart. A null text has no bytes.
    """
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _hash().alias("hash"),
    )
    rows = keep(rows, "document-sizes")
    placed = _placed(rows, *_directory(rows, byte_limit))
    return placed.select("doc_id", "text_hash", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, byte_limit: int, path: str) -> None:
    """Write ``docs`` to a new folder ``path`` with a sub-folder ``shard=b<bits>`` for each shard.

    There are as many tasks as shards. An input column named ``shard`` is left out.
    """
    docs = docs.drop("shard")
    sizes = docs.select(_hash().alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    places, depths = _directory(keep(sizes, "document-sizes"), byte_limit)
    shards = max(1, places.select("depth", "prefix").distinct().count())
    rows = docs.select(F.struct("*").alias("row"), _hash().alias("hash"))
    placed = _placed(rows, places, depths).select("row.*", F.concat(F.lit("b"), "shard").alias("shard"))
    placed.repartition(shards, "shard").write.partitionBy("shard").parquet(path)
