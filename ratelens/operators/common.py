"""Building blocks shared by the analyses: de-duplication, ranking and seeded sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.sources.storage import new_output_dir, save_parquet


def one_per_key(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key value.

    Rows that share a key in the entity tables are re-delivered exact copies, so removing
    duplicate rows of the projected columns leaves one row per key. ``distinct`` plans as a
    hash aggregate with map-side de-duplication (``dropDuplicates`` would keep the other
    columns in an aggregation buffer and fall back to a sort-based aggregate). Map columns
    cannot be grouped on, so projections holding one use ``dropDuplicates`` on the key;
    callers derive scalar values from maps before de-duplicating where they can.
    """
    cols = list(columns) if columns is not None else df.columns
    if key not in cols:
        cols = [key, *cols]
    projected = df.select(*cols)
    if any(isinstance(f.dataType, T.MapType) for f in projected.schema.fields):
        return projected.dropDuplicates([key])
    return projected.distinct()


def rated(reviews: DataFrame) -> DataFrame:
    """Reviews whose rating is present."""
    return reviews.filter(F.col("stars").isNotNull())


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps k rows), so only
    ``k`` rows per partition ever move; the position is numbered over those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(position.alias(rank_col), *df.columns)


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A pseudo-random number in [0, 1) decided only by the seed and the given values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def cpu_partitions(spark) -> int:
    """Task count for CPU-heavy stages: the larger of the cluster's default parallelism and
    the configured shuffle partitions."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        return max(spark.sparkContext.defaultParallelism, shuffle)
    except Exception:
        return shuffle


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicate rows, hash-partitioned on ``key`` into an explicit number of
    partitions.

    Partitioning on the key already satisfies the de-duplication's clustering, so there is
    one shuffle; the explicit partition count keeps adaptive execution from merging the
    output into a few large partitions, which matters when the rows feed CPU-heavy work
    such as tokenising review text.
    """
    return df.repartition(cpu_partitions(df.sparkSession), F.col(key)).distinct()


def hot_keys(facts: DataFrame, key: str, rows_per_task: int = 2_000_000) -> DataFrame:
    """Keys with more than ``rows_per_task`` fact rows, and the number of sub-keys each needs.

    ``_salts`` is ``ceil(rows / rows_per_task)``, so a task's share of a key stays the same
    however large the key grows. The count per key is a partial/final hash aggregate over one
    column.
    """
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    salts = F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int")
    return counts.filter(F.col("_n") > rows_per_task).select(key, salts.alias("_salts"))


def salted_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = 2_000_000,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join of a large fact table to a dimension on ``key``, with hot keys split.

    Fact rows of a key with more than ``rows_per_task`` rows are spread over that key's
    ``_salts`` sub-keys by a hash of ``salt_by`` (a row-unique column such as the fact's id;
    all fact columns by default), and only the dimension rows of those keys are replicated
    once per sub-key. Every other key joins on sub-key 0, so a key holding a third of the data
    is processed by many tasks instead of one, whatever join strategy Spark picks. The salt is
    a pure function of row content, so a recomputed task sends every row to the same sub-key.
    ``how`` is ``inner`` or ``left`` (facts kept).

    The hot-key table is computed once and written to the shared folder, so both sides of the
    join read it instead of re-scanning the facts, and Spark knows its size when it chooses how
    to join it. It has at most one row per ``rows_per_task`` facts.
    """
    found = hot_keys(facts, key, rows_per_task)
    hot = save_parquet(found, new_output_dir(facts.sparkSession, "hot_keys"))
    row_hash = F.xxhash64(*[F.col(c) for c in (salt_by or facts.columns)])
    spread_facts = (
        facts.join(hot, key, "left")
        .withColumn("_salt", F.coalesce(F.pmod(row_hash, F.col("_salts")), F.lit(0)).cast("int"))
        .drop("_salts")
    )
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    spread_dims = dims.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return spread_facts.join(spread_dims, [key, "_salt"], how).drop("_salt")
