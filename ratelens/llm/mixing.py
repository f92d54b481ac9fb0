"""Mixing sources to target weights by Poisson replication.

Each document appears as often as a Poisson draw says whose mean is its source's repetition
rate: target share of the output divided by the source's own size. The draw inverts the
Poisson distribution at a number hashed from the seed and the document, so every rerun gives
the same mixture and no task needs to know any other. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import keep


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """The Poisson distribution of each rate above 0: ``rate_source, first, steps``.

    ``steps`` holds the distribution function at ``first``, ``first + 1``, ... as far as draws can
    tell it from 0 and 1, so a list grows with the root of its rate. Probabilities are summed
    as logarithms, so large rates do not underflow.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("long")
    by_count = Window.partitionBy("rate_source").orderBy("k")
    log_step = F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log(F.col("k").cast("double")))
    return (
        rates.where("rate > 0")
        .select("rate_source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
        .withColumn("log_p", F.sum(log_step).over(by_count))
        .withColumn("total", F.sum(F.exp("log_p")).over(by_count))
        .where(F.col("total") >= 2.0**-54)
        .groupBy("rate_source")
        .agg(F.min("k").alias("first"), F.array_sort(F.collect_list("total")).alias("steps"))
    )


def repetition_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, temperature: float = 0.5
) -> DataFrame:
    """Per source: ``source, n_docs, n_chars, share, rate``.

    ``weights`` gives target shares by source, in any unit; sources it does not name get
    none. Without it, the target share is the source's own share of all characters to the
    power of ``temperature`` (1 keeps the mixture, 0 makes all sources equal). The output is
    as large as the input: ``rate`` = share x all characters / characters of the source. A
    source without characters has rate 0 if it has a target of 0, and otherwise 1.
    """
    sizes = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double").alias("n_chars"),
    )
    if weights is None:
        target = F.when(F.col("n_chars") > 0, F.pow("n_chars", F.lit(float(temperature)))).otherwise(0.0)
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            same = F.col("source").eqNullSafe(F.lit(source))
            target = F.when(same, F.lit(float(weight))).otherwise(target)
    sized = sizes.withColumn("target", target)
    totals = sized.agg(F.sum("target").alias("all_targets"), F.sum("n_chars").alias("all_chars"))
    share = F.coalesce(F.try_divide("target", "all_targets"), F.lit(0.0))
    rate = F.when(F.col("n_chars") > 0, share * F.col("all_chars") / F.col("n_chars")).otherwise(
        F.when((F.col("target") == 0) & F.lit(weights is not None), 0.0).otherwise(1.0)
    )
    return sized.join(F.broadcast(totals)).select(
        "source", "n_docs", "n_chars", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.5,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated to the target weights of their sources, in random order, plus ``copy``.

    A document appears ``Poisson(rate)`` times, with ``copy`` counting from 0 (an input column
    of that name is replaced); see :func:`repetition_rates` for the rates. Repeated rows draw
    alike. A null source is a source of its own. Rows are dealt to partitions and ordered
    within them by a hash of the document and copy.
    """
    # The written table's size lets Spark decide whether to broadcast it.
    rates = keep(
        poisson_steps(
            repetition_rates(docs, weights, temperature).select(F.col("source").alias("rate_source"), "rate")
        ),
        "repetition-rates",
    )
    columns = [c for c in docs.columns if c != "copy"]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    drawn = uniform(seed, F.col("row.doc_id"), F.xxhash64("row.text"))
    times = F.col("first") + F.size(F.filter("steps", lambda total: total <= F.col("draw")))
    copies = (
        docs.select(row)
        .join(rates, F.col("row.source").eqNullSafe(F.col("rate_source")))
        .select("row", "first", "steps", drawn.alias("draw"))
        .select("row", times.alias("times"))
        .where(F.col("times") > 0)
        .select("row", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy", F.xxhash64("row.text"))
    return (
        copies.withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select(*[F.col(f"row.`{c}`") for c in columns], "copy")
    )
