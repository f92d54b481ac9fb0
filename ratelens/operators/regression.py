"""Least squares on several measures, from one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SINGULAR = 1e-10  # determinant of the correlations at which measures count as dependent


def _determinant(rows: list[list[Column]]) -> Column:
    if len(rows) == 1:
        return rows[0][0]
    total = F.lit(0.0)
    for j, value in enumerate(rows[0]):
        minor = [[v for k, v in enumerate(row) if k != j] for row in rows[1:]]
        total = total + (-1) ** j * value * _determinant(minor)
    return total


def _inverse(rows: list[list[Column]], determinant: Column) -> list[list[Column]]:
    """The inverse of a symmetric matrix of at least two rows."""
    size = range(len(rows))

    def cofactor(i: int, j: int) -> Column:
        return (-1) ** (i + j) * _determinant([[rows[a][b] for b in size if b != j] for a in size if a != i])

    return [[cofactor(i, j) / determinant for j in size] for i in size]


def least_squares(df: DataFrame, target: str, measures: Sequence[str]) -> DataFrame:
    """``term, coefficient, std_error, n``: ``target`` fitted on a constant and two or more measures.

    Only complete cases count: rows where the target and all measures are present; ``n`` is their
    number. The fit works on correlations, so the measures' scales don't matter. Coefficients and
    errors are null if no degree of freedom is left or the fit has no single solution.
    """
    cases = df.select(*[F.col(c).cast("double").alias(c) for c in (target, *measures)]).dropna()
    size = range(len(measures))
    moments = cases.agg(
        F.count("*").alias("n"),
        F.avg(target).alias("mean_y"),
        F.var_samp(target).alias("var_y"),
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(measures)],
        *[F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(measures)],
        *[F.covar_samp(target, c).alias(f"with_y_{i}") for i, c in enumerate(measures)],
        *[F.covar_samp(measures[i], measures[j]).alias(f"cov_{i}_{j}") for i in size for j in size if i < j],
    )
    spread = [F.nullif(F.col(f"sd_{i}"), F.lit(0.0)) for i in size]

    def correlation(i: int, j: int) -> Column:
        return F.lit(1.0) if i == j else F.col(f"cov_{min(i, j)}_{max(i, j)}") / (spread[i] * spread[j])

    correlations = [[correlation(i, j) for j in size] for i in size]
    determinant = _determinant(correlations)
    names = [f"inverse_{i}_{j}" for i in size for j in size]
    solved = moments.withColumn("determinant", F.when(determinant > SINGULAR, determinant)).select(
        "*", *[c.alias(name) for name, c in zip(names, sum(_inverse(correlations, F.col("determinant")), []), strict=True)]
    )
    freedom = F.col("n") - len(measures) - 1
    slopes = [
        sum((F.col(f"inverse_{i}_{j}") * F.col(f"with_y_{j}") / spread[j] for j in size), F.lit(0.0)) / spread[i]
        for i in size
    ]
    solved = solved.select("*", *[slope.alias(f"slope_{i}") for i, slope in enumerate(slopes)])
    explained = sum((F.col(f"slope_{i}") * F.col(f"with_y_{i}") for i in size), F.lit(0.0))
    left = F.greatest(F.col("var_y") - explained, F.lit(0.0)) * (F.col("n") - 1)
    solved = solved.withColumn("noise", F.when(freedom > 0, left / F.nullif(freedom, F.lit(0))))

    centre = [F.col(f"mean_{i}") / spread[i] for i in size]
    distance = sum((centre[i] * centre[j] * F.col(f"inverse_{i}_{j}") for i in size for j in size), F.lit(0.0))
    constant = F.col("mean_y") - sum((F.col(f"slope_{i}") * F.col(f"mean_{i}") for i in size), F.lit(0.0))
    terms = [("intercept", constant, F.col("noise") * (1 / F.col("n") + distance / (F.col("n") - 1)))]
    for i, measure in enumerate(measures):
        variance = F.col("noise") * F.col(f"inverse_{i}_{i}") / ((F.col("n") - 1) * spread[i] * spread[i])
        terms.append((measure, F.col(f"slope_{i}"), variance))
    fitted = F.col("noise").isNotNull() & F.col("determinant").isNotNull()
    rows = [
        F.struct(
            F.lit(term).alias("term"),
            F.when(fitted, value).alias("coefficient"),
            F.when(fitted, F.sqrt(variance)).alias("std_error"),
        )
        for term, value, variance in terms
    ]
    return solved.select(F.explode(F.array(*rows)).alias("row"), "n").select("row.*", "n")
