"""Finished results in one long form, for plotting and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def report_rows(name: str, result: DataFrame, label: Column, order: str = "rank") -> DataFrame:
    """A result in long form: ``report, position, label, measure, value``."""
    left_out = {"rank", "range_low", order}
    measures = [f.name for f in result.schema if isinstance(f.dataType, T.NumericType) and f.name not in left_out]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    # Results of reports are short: rankings, hours of the day, rating bands, years.
    numbered = result.select(
        F.row_number().over(Window.orderBy(order)).alias("position"), label.alias("label"), values.alias("values")
    )
    return numbered.select(F.lit(name).alias("report"), "position", "label", F.inline("values"))


def preview_report(series: DataFrame, report: str, rows: int = 10) -> DataFrame:
    """The first rows of one report of :func:`report_series`, in order."""
    return series.filter((F.col("report") == report) & (F.col("position") <= rows)).orderBy("position", "measure")
