"""Publishing many result tables as text files, and proving that nothing got lost.

A layout says how a table's rows become lines. Reading takes the lines apart again, reads a
check-in count that is missing at a line's end as 0 and sets other lines with a wrong number of
fields aside.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.sources import text_layouts as text
from ratelens.sources.storage import save_parquet

COUNT_MAY_BE_MISSING = ("checkin_count", "total_checkins")


@dataclass(frozen=True)
class Layout:
    """Fields are separated by tabs, or ``keys`` come before the only tab and commas separate the rest."""

    keys: Sequence[str] = ()

    def write(self, df: DataFrame, path: str) -> None:
        if self.keys:
            text.write_packed(df, path, self.keys, [c for c in df.columns if c not in self.keys])
        else:
            text.write_tsv(df, path)

    def fields(self, line: Column) -> Column:
        """The escaped fields of a line."""
        if not self.keys:
            return F.split(line, "\t")
        return F.flatten(F.transform(F.split(line, "\t"), lambda side: F.split(side, ",")))

    def read(self, spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        """Typed rows, and the ``line``s whose number of fields is wrong."""
        escapes = text.PACKED_ESCAPES if self.keys else text.ESCAPES
        lines = spark.read.text(path).select(F.col("value").alias("line"), self.fields(F.col("value")).alias("fields"))
        if schema[-1].name in COUNT_MAY_BE_MISSING:
            short = F.size("fields") == len(schema) - 1
            lines = lines.withColumn("fields", F.when(short, F.array_append("fields", F.lit("0"))).otherwise(F.col("fields")))
        complete = F.size("fields") == len(schema)
        columns = [
            text.unescape(F.get("fields", F.lit(i)), escapes).try_cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
        return lines.filter(complete).select(*columns), lines.filter(~complete).select("line")


class LabelledLayout(Layout):
    """``business_id<TAB>Categories: c | Sentiment: n``; lines of another form are set aside."""

    def write(self, df: DataFrame, path: str) -> None:
        text.write_labelled(df, path)

    def read(self, spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        fits = F.regexp_like("value", F.lit(text.LABELLED_PATTERN))
        lines = spark.read.text(path)
        return text.labelled_fields(lines.filter(fits)), lines.filter(~fits).select(F.col("value").alias("line"))


def publish_all(results: Mapping[str, tuple[DataFrame, Layout]], folder: str) -> DataFrame:
    """Write each result to ``<folder>/<name>`` and compare what its text files give back.

    Returns ``result, rows_written, rows_read, rows_changed``; the last counts written rows,
    repeats included, without an equal row read back. An existing folder is never overwritten.
    Lines that cannot be read go to ``<folder>/<name>/rejected``.
    """
    reports = []
    for name, (result, layout) in results.items():
        table = save_parquet(result, f"{folder}/{name}/table")
        layout.write(table, f"{folder}/{name}/text")
        back, rejected = layout.read(table.sparkSession, f"{folder}/{name}/text", table.schema)
        rejected.write.text(f"{folder}/{name}/rejected")
        reports.append(compare_rows(table, back).select(F.lit(name).alias("result"), "*"))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report


def compare_rows(written: DataFrame, back: DataFrame) -> DataFrame:
    """``rows_written, rows_read, rows_changed`` of two tables with equal columns, as multisets."""
    both = written.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1)))
    counts = both.groupBy(*written.columns).agg(
        F.count_if(F.col("_side") == 1).alias("written"), F.count_if(F.col("_side") == -1).alias("read")
    )
    changed = F.greatest(F.col("written") - F.col("read"), F.lit(0))
    return counts.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name)
          for n, name in (("written", "rows_written"), ("read", "rows_read"), (changed, "rows_changed"))]
    )
