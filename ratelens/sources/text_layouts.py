"""Headerless text layouts used to exchange results with other tools.

* TSV: one row per line, tab-separated, fixed schema on read.
* Packed: ``k1,k2<TAB>v1,v2,...``, with one key column or several.
* Labelled: ``key<TAB>Categories: c | Sentiment: n`` for per-business sentiment.

Writers refuse to overwrite an existing folder. Values are written bare, without quotes. Null is
``\\N``; a backslash, tab or line break inside a value is written as ``\\\\``, ``\\t``, ``\\n`` or
``\\r``, and a comma inside a packed value as ``\\c``, so every value reads back as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
PACKED_ESCAPES = ESCAPES | {",": r"\c"}


def _text(c: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    text = F.replace(c.cast("string"), F.lit("\\"), F.lit(r"\\"))
    for char, escaped in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def unescape(c: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    """The value that a written field stands for."""

    def plain(piece: Column) -> Column:
        for char, escaped in escapes.items():
            piece = F.replace(piece, F.lit(escaped), F.lit(char))
        return piece

    # Between doubled backslashes every other one starts an escape.
    return F.when(c != NULL_TOKEN, F.array_join(F.transform(F.split(c, r"\\\\"), plain), "\\"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Write headerless tab-separated text; fails when ``path`` already exists."""
    line = F.concat_ws("\t", *[_text(F.col(c)) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless tab-separated text with a fixed schema; what does not parse is null."""
    pieces = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        *[unescape(F.get(pieces, i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    )


def _packed(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.concat_ws(",", *[_text(F.col(c), PACKED_ESCAPES) for c in columns])


def write_packed(df: DataFrame, path: str, key: str | Sequence[str], values: Sequence[str]) -> None:
    """Write ``key<TAB>v1,v2,...`` lines; several key columns are joined by commas too."""
    keys = [key] if isinstance(key, str) else key
    line = F.concat(_packed(df, keys), F.lit("\t"), _packed(df, values))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_packed(
    spark: SparkSession, path: str, key: str | Sequence[str], values: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read ``key<TAB>v1,v2,...`` lines back into text keys and typed values.

    ``values`` are (name, Spark type) pairs.
    """
    keys = [(name, "string") for name in ([key] if isinstance(key, str) else key)]
    sides = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        *[
            unescape(F.get(F.split(F.get(sides, side), ","), i), PACKED_ESCAPES).try_cast(dtype).alias(name)
            for side, columns in enumerate((keys, values))
            for i, (name, dtype) in enumerate(columns)
        ]
    )


LABELLED_PATTERN = r"(?s)^([^\t]*)\tCategories: (.*) \| Sentiment: (-?\d+)$"


def write_labelled(df: DataFrame, path: str) -> None:
    """Write ``business_id<TAB>Categories: c | Sentiment: n`` lines."""
    line = F.format_string(
        "%s\tCategories: %s | Sentiment: %s",
        _text(F.col("business_id")),
        _text(F.col("categories")),
        _text(F.col("sentiment")),
    )
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled sentiment lines; a line that does not match gives (unknown, unknown, 0)."""
    return labelled_fields(spark.read.text(path))


def labelled_fields(lines: DataFrame) -> DataFrame:
    """The fields of labelled sentiment lines, see :func:`read_labelled`."""
    v = F.col("value")
    ok = F.regexp_like(v, F.lit(LABELLED_PATTERN))

    def group(i: int) -> Column:
        return F.regexp_extract(v, LABELLED_PATTERN, i)

    return lines.select(
        F.when(ok, unescape(group(1))).otherwise("unknown").alias("business_id"),
        F.when(ok, unescape(group(2))).otherwise("unknown").alias("categories"),
        F.when(ok, group(3).try_cast("long")).otherwise(F.lit(0).cast("long")).alias("sentiment"),
    )


def read_split_lines(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[str, str]],
    defaults: dict[str, object] | None = None,
    sep: str = "\t",
) -> DataFrame:
    """Read delimited lines by position, with no quoting.

    Lines with a different number of fields than ``fields`` (name, Spark type) are dropped;
    each piece is cast with ``try_cast`` (unparsable values become null) and ``defaults``
    replace nulls per column.
    """
    defaults = defaults or {}
    pieces = F.split(F.col("value"), sep)
    cols = []
    for i, (name, dtype) in enumerate(fields):
        c = F.get(pieces, i).try_cast(dtype)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]).cast(dtype))
        cols.append(c.alias(name))
    return (
        spark.read.text(path)
        .filter(F.size(pieces) == len(fields))
        .select(*cols)
    )
