"""Removing lines that many documents share (boilerplate, licence lines, repeated menus).

Lines are reduced to 128-bit hashes. Aggregates, summed within each partition first, yield each
line's document count and keeper, so a line found in a third of all documents costs little;
what comes back per document is a sparse bitmap of line
positions, never text. Everything runs in DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep

BLANKS = " \t\n\x0b\x0c\r"
BITS = 64  # line positions per bitmap word


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(translated)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Which lines each document loses: ``doc_id, text_hash, dropped``.

    A line's key is the line without blanks at both ends and with A-Z in lower case. Keys of
    at least ``min_chars`` characters found in at least ``min_docs`` documents lose all their
    lines except those in the document with the largest ``doc_id`` holding the key.

    ``dropped`` maps a bitmap word's index (line position div 64) to its 64 bits; words
    without a dropped line are left out, and so are documents that keep every line.
    Documents that share a ``doc_id`` count as one; ``text_hash`` tells their texts apart. A
    null ``doc_id`` ranks below all others.
    """
    lines = docs.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(text_lines(F.col("text"))).alias("pos", "line"),
    )
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    hashed = (
        lines.where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_hash", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            "doc_id",
            "text_hash",
            "pos",
        )
    )
    lines = keep(hashed, "line-hashes")
    # Counts are summed within each partition first, so a very common line costs little.
    repeated = (
        lines.groupBy("h1", "h2", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    # Joining written tables lets Spark split the rows of a common line over many tasks.
    repeated = keep(repeated, "repeated-lines")
    bit = F.expr(f"shiftleft(1L, pos % {BITS})")
    return (
        lines.join(repeated, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "text_hash", F.expr(f"pos div {BITS}").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    The rule is that of :func:`repeated_line_bitmaps`; the other lines stay, joined by
    newlines. A null text becomes an empty one. Other columns pass through, except that
    input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    bitmaps = repeated_line_bitmaps(docs, min_docs, min_chars)
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    joined = rows.join(bitmaps, ["doc_id", "text_hash"], "left")
    lines = text_lines(F.col("row.text"))

    def stays(_line: Column, pos: Column) -> Column:
        word = F.try_element_at("dropped", (pos / BITS).cast("long"))
        return F.coalesce(F.getbit(word, pos % BITS), F.lit(0)) == 0

    kept = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n")
    )
    n_dropped = F.aggregate(
        F.coalesce(F.map_values("dropped"), F.array().cast("array<bigint>")),
        F.lit(0).cast("long"),
        lambda total, bits: total + F.bit_count(bits),
    )
    columns = [kept.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in others]
    return joined.select(
        *columns, F.size(lines).cast("long").alias("n_lines"), n_dropped.alias("n_dropped")
    )
