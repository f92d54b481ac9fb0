"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet and read
again, so a lost executor costs at most part of one stage. All stages but the last return
the columns of ``documents``; the last returns token pieces and their place in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import jaccard_join, language_id, line_dedup, mixing, packing
from ratelens.llm.queries import byte_bpe_vocabulary
from ratelens.llm.tables import keep, read


def identify_language(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Name the language of documents that have no label, and drop those in no language.

    Null texts and texts without a letter are in no language. Prototypes are learned from the
    documents' own labels; if there are none, ``lang`` stays null.
    """
    prototypes = keep(language_id.language_prototypes(docs), "language-prototypes")
    if prototypes.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, prototypes).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Remove lines that at least five documents share, and documents that had no others."""
    found = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0 or trim(text) != ''")
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80% alike."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Repeat documents so that sources take shares by the square root of their size."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Cut documents into token pieces and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, byte_bpe_vocabulary())


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
