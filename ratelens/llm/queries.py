"""Runnable jobs ``(spark, base_dir) -> DataFrame`` over the whole training-data tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratelens.llm import (
    collocations,
    html_text,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    repeated_passages,
    sharding,
    vector_dedup,
    vector_search,
)
from ratelens.llm.tables import keep, read
from ratelens.sources.storage import new_output_dir


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many repeated ones it loses, and the digest of the rest."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def documents_mixed_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that sources take shares by the square root of their size."""
    return mixing.mix_sources(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents never teaches."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(fold == 1, F.lit(False))
    prototypes = language_id.language_prototypes(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read(spark, base_dir, "pages"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, byte_bpe_vocabulary()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def byte_bpe_vocabulary() -> str:
    """The text of the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are at least 85% alike."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    groups = jaccard_join.near_duplicate_groups(docs, words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vector_dedup.near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read(spark, base_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to shards of at most 64 MB of text; what each shard then holds."""
    docs = read(spark, base_dir, "documents")
    path = new_output_dir(spark, "shards")
    sharding.write_shards(docs, 64 * 2**20, path)
    columns = StructType([*docs.schema.fields, StructField("shard", StringType())])
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    written = spark.read.schema(columns).parquet(path).select("doc_id", n_bytes, F.expr("substring(shard, 2) shard"))
    written = keep(written, "shard-contents")
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: what stays without passages of 200 bytes that occur more than once."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_passages.drop_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def collocations_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read(spark, base_dir, "documents"))
