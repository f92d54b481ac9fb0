"""The words that set the reviews of each category apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.categories import category_pieces
from ratelens.functions.sentiment import tokens
from ratelens.operators.common import distinct_by_key, one_per_key
from ratelens.sources.storage import new_output_dir, save_parquet

ANY_WORD = ""  # counted once for every review; no word is empty


def category_keywords(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the ``k`` words in more of its reviews than if all categories used them alike.

    ``excess`` is that surplus of reviews. Reviews are counted per business and word before they
    meet categories, so a review with many words is never repeated for each category. Surpluses are
    compared as whole numbers; ties take the smaller word.
    """
    listed = one_per_key(businesses, "business_id", ["business_id", "categories"]).select(
        "business_id", F.explode(F.array_distinct(category_pieces(F.col("categories")))).alias("category")
    )
    texts = distinct_by_key(reviews.select("review_id", "business_id", "text"), "review_id")
    words = texts.select("business_id", F.array_distinct(tokens(F.col("text"))).alias("words")).filter(F.size("words") > 0)
    every = F.explode(F.concat(F.array(F.lit(ANY_WORD)), "words")).alias("word")
    counts = words.select("business_id", every).groupBy("business_id", "word").agg(F.count("*").alias("n"))
    counts = counts.join(listed, "business_id", "left_semi")
    counts = save_parquet(counts, new_output_dir(reviews.sparkSession, "business_words"))

    by_word = counts.groupBy("word").agg(F.sum("n").alias("with_word"))
    reviews_in_all = by_word.filter(F.col("word") == ANY_WORD).select("with_word").scalar()
    uses = counts.join(listed, "business_id").groupBy("category", "word").agg(F.sum("n").alias("reviews_with"))
    sizes = uses.filter(F.col("word") == ANY_WORD).select("category", F.col("reviews_with").alias("size"))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("reviews_with", "size", "with_word")}
    surplus = whole["reviews_with"] * reviews_in_all.cast("decimal(18,0)") - whole["size"] * whole["with_word"]
    most_first = Window.partitionBy("category").orderBy(F.desc("surplus"), "word")
    return (
        uses.filter(F.col("word") != ANY_WORD)
        .join(by_word, "word")
        .join(sizes, "category")
        .withColumn("surplus", surplus)
        .filter("surplus > 0")
        .withColumn("rank", F.row_number().over(most_first))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "word", "reviews_with", (F.col("surplus").cast("double") / reviews_in_all).alias("excess"))
    )
