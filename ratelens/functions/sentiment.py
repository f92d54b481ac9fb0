"""Word-list sentiment.

A review's score is the number of positive lexicon tokens minus the number of negative ones.
Text is lower-cased and tokens are maximal runs of ASCII letters, digits and underscore, so
``goodness`` and ``good_x`` are not hits while ``égood`` is. Repeats count; negation is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive and negative lexicons of the word-list score.
POSITIVE_WORDS = ("good", "great", "excellent", "amazing", "love")
NEGATIVE_WORDS = ("bad", "terrible", "awful", "worst", "hate")

TOKEN = "[a-z0-9_]+"


def _whole_word_pattern(words: Sequence[str]) -> str:
    alternatives = "|".join(sorted(words, key=len, reverse=True))
    return rf"(?<![a-z0-9_])(?:{alternatives})(?![a-z0-9_])"


def lexicon_hits(lowered_text: Column, words: Sequence[str]) -> Column:
    """Whole-token occurrences of any word in already lower-cased text (null text gives 0)."""
    return F.coalesce(
        F.regexp_count(lowered_text, F.lit(_whole_word_pattern(words))), F.lit(0)
    )


def sentiment_score(
    text: Column,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> Column:
    """Positive minus negative whole-token hits as a bigint; null text scores 0.

    Implemented with two ``regexp_count`` scans of the lower-cased text rather than an
    array of tokens, so no per-review token array is materialised.
    """
    lowered = F.lower(text)
    return (lexicon_hits(lowered, positive) - lexicon_hits(lowered, negative)).cast("long")


def tokens(text: Column) -> Column:
    """Lower-cased tokens of the text (maximal runs of ASCII letters, digits and underscore),
    for models that learn word weights. Extracting the runs directly is several times faster
    than splitting on separators and dropping the empty pieces."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
