"""Phrases whose words belong together, per language, found by growing the most promising ones.

A phrase of a words, cut anywhere, scores ``2 * occurrences / (occurrences of both parts)`` in
millionths, and its weakest cut counts. A phrase occurs at most as often as what it starts with,
so counts of a prefix bound the scores of everything that grows from it. Once all words and
pairs are counted, only pairs whose bound reaches a threshold grow, best first: the threshold
starts at the score of a high-ranking pair of the language and falls until enough phrases above
it have survived.

What a task looks for comes to it as a filter of fixed size, so the work per document does not
depend on how many phrases are open. Phrases that pass the filter by chance are counted as well,
fully, and change nothing.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep

LONGEST = 4  # words
FILTER_BITS = 1 << 24
WORDS_AT_ONCE = 1_000_000  # words that a task counts together, about
ROWS_AT_ONCE = 20_000  # counts that leave a task together, at most
SLICE = 1 << 20  # bytes of text that are split into words at once, about

BREAK = b"\xff"  # between pieces; no byte of UTF-8 text
# Lower-cases A-Z, makes piece ends a break and tabs a space.
_BYTES = bytes.maketrans(
    bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + BREAK * 10 + b" "
)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The text's words with a break after each piece, in lists of bounded size."""
    text = text.translate(_BYTES).replace(BREAK, b" " + BREAK + b" ")
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split(b" ")
        start = end


class _Numbers(dict):
    """Numbers words as they come; the break is 0 and the empty word, which is none, is 1."""

    def __init__(self) -> None:
        super().__init__({BREAK: 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def phrase_hashes(words: list[np.ndarray], language: str) -> np.ndarray:
    """Places in the filter of phrases whose first words, second words, ... have these checksums."""
    found = np.full(len(words[0]), zlib.crc32(language.encode()), dtype=np.uint64)
    for checksums in words:
        found = (found ^ checksums) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found % np.uint64(FILTER_BITS)


def _count_numbered(
    language: str,
    ids: np.ndarray,
    words: pa.Array,
    checksums: np.ndarray,
    lengths: list[int],
    wanted: tuple[int, np.ndarray] | None,
    later: int,
) -> Iterator[pa.RecordBatch]:
    """Counts of phrases in one language's numbered words, but for those starting in the last ``later``."""

    def counted(phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([language] * len(counts), pa.string()), phrases, pa.array(counts, pa.int64())]
        return pa.record_batch(columns, names=["lang", "phrase", "n"])

    size, hit = 0, None
    if wanted and len(ids) >= wanted[0]:
        size, bits = wanted
        places = phrase_hashes([checksums[ids[k : len(ids) - size + 1 + k]] for k in range(size)], language)
        hit = (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
    for length in lengths:
        if not length:
            total = np.count_nonzero(ids[: len(ids) - later])
            yield counted(pa.array([b""], pa.binary()), np.array([total]))
            continue
        starts = min(len(ids) - length + 1, len(ids) - later)
        if starts <= 0:
            continue
        inside = np.logical_and.reduce([ids[k : starts + k] > 0 for k in range(length)])
        if hit is not None:
            inside &= np.logical_or.reduce([hit[k : starts + k] for k in range(length - size + 1)])
        first = np.flatnonzero(inside)
        key = ids[first].astype(np.int64)
        for k in range(1, length):
            if k > 1:  # number the phrases so far, so that keys stay small
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(words) + ids[first + k]
        _, where, counts = np.unique(key, return_index=True, return_counts=True)
        for row in range(0, len(where), ROWS_AT_ONCE):
            rows = slice(row, row + ROWS_AT_ONCE)
            parts = [words.take(pa.array(ids[first[where[rows]] + k])) for k in range(length)]
            yield counted(pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())), counts[rows])


def count_texts(
    batches: Iterator[pa.RecordBatch],
    lengths: list[int],
    wanted: tuple[int, np.ndarray] | None = None,
    words_at_once: int = WORDS_AT_ONCE,
) -> Iterator[pa.RecordBatch]:
    """Partial counts ``lang, phrase, n`` of the phrases in batches of ``lang, text``.

    A phrase may come more than once. Texts are counted in stretches of about ``words_at_once``.
    """
    numbers, chunks, held = _Numbers(), defaultdict(list), 0

    def counts(unfinished: str | None) -> Iterator[pa.RecordBatch]:
        words = pa.array(list(numbers), pa.binary())
        checksums = np.array([zlib.crc32(word) for word in numbers], dtype=np.uint64)
        for language, parts in chunks.items():
            ids = np.concatenate(parts)
            later = min(len(ids), LONGEST - 1) if language == unfinished else 0
            yield from _count_numbered(language, ids, words, checksums, lengths, wanted, later)

    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            for words in _words(text.as_py() + b"\n"):
                ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))
                chunks[language].append(ids[ids != 1])
                held += len(words)
                if held < words_at_once:
                    continue
                yield from counts(language)
                # The text may go on: phrases that start in its last words are still to be counted.
                names = list(numbers)
                rest = [names[i] for i in np.concatenate(chunks[language])[1 - LONGEST :]]
                numbers, chunks, held = _Numbers(), defaultdict(list), 0
                chunks[language].append(np.array([numbers[word] for word in rest], dtype=np.int32))
    yield from counts(None)


def count_phrases(
    docs: DataFrame, lengths: list[int], least: int, wanted: tuple[int, np.ndarray] | None = None
) -> DataFrame:
    """``lang, phrase, words, n``: phrases of these lengths that occur at least ``least`` times.

    The phrase of length 0 stands for all words of a language. ``wanted`` is a filter from
    :func:`phrase_filter`; only phrases that contain a phrase of it are counted.
    """
    texts = docs.select("lang", F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(lambda batches: count_texts(batches, lengths, wanted), "lang string, phrase binary, n long")
    totals = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return totals.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", words.alias("words"), "n")


def phrase_filter(phrases: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """A bit for each phrase of ``size`` words (``lang, phrase``), at its hash; of fixed size."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                phrase_hashes([np.array([zlib.crc32(w)], dtype=np.uint64) for w in phrase.as_py().split(b" ")], lang.as_py())[0]
                for lang, phrase in zip(batch["lang"], batch["phrase"], strict=True)
            ]
            yield pa.record_batch([pa.array(found, pa.int64())], names=["place"])

    rows = phrases.select("lang", F.col("phrase").cast("binary").alias("phrase")).mapInArrow(places, "place long")
    # One row per 32 bits at most, however many phrases there are.
    cells = rows.groupBy(F.expr("place div 32").alias("cell")).agg(F.expr("bit_or(1L << cast(place % 32 as int))").alias("bits"))
    found = cells.toPandas()
    filled = np.zeros(FILTER_BITS // 32, dtype="<u4")
    filled[found["cell"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return size, filled.view(np.uint8)


def weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score, l, r`` of the cut that scores lowest, the first of equal ones.

    ``l`` and ``r`` count the parts before and after the cut; ``counts`` must hold all parts.
    """
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        *phrases.columns,
        "cut",
        F.expr("substring_index(phrase, ' ', cut) before"),
        F.expr("substring_index(phrase, ' ', cut - words) after"),
    )
    before = counts.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    after = counts.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    scored = cuts.join(before, ["lang", "before"]).join(after, ["lang", "after"])
    return (
        scored.groupBy(*phrases.columns)
        .agg(F.min(F.struct(_score("l", "r").alias("score"), "cut", "l", "r")).alias("weakest"))
        .select(*phrases.columns, "weakest.score", "weakest.l", "weakest.r")
    )


def _score(l: str, r: str) -> Column:
    """The score of ``n`` joint occurrences; decimals keep products exact that pass 64 bits."""
    return F.expr(f"cast(n as decimal(20,0)) * 2000000 div (cast({l} as decimal(20,0)) + cast({r} as decimal(20,0)))")


def find_collocations(docs: DataFrame, count: int = 2000, least: int = 30, covered_percent: int = 80) -> DataFrame:
    """The best phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). A-Z is lower-cased; phrases don't pass
    the marks ``.,;:!?`` or line ends. ``a`` counts a phrase, ``l`` and ``r`` the parts around its
    weakest cut, and ``n`` all words of the language. Phrases need ``least`` occurrences. One that
    lies inside a longer such phrase, which accounts for ``covered_percent`` of its occurrences, is
    left out. Each language gives its ``count`` best by score, then ``a``, then phrase.

    Null and empty texts add nothing, repeated documents count each time, other columns are
    ignored, and an empty table gives an empty one.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    known = keep(count_phrases(texts, [0, 1, 2], least), "word-counts")
    totals = known.where("words = 0").select("lang", F.col("n").alias("total"))
    firsts = known.where("words = 1").select("lang", F.col("phrase").alias("first"), F.col("n").alias("n_first"))

    def bounded(phrases: DataFrame) -> DataFrame:
        """Adds the highest score that a phrase, or one that starts with it, can have."""
        first = F.substring_index("phrase", " ", 1)
        return phrases.withColumn("first", first).join(firsts, ["lang", "first"]).withColumn("bound", _score("n_first", "n"))

    pairs = keep(weakest_cuts(bounded(known.where("words = 2")), known), "scored-pairs")
    unsettled, found, rank = totals.select("lang"), None, 4 * count
    while found is None or not unsettled.isEmpty():
        top = pairs.join(unsettled, "lang").withColumn(
            "rank", F.expr("row_number() over (partition by lang order by score desc)")
        )
        lowest = top.where(F.col("rank") <= rank).groupBy("lang").agg(F.count("*").alias("held"), F.min("score").alias("score"))
        # Fewer pairs than that: all of them grow.
        threshold = F.when(F.col("held") == rank, F.col("score")).otherwise(0).cast("long")
        thresholds = keep(
            unsettled.join(lowest, "lang", "left").select("lang", F.coalesce(threshold, F.lit(0)).alias("threshold")),
            "score-thresholds",
        )

        def reaching(phrases: DataFrame, value: str, thresholds: DataFrame = thresholds) -> DataFrame:
            return phrases.join(thresholds, "lang").where(F.col(value) >= F.col("threshold"))

        own = texts.join(thresholds, "lang", "left_semi")
        longer = keep(count_phrases(own, [3, 4], least, phrase_filter(reaching(pairs, "bound"), 2)), "grown-phrases")
        grown = keep(reaching(bounded(longer), "bound").select("lang", "phrase", "words", "n"), "open-phrases")
        # The last three words of four may hold no open pair; such parts are counted by themselves.
        parts = grown.where("words = 4").select("lang", F.substring_index("phrase", " ", -3).alias("phrase"))
        parts = keep(parts.distinct().join(longer, ["lang", "phrase"], "left_anti"), "uncounted-parts")
        more = count_phrases(own, [3], least, phrase_filter(parts, 3)).join(parts, ["lang", "phrase"], "left_semi")
        counts = keep(known.union(longer).union(more), "phrase-counts")

        columns = ["lang", "phrase", "words", "n", "score", "l", "r"]
        scored = reaching(pairs.select(columns).union(weakest_cuts(grown, counts).select(columns)), "score")
        # A phrase that covers another does so with every phrase between them, so that one more
        # word on either side is enough to look at.
        inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
        around = longer.select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("n_longer"))
        covered = f"cast(n_longer as decimal(20,0)) * 100 >= cast(n as decimal(20,0)) * {covered_percent}"
        survivors = keep(
            scored.join(around, ["lang", "phrase"], "left").where(f"not coalesce({covered}, false)").drop("n_longer"),
            "surviving-phrases",
        )
        enough = thresholds.join(survivors.groupBy("lang").count(), "lang", "left").where(
            (F.col("threshold") == 0) | (F.col("count") >= count)
        )
        settled = survivors.join(enough.select("lang"), "lang", "left_semi")
        found = settled if found is None else found.union(settled)
        unsettled, rank = keep(thresholds.join(enough, "lang", "left_anti").select("lang"), "unsettled-languages"), rank * 4

    order = "row_number() over (partition by lang order by score desc, n desc, phrase)"
    return (
        found.withColumn("rank", F.expr(order))
        .where(F.col("rank") <= count)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
    )
