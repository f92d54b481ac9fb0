"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point. An n-gram's vector
binds its letters' vectors by multiplication, each rotated by its place, and a text's profile
bundles (adds) the vectors of its n-grams. Texts of one language point the same way, so a
language's prototype is the sum of its training texts' profiles at unit length, and a text
takes the language whose prototype has the largest cosine with its own profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
GRAM = 3
UNKNOWN = "und"
SYMBOLS_AT_ONCE = 250_000  # letters and blanks that are profiled together, about
GRAMS_AT_ONCE = 8192
CELLS_AT_ONCE = 1_000_000  # counts of texts by n-grams, about
TEXTS_AT_ONCE = 1000  # texts whose profiles are held together


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """One random +1/-1 vector per code point, the same in every process."""
    return np.stack(
        [np.random.default_rng(int(p)).integers(0, 2, DIMENSIONS) * 2 - 1 for p in points]
    ).astype(np.int8)


class Profiler:
    """Turns texts into profile vectors; letter vectors are drawn once and kept."""

    def __init__(self) -> None:
        self._symbol = np.full(0x110000, -1, dtype=np.int32)  # code point -> row of vectors
        self._vectors = np.empty((0, DIMENSIONS), dtype=np.int8)
        self._symbol[ord(" ")] = 0
        self._vectors = letter_vectors(np.array([ord(" ")]))

    def _symbols(self, text: str) -> np.ndarray:
        """Symbols of the text: letters as they are, all else as a single blank (0)."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        symbols = self._symbol[points]
        if (symbols < 0).any():
            new = np.unique(points[symbols < 0])
            letter = np.array([chr(p).isalpha() for p in new], dtype=bool)
            self._symbol[new[~letter]] = 0
            if letter.any():
                self._symbol[new[letter]] = len(self._vectors) + np.arange(letter.sum())
                self._vectors = np.concatenate([self._vectors, letter_vectors(new[letter])])
            symbols = self._symbol[points]
        return symbols

    def _stretches(self, text: str) -> Iterator[np.ndarray]:
        """The text's symbols between two blanks, in stretches that share GRAM - 1 symbols."""
        before = np.zeros(1, dtype=np.int32)
        for start in range(0, len(text) + 1, SYMBOLS_AT_ONCE):
            symbols = [before, self._symbols(text[start : start + SYMBOLS_AT_ONCE])]
            if start + SYMBOLS_AT_ONCE > len(text):
                symbols.append(np.zeros(1, dtype=np.int32))
            joined = np.concatenate(symbols)
            blank = joined == 0
            joined = joined[~(blank & np.concatenate([[False], blank[:-1]]))]
            yield joined
            before = joined[1 - GRAM :]

    def profiles(self, texts: Iterable[str | None]) -> np.ndarray:
        """One profile per text, at unit length; texts without letters get zeros.

        Memory does not grow with the length of a text, only with the number of texts.
        """
        rows, stretches, held, sums = [], [], 0, []
        for row, text in enumerate(texts):
            sums.append(np.zeros(DIMENSIONS, dtype=np.float32))
            for symbols in self._stretches(text or ""):
                rows.append(row)
                stretches.append(symbols)
                held += len(symbols)
                if held >= SYMBOLS_AT_ONCE:
                    self._bundle(rows, stretches, sums)
                    rows, stretches, held = [], [], 0
        if rows:
            self._bundle(rows, stretches, sums)
        result = np.array(sums, dtype=np.float32).reshape(-1, DIMENSIONS)
        norms = np.linalg.norm(result, axis=1, keepdims=True)
        return np.divide(result, norms, out=np.zeros_like(result), where=norms > 0)

    def _bundle(self, rows: list[int], stretches: list[np.ndarray], sums: list[np.ndarray]) -> None:
        """Add the vectors of each stretch's n-grams to the sum of its row."""
        joined = np.concatenate(stretches).astype(np.int64)
        base = len(self._vectors)
        lengths = np.array([len(s) for s in stretches])
        # An n-gram that spans two stretches would start in the last symbols of the first.
        owner = np.repeat(np.arange(len(stretches)), lengths)
        inside = np.arange(len(joined)) + GRAM <= np.cumsum(lengths)[owner]
        start, owner = np.flatnonzero(inside), owner[inside]
        grams = sum(joined[start + i] * base**i for i in range(GRAM))
        if base**GRAM <= 1 << 22:
            seen = np.flatnonzero(np.bincount(grams, minlength=base**GRAM))
            place = np.zeros(base**GRAM, dtype=np.int64)
            place[seen] = np.arange(len(seen))
            grams = place[grams]
        else:
            seen, grams = np.unique(grams, return_inverse=True)
        if not len(seen):
            return
        bound = np.ones((len(seen), DIMENSIONS), dtype=np.int8)
        for i in range(GRAM):
            bound *= np.roll(self._vectors, i, axis=1)[seen // base**i % base]
        together = max(1, CELLS_AT_ONCE // len(seen))
        edges = np.searchsorted(owner, np.arange(0, len(stretches) + together, together))
        for first, (a, b) in zip(range(0, len(stretches), together), zip(edges, edges[1:], strict=False), strict=False):
            count = min(together, len(stretches) - first)
            cells = (owner[a:b] - first) * len(seen) + grams[a:b]
            counts = np.bincount(cells, minlength=count * len(seen)).reshape(count, len(seen))
            for g in range(0, len(seen), GRAMS_AT_ONCE):
                part = slice(g, g + GRAMS_AT_ONCE)
                products = counts[:, part].astype(np.float32) @ bound[part].astype(np.float32)
                for row, product in zip(rows[first : first + count], products, strict=True):
                    sums[row] += product


def language_prototypes(labelled: DataFrame, rows_per_language: int = 5000) -> DataFrame:
    """Learn one prototype per language from ``text`` and ``lang``: ``lang, prototype``.

    About ``rows_per_language`` distinct texts of each language are used, chosen by a hash of
    the text, so the cost of learning does not grow with the table. Copies count once. Rows with
    a null in either column are left out, and so are languages whose texts hold no letters.
    """
    known = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64("text").alias("text_hash")
    )
    share = F.least(F.lit(1.0), rows_per_language / F.col("n"))
    shares = known.groupBy("lang").agg(F.count_distinct("text_hash").alias("n")).select("lang", share.alias("share"))
    spread = F.pmod("text_hash", F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = known.join(F.broadcast(shares), "lang").where(spread < F.col("share"))
    chosen = drawn.dropDuplicates(["lang", "text_hash"])

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[first : first + TEXTS_AT_ONCE].reset_index(drop=True)
                profiles = profiler.profiles(rows["text"])
                for lang, own in rows.groupby("lang"):
                    sums[lang] = sums.get(lang, 0) + profiles[own.index].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "part": [v.tolist() for v in sums.values()]})

    parts = chosen.select("text", "lang").mapInPandas(bundle, "lang string, part array<double>")
    return (
        parts.select("lang", F.posexplode("part").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("values"))
        .select("lang", F.col("values.value").alias("prototype"))
        .where(F.exists("prototype", lambda value: value != 0))
    )


def identify_languages(docs: DataFrame, prototypes: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype.

    Only ``text`` is looked at, and all of it. Texts that are null or hold no letter get
    ``und`` and score 0, as does everything when there are no prototypes. The prototypes, one
    short vector per language, travel to every task. Input columns named ``lang_pred`` or
    ``score`` are replaced.
    """
    learned = sorted((r["lang"], r["prototype"]) for r in prototypes.toLocalIterator())
    names = np.array([*(lang for lang, _ in learned), UNKNOWN], dtype=object)
    weights = np.array([vector for _, vector in learned], dtype=np.float32).reshape(-1, DIMENSIONS)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            best = np.full(len(texts), len(names) - 1)
            score = np.zeros(len(texts))
            for first in range(0, len(texts) if len(weights) else 0, TEXTS_AT_ONCE):
                rows = slice(first, first + TEXTS_AT_ONCE)
                profiles = profiler.profiles(texts.iloc[rows])
                cosines = profiles @ weights.T
                lettered = profiles.any(axis=1)
                best[rows] = np.where(lettered, cosines.argmax(axis=1), len(names) - 1)
                score[rows] = np.where(lettered, cosines.max(axis=1).clip(0, 1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").alias("text"))
    found = rows.select("row", predict("text").alias("found"))
    return found.select("row.*", "found.lang_pred", "found.score")
