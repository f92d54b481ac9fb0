"""Removing long passages that occur more than once, byte for byte, anywhere in a corpus.

Every string of ``length`` bytes has an anchor: the place within it where a hash of the next
GRAM bytes is smallest. Equal strings have equal anchors, so strings only need comparing with
those of the same anchor hash. Neighbouring strings mostly share their anchor, and the stretch
of text that they cover together is hashed as one: where stretches repeat, as they do inside
any long repeated passage, all their strings repeat. Only where one anchor hash has different
stretches, at the edges of passages, are their strings hashed one by one; and of these only
strings whose larger part, before or after the anchor, another stretch shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.shingles import mix, powers
from ratelens.llm.tables import keep

GRAM = 50
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTES = np.random.default_rng(2).integers(0, 2**64, 256, dtype=np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


class Substrings:
    """Hashes of any substrings of one text, from running sums."""

    def __init__(self, text: bytes) -> None:
        values = _BYTES[np.frombuffer(text, dtype=np.uint8)] * powers(_BASE, len(text))
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
        self._shifts = powers(_INVERSE, len(text) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, as columns.

    These are the first start, how far the last start and the anchor lie behind it, the hashes
    of the anchor and of the whole stretch, and hashes of what all strings have in common that
    reach at least half their slack before the anchor, and all others; 0 if there are none.
    The last two only narrow the search, so 15 bits do.
    """
    if len(text) < length:
        return (np.empty(0, dtype=np.int64),) * 7
    gram = min(GRAM, length)
    substrings, places = Substrings(text), np.arange(len(text) - gram + 1)
    grams = substrings.hashes(places, places + gram)
    # Among equal hashes the last place wins, wherever in a text the string stands.
    ranked = (grams & ~_LOW) | (_LOW - places.astype(np.uint64))
    anchors = (_LOW - (smallest_ahead(ranked, length - gram + 1) & _LOW)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    last = np.concatenate([first[1:] - 1, [len(anchors) - 1]])
    anchor, half = anchors[first], half_slack(length)
    shape = ((anchor - first) * 2**20 + last - first).astype(np.uint64)
    whole = mix(substrings.hashes(first, last + length) + mix(shape))
    before, after = np.zeros((2, len(first)), dtype=np.int16)
    early, late = anchor - first >= half, anchor - last < half
    before[early] = substrings.hashes(anchor[early] - half, anchor[early] + gram) >> np.uint64(49)
    after[late] = substrings.hashes(anchor[late], anchor[late] + length - half + 1) >> np.uint64(49)
    return first, last - first, anchor - first, grams[anchor].view(np.int64), whole.view(np.int64), before, after


def half_slack(length: int) -> int:
    """Half the places that an anchor can take in a string, at least one."""
    return (length - min(GRAM, length)) // 2 + 1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere.

    Returns ``doc_id, text_hash, starts``: an array of (place, offsets, last offset), whose
    strings start at place + offset for each of the offsets, or for all up to the last one if
    there are none.
    """
    texts = _texts(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [stretches(text, length) for text in batch["bytes"]]
            place, span, lead, anchor, stretch, before, after = (np.concatenate(c) for c in zip(*parts, strict=True))
            sizes = [len(part[0]) for part in parts]
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                    "text_hash": np.repeat(batch["text_hash"].to_numpy(), sizes),
                    "place": place,
                    "span": span,
                    "lead": lead,
                    "anchor": anchor,
                    "stretch": stretch,
                    "before": before,
                    "after": after,
                }
            )

    columns = (
        "doc_id long, text_hash long, place long, span int, lead int, "
        "anchor long, stretch long, before short, after short"
    )
    found = keep(texts.mapInPandas(scan, columns), "stretches")
    # Most anchors occur once, and nothing about them needs keeping.
    repeats = keep(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    kinds = keep(
        found.groupBy("anchor", "stretch")
        .agg(
            F.count("*").alias("times"),
            F.min(F.struct("doc_id", "text_hash", "place", "span", "lead", "before", "after")).alias("example"),
        )
        .join(repeats, "anchor", "left_semi"),
        "stretch-kinds",
    )
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    # Strings with the anchor far behind their start, then the others: first and last offset.
    split = F.col("example.lead") - half_slack(length)
    parts = F.array(
        F.struct(F.col("example.before").alias("common"), F.lit(0).alias("low"), F.least("example.span", split).alias("high")),
        F.struct(F.col("example.after").alias("common"), F.greatest(F.lit(0), split + 1).alias("low"), F.col("example.span").alias("high")),
    )
    halves = keep(
        kinds.join(varied, "anchor")
        .select("anchor", "stretch", "example.doc_id", "example.text_hash", "example.place", F.posexplode(parts).alias("half", "part"))
        .select("*", "part.*")
        .where("low <= high")
        .drop("part"),
        "stretch-halves",
    )
    common = ["anchor", "half", "common"]
    edges = (
        halves.join(halves.groupBy(common).count().where("count > 1").drop("count"), common)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("stretch", "place", "low", "high")).alias("wanted"))
    )

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                substrings = Substrings(row.bytes)
                stretch, place, low, high = (
                    np.array([w[k] for w in row.wanted]) for k in ("stretch", "place", "low", "high")
                )
                offset = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)])
                starts = np.repeat(place, high - low + 1) + offset
                hashes = substrings.hashes(starts, starts + length).view(np.int64)
                yield pd.DataFrame({"stretch": np.repeat(stretch, high - low + 1), "offset": offset, "string": hashes})

    hashed = (
        texts.join(keep(edges, "passage-edges"), ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
        .mapInPandas(strings, "stretch long, offset int, string long")
    )
    hashed = keep(hashed, "edge-strings")
    again = keep(hashed.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    partly = hashed.join(again, "string").groupBy("stretch").agg(F.collect_list("offset").alias("offsets"))
    whole = kinds.where("times > 1").select("stretch", F.lit(None).cast("array<int>").alias("offsets"))
    repeated = keep(whole.union(partly.join(whole, "stretch", "left_anti")), "repeated-stretches")
    return (
        found.join(repeated, "stretch")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("place", "offsets", "span")).alias("starts"))
    )


def cut(text: bytes, starts: list, length: int) -> tuple[bytes, int]:
    """The text without the strings at ``starts``, and how many separate runs that removes."""
    steps = np.zeros(len(text) + 1, dtype=np.int64)
    for start in starts:
        if start["offsets"] is None:
            steps[start["place"]] += 1
            steps[start["place"] + start["span"] + length] -= 1
        else:
            places = start["place"] + np.asarray(start["offsets"])
            np.add.at(steps, places, 1)
            np.add.at(steps, places + length, -1)
    removed = np.cumsum(steps)[:-1] > 0
    runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~removed].tobytes(), runs


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document: ``doc_id, n_bytes, kept, n_spans``, with ``kept`` the bytes that stay.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in the same
    document or another, is removed from all its places; overlaps count, and strings are
    judged on the input. ``n_spans`` counts the runs removed. A null text counts as empty, and
    repeated rows are places of their own. Cuts may split a character.
    """
    starts = keep(repeated_starts(docs, length), "repeated-starts")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [
                (text, 0) if found is None else cut(text, found, length)
                for text, found in zip(batch["bytes"], batch["starts"], strict=True)
            ]
            result = batch[["doc_id"]].assign(n_bytes=batch["bytes"].map(len))
            yield result.assign(kept=[k for k, _ in kept], n_spans=[n for _, n in kept])

    return _texts(docs).join(starts, ["doc_id", "text_hash"], "left").mapInPandas(
        remove, "doc_id long, n_bytes long, kept binary, n_spans long"
    )
