"""Near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

The universe of shingles is partitioned by hash into segments. Two sets as similar as asked
differ in few shingles, so by the pigeonhole principle some segments must agree; documents
that share a segment's content are candidates, and candidates are compared exactly. How many
segments there are depends on the size of the sets, so sets are dealt into size bands, each
wide enough that a document's partners lie in its own band or a neighbouring one.

For each band the cheapest mixture of two kinds of segment is worked out: plain ones must
agree exactly; tolerant ones may differ by one shingle, which costs an index entry for every
shingle left out, but one of them replaces two plain ones. Small sets need tolerant segments,
for half a dozen shingles leave too little in each plain one to tell documents apart.

Large sets are first split into regions of the universe. Some region holds no more than its
share of the differing shingles, and in that region a segment agrees. So documents that meet
in a bucket are compared by short sketches of that one region, which tell apart long texts
that merely share a passage.
"""

from __future__ import annotations

import bisect
import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.llm.shingles import mix, shingle_sets
from ratelens.llm.tables import keep
from ratelens.sources.storage import Scratch

SKETCH_WORDS = 8  # 64-bit words of the sketch that buckets carry, and the fewest of any sketch

# Index entries that a segment is worth avoiding if it has fewer shingles than the key: one
# shingle may be common text, and all sets in which a segment is empty meet there.
WEAK_COSTS = {1: 10_000.0, 2: 50.0}


class Allocation(NamedTuple):
    """Segments of a region: ``plain`` of them agree exactly, ``tolerant`` up to one shingle.

    ``spare`` plain segments agree beyond the one that must, so a document leaves out all
    segments below some size while they are no more than that. The largest of the agreeing
    ones then stays on both sides.
    """

    plain: int
    tolerant: int
    spare: int


@functools.cache
def band_edges(percent: int) -> tuple[int, ...]:
    """Set sizes at which bands start; partners are at most one band apart."""
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(edges[-1] * 100 // percent + 1)
    return tuple(edges)


def _level(count: int) -> int:
    """Sets of ``count`` shingles are split into 2 ** level regions, each of about a sketch's bits."""
    return max(0, (count - 1).bit_length() - (64 * SKETCH_WORDS - 1).bit_length())


def _weak_share(mean: float, least: int) -> float:
    """The chance that a segment with ``mean`` shingles on average has fewer than ``least``."""
    return sum(math.exp(-mean) * mean**k / math.factorial(k) for k in range(least))


@functools.cache
def allocate(low: int, high: int, percent: int) -> Allocation | None:
    """The cheapest segments in each region of sets of ``low`` to ``high`` shingles and larger partners.

    None if such sets must be equal to be as similar as ``percent``.
    """
    partner = high * 100 // percent
    differing = (100 - percent) * (high + partner) // (100 + percent)
    if not differing:
        return None
    differing >>= _level(low)
    best, least = None, math.inf
    # In large sets a tolerant segment costs far more entries than the two plain ones it replaces.
    for tolerant in range((differing + 1) // 2 + 1 if differing < 20 else 1):
        needed = max(0, differing + 1 - 2 * tolerant)
        for spare in range(needed + 1):
            plain = needed + spare
            each = low / (plain + 2 * tolerant) / 2 ** _level(low)
            cost = plain + tolerant * (1 + 2 * each) + WEAK_COSTS[2] * tolerant * _weak_share(2 * each, 2)
            for fewest, penalty in WEAK_COSTS.items() if plain else ():
                weak = _weak_share(each, fewest)
                usual = plain * weak
                # The chance that a region has more weak segments than it may leave out.
                excess = math.erfc((spare + 0.5 - usual) / math.sqrt(2 * usual * (1 - weak))) / 2
                cost += penalty * excess * usual
            if cost < least:
                best, least = Allocation(plain, tolerant, spare), cost
    return best


def _tagged(entries: np.ndarray, region: np.ndarray, level: int) -> np.ndarray:
    """Index entries whose lowest five bits hold the level, and the next ``level`` bits the region."""
    shift = np.uint64(5 + level)
    return entries >> shift << shift | region.astype(np.uint64) << np.uint64(5) | np.uint64(level)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: sets as similar as ``percent`` share one or are equal."""
    count = len(shingles)
    if not count:
        return shingles
    edges = band_edges(percent)
    own = bisect.bisect_right(edges, count) - 1
    found = []
    for band in {max(own - 1, 0), own}:
        segments = allocate(edges[band], edges[band + 1] - 1, percent)
        if segments is None:
            continue
        plain, tolerant, spare = segments
        level, every = _level(edges[band]), plain + tolerant
        region = (shingles // np.uint64(64 * SKETCH_WORDS) % np.uint64(2**level)).astype(np.int64)
        # Tolerant segments take twice the share of the region that plain ones take.
        slot = ((shingles >> np.uint64(32)) * np.uint64(plain + 2 * tolerant) >> np.uint64(32)).astype(np.int64)
        slot = np.where(slot < plain, slot, plain + (slot - plain) // 2)
        segment = region * every + slot
        scrambled = mix(shingles)
        sums = np.zeros(every * 2**level, dtype=np.uint64)
        np.add.at(sums, segment, scrambled)
        label = np.arange(len(sums), dtype=np.uint64) + np.uint64(band << 32)
        used = np.ones((2**level, every), dtype=bool)
        if plain:
            sizes = np.bincount(segment, minlength=len(sums)).reshape(used.shape)[:, :plain]
            used[:, :plain] = sizes >= np.partition(sizes, spare, axis=1)[:, spare, None]
        found.append(_tagged(mix(sums + mix(label)), np.arange(len(sums)) // every, level)[used.ravel()])
        if tolerant:
            one = slot >= plain
            without = mix(sums[segment[one]] - scrambled[one] + mix(label[segment[one]]))
            found.append(_tagged(without, region[one], level))
    return np.unique(np.concatenate(found)) if found else shingles[:0]


def _as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal keys."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(_as_long(mix(total))[0])


def shingle_index(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Index entries ``signature, set_key`` of all texts; equal sets share a key."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            keys, entries = [], []
            for shingles in shingle_sets(batch["text"], words):
                key = _set_key(shingles)
                if len(shingles) and key not in seen:
                    if len(seen) >= 1_000_000:
                        seen.clear()
                    seen.add(key)
                    entries.append(signatures(shingles, percent))
                    keys.append(key)
            if entries:
                sizes = [len(e) for e in entries]
                yield pd.DataFrame(
                    {"signature": _as_long(np.concatenate(entries)), "set_key": np.repeat(np.array(keys), sizes)}
                )

    return docs.select("text").mapInPandas(index, "signature long, set_key long")


def shingle_keys(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_shingles, set_key, fine``.

    The key is null for empty sets. ``fine`` is a sketch of about a bit for each shingle.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), _set_key(s), _sketch(s)) for s in shingle_sets(batch["text"], words)]
            result = pd.DataFrame(rows, columns=["n_shingles", "set_key", "fine"])
            yield result.assign(doc_id=batch["doc_id"].to_numpy(), text_hash=batch["text_hash"].to_numpy())

    columns = "doc_id long, text_hash long, n_shingles long, set_key long, fine array<long>"
    described = _named(docs).mapInPandas(describe, columns)
    return described.withColumn("set_key", F.expr("if(n_shingles > 0, set_key, null)"))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle of the set flips, at least one bit for each shingle.

    Two sketches of equal length differ in no more bits than the sets differ in shingles. The
    length is a power of two, so that a longer sketch folds to the length of a shorter one.
    """
    bits = 64 * SKETCH_WORDS * 2 ** _level(len(shingles))
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips.astype(np.uint8) & 1, bitorder="little").view(np.int64)


def _region_sketch(sketch: str, signature: str) -> str:
    """SQL for the SKETCH_WORDS words of a sketch that cover the region of an index entry."""
    regions = f"shiftleft(1, int({signature} & 31))"
    region = f"int(shiftright({signature}, 5) & ({regions} - 1))"
    own = f"slice({sketch}, {SKETCH_WORDS} * part + 1, {SKETCH_WORDS})"
    return (
        f"aggregate(sequence({region}, int(size({sketch}) / {SKETCH_WORDS}) - 1, {regions}), "
        f"array_repeat(0L, {SKETCH_WORDS}), (sum, part) -> zip_with(sum, {own}, (s, t) -> s ^ t))"
    )


def _folded(sketch: str, word: str, length: str) -> str:
    """SQL for one word of a sketch folded to ``length`` words."""
    return f"aggregate(sequence({word}, size({sketch}) - 1, {length}), 0L, (bits, k) -> bits ^ {sketch}[k])"


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int, step: Scratch) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are as similar as ``percent``.

    Sketches rule out nearly all others, so only few texts are read again for their sets.
    """
    left = sets.select(F.col("set_key").alias("a"), F.col("fine").alias("left"), F.col("n_shingles").alias("size_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("fine").alias("right"), F.col("n_shingles").alias("size_b"))
    word = f"{_folded('left', 'i', 'length')} ^ {_folded('right', 'i', 'length')}"
    tried = (
        pairs.join(right, "b")
        .join(left, "a")
        .withColumn("length", F.least(F.size("left"), F.size("right")))
        .withColumn("differing", F.expr(f"aggregate(sequence(0, length - 1), 0, (sum, i) -> sum + bit_count({word}))"))
        .where((100 + percent) * F.col("differing") <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
    )
    pairs = step.keep(tried.select("a", "b"))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_as_long(s) for s in shingle_sets(batch["text"], words)]
            yield pd.DataFrame({"set_key": batch["set_key"], "shingles": found})

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    wanted = sets.select("set_key", "doc_id", "text_hash").join(wanted, "set_key", "left_semi")
    texts = _named(docs).join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    found = step.keep(texts.select("set_key", "text").mapInPandas(collect, "set_key long, shingles array<long>"))

    left = found.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = found.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    shared, sizes = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .where((100 + percent) * shared >= percent * sizes)
        .select("a", "b")
    )


def similar_sets(docs: DataFrame, keys: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of similar sets: ``node, component``, both set keys; lone sets are left out.

    Sets that share an index entry form a bucket. First each is compared with the bucket's
    smallest key alone, which settles buckets of near copies however large they are. What
    stays unconnected is compared with more and more of the bucket's members until every
    pair is either compared or connected through others, so no link is lost. Most pairs are
    ruled out by their sketches, and only the others leave the join and meet their sets.
    """
    bucket = Window.partitionBy("signature")
    members = keep(
        shingle_index(docs, words, percent)
        .withColumns({"low": F.min("set_key").over(bucket), "high": F.max("set_key").over(bucket)})
        .where("low < high")
        .select("signature", "set_key", F.col("set_key").alias("group"))
        .distinct(),
        "shared-signatures",
    )
    # Of documents with equal sets, one stands for all.
    sets = (
        keys.join(members.select("set_key").distinct(), "set_key", "left_semi")
        .groupBy("set_key")
        .agg(F.min_by(F.struct("doc_id", "text_hash", "n_shingles", "fine"), F.struct("doc_id", "text_hash")).alias("one"))
        .select("set_key", "one.*")
    )
    sets = keep(sets, "shingle-sets")

    step = Scratch(docs.sparkSession, "open-buckets")
    sketches = members.join(sets.select("set_key", F.col("n_shingles").alias("size"), "fine"), "set_key")
    members = step.keep(sketches.withColumn("sketch", F.expr(_region_sketch("fine", "signature"))).drop("fine"))
    differing = " + ".join(f"bit_count(x.sketch[{k}] ^ y.sketch[{k}])" for k in range(SKETCH_WORDS))
    # A region that holds no more than its share of what may differ is enough: one such has an entry in common.
    differing = f"shiftleft(bigint({differing}), int(x.signature & 31))"
    close = f"{100 + percent} * {differing} <= {100 - percent} * (x.size + y.size)"
    close += f" and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"

    groups, leaders = None, 1
    while True:
        # The limit applies before rows meet in their buckets, so a large bucket sends few.
        place = F.row_number().over(bucket.orderBy("set_key"))
        first = step.keep(members.withColumn("place", place).where(F.col("place") <= leaders).drop("place"))
        pairs = first.alias("x").join(members.alias("y"), "signature").where(
            f"x.set_key < y.set_key and x.group != y.group and {close}"
        )
        pairs = pairs.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct()
        found = step.keep(_similar(pairs, sets, docs, words, percent, step))
        # What earlier comparisons joined is carried on as one link per set, to its group.
        following = Scratch(docs.sparkSession, "open-buckets")
        groups = following.keep(connected_components(found if groups is None else found.union(groups)))
        rest = step.keep(
            members.join(first.select("signature", "set_key"), ["signature", "set_key"], "left_anti")
            .drop("group")
            .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("group", F.coalesce("component", "set_key"))
            .drop("component")
        )
        mixed = rest.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high"))
        members = following.keep(rest.join(mixed.where("low < high").select("signature"), "signature"))
        step.clear()  # all that is still needed lies in the next step's tables
        step = following
        if members.isEmpty():
            return groups
        leaders *= 16


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_shingles, component_id, component_key``.

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles
    is at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reachable by
    links, the document's own included. Documents without words link with nothing and have no
    ``component_key``, which otherwise names the group. A null ``doc_id`` is given as the
    smallest number there is. ``text_hash`` is ``xxhash64(text)`` and tells apart documents
    that share a ``doc_id``.
    """
    keys = keep(shingle_keys(docs, words), "shingle-keys")
    groups = similar_sets(docs, keys, words, percent).withColumnRenamed("node", "set_key")
    # The smallest document is found per set first: one set may belong to very many copies.
    sets = keys.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    sets = sets.join(groups, "set_key", "left").select(
        "set_key", "first", F.coalesce("component", "set_key").alias("component_key")
    )
    smallest = sets.groupBy("component_key").agg(F.min("first").alias("component_id"))
    named = keep(sets.join(smallest, "component_key").drop("first"), "set-components")
    return keys.join(named, "set_key", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "component_key",
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Documents without words all stay, but rows equal in ``doc_id`` and ``text`` stay once.
    """
    groups = near_duplicate_groups(docs, words, percent)
    one = F.struct("doc_id", "text_hash")
    kept = (
        groups.where("component_key is not null").groupBy("component_key").agg(F.min(one).alias("one"))
        .select("one.doc_id", "one.text_hash")
        .union(groups.where("component_key is null").select("doc_id", "text_hash").distinct())
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    found = rows.join(keep(kept, "kept-documents"), ["doc_id", "text_hash"], "left_semi")
    return found.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
