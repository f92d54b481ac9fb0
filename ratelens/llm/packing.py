"""Packing token sequences: as few fixed-length training sequences as possible.

How pieces combine depends only on how many there are of each length, and a sequence of 2048
tokens has at most 2048 lengths. So Spark counts lengths, the plan is made from those few
counts, and every piece finds its place from its rank among pieces of its length.

The plan first fixes combinations that dominate every alternative (Martello and Toth's
reduction): a piece with a partner that fills the sequence exactly, or whose partner is as
large as any set that could take its place. Best fit places the rest, longest first.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep

BYTES_AT_ONCE = 4 << 20  # of token ids that leave a task together, about
RANKED_TOGETHER = 5_000  # pieces of one length that a task sorts at once, about; 40 MB at 2048 tokens
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)  # how byte-level BPE vocabularies of this kind cut text into words


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level BPE files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Token ids of texts under a byte-level BPE vocabulary file, as little-endian uint32."""

    def __init__(self, vocabulary: str) -> None:
        described = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        characters = byte_characters()
        ranks = {
            bytes(characters[c] for c in token): rank
            for token, rank in described["model"]["vocab"].items()
            if token not in special
        }
        self._special = set(special)
        self._encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> bytes:
        # As an array, ids never become Python numbers, which would take most of the time.
        ids = self._encoding.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
        return ids.astype("<u4", copy=False).tobytes()


@functools.lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str) -> Tokenizer:
    """The vocabulary's tokenizer, made once per worker process."""
    return Tokenizer(vocabulary)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Documents as token pieces: ``doc_id, piece, start, length, ids``.

    ``vocabulary`` is the text of a byte-level BPE vocabulary file. ``end_id`` follows each
    document. Documents longer than ``capacity`` are cut into pieces of that length, of which
    the first may be shorter; all others stay whole. ``ids`` holds little-endian uint32
    values. A null text counts as empty. Repeated rows are packed like any others.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary)
        for batch in batches:
            rows, held = [], 0
            for row, text in enumerate(batch["text"]):
                ids = tokenizer.encode(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [
                    (row, piece, a, b - a, ids[4 * a : 4 * b])
                    for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                ]
                held += len(ids)
                if held >= BYTES_AT_ONCE:
                    yield pieces_of(batch, rows)
                    rows, held = [], 0
            if rows:
                yield pieces_of(batch, rows)

    def pieces_of(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, piece, start, length, ids = zip(*rows, strict=True)
        columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
        columns = [batch["doc_id"].take(pa.array(row)), *columns, pa.array(ids, pa.binary())]
        return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def combine(lengths: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """A packing plan: combinations of lengths, each with how often it is used.

    ``lengths`` maps a piece length to the number of such pieces.
    """
    left = {length: n for length, n in lengths.items() if n}
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(*combination: int) -> None:
        first, last = combination[0], combination[-1]
        times = left[first] if len(combination) == 1 else min(left[first], left[last])
        if len(combination) == 2 and first == last:
            times = left[first] // 2
        if times:
            plan.append((combination, times))
            for length in combination:
                left[length] -= times
            for length in set(combination):
                if not left[length]:
                    del left[length]

    changed = True
    while changed:
        changed = False
        before = len(plan)
        sums = reachable_sums(left, capacity)
        for length in sorted(left, reverse=True):
            if length not in left:
                continue
            # The largest total that could share a sequence with this piece.
            room = sums & ((1 << (capacity - length + 1)) - 1)
            largest = room.bit_length() - 1
            if not largest:
                fix(length)
            elif largest in left:
                fix(length, largest)
        changed = len(plan) > before

    # Best fit, longest first. Sequences with equal room and content are handled together.
    open_by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(n, each)
                for size, times in ((each, full), (rest, 1)):
                    if size and times:
                        contents = open_by_room[capacity - size * length]
                        contents[(length,) * size] = contents.get((length,) * size, 0) + times
                break
            contents = open_by_room[room]
            combination, times = contents.popitem()
            used = min(times, n)
            if times > used:
                contents[combination] = times - used
            if not contents:
                del open_by_room[room]
            fuller = open_by_room[room - length]
            fuller[combination + (length,)] = fuller.get(combination + (length,), 0) + used
            n -= used
    return plan + [item for contents in open_by_room.values() for item in contents.items()]


def reachable_sums(lengths: Mapping[int, int], capacity: int) -> int:
    """Totals up to ``capacity`` that some of the pieces add up to, as the bits of a number."""
    sums, mask = 1, (1 << (capacity + 1)) - 1
    for length, n in lengths.items():
        n, times = min(n, capacity // length), 1
        while n:
            used = min(times, n)
            sums |= (sums << (length * used)) & mask
            n, times = n - used, times * 2
    return sums


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, where its pieces go: rows of (first rank, first sequence, offset)."""
    found, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for combination, times in plan:
        offset = 0
        for length in combination:
            found[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in found.items()}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as can be found.

    Sequences are numbered from 0, and pieces in one follow each other without gaps. Ranks
    among pieces of one length are taken within groups hashed from the document, so that a
    length held by a third of all pieces spreads over many tasks. The plan that travels to
    the tasks grows with the number of lengths, not of pieces.
    """
    stored = keep(pieces, "token-pieces")
    lengths = {r["length"]: r["count"] for r in stored.groupBy("length").count().toLocalIterator()}
    where = places(combine(lengths, capacity))

    groups = F.lit([1 + lengths.get(n, 0) // RANKED_TOGETHER for n in range(capacity + 1)])
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.get(groups, F.col("length"))).cast("int")
    counts = keep(stored.groupBy("length", group.alias("group")).count(), "piece-counts")
    before = "coalesce(sum(count) over (partition by length order by group"
    before += " rows between unbounded preceding and 1 preceding), 0)"
    firsts = counts.select("length", "group", F.expr(before).alias("first"))
    ranked = (
        stored.withColumn("group", group)
        .withColumn(
            "within",
            F.expr("row_number() over (partition by length, group order by doc_id, piece, crc32(ids)) - 1"),
        )
        .join(firsts, ["length", "group"])
        .withColumn("rank", F.col("first") + F.col("within"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        result = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for one in np.unique(lengths):
            mine, table = lengths == one, where[one]
            row = table[np.searchsorted(table[:, 0], ranks[mine], side="right") - 1]
            result[mine, 0] = row[:, 1] + ranks[mine] - row[:, 0]
            result[mine, 1] = row[:, 2]
        return pd.DataFrame(result, columns=["sequence_id", "offset"])

    found = ranked.withColumn("place", place("length", "rank"))
    return found.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Documents cut into token pieces and packed: see :func:`cut_pieces`, :func:`pack_pieces`."""
    return pack_pieces(cut_pieces(docs, vocabulary, capacity), capacity)
