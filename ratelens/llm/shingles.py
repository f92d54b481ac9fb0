"""Word shingles of texts as sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

GROUP_BYTES = 2_000_000  # texts are hashed in groups of about this size

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]  # A-Z count as a-z
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that close ones end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    result = np.full(count, base, dtype=np.uint64)
    result[:1] = 1
    return np.multiply.accumulate(result)


def shingle_sets(texts: Sequence[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    Words are what white space (blank, tab, line ends) separates, with A-Z in lower case. A
    text with fewer words is a single shingle, one without words or a null has none.
    """
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield from _hashed(group, words)
            group, size = [], 0
    yield from _hashed(group, words)


def _hashed(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    if not texts:
        return
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    # A word is the difference of two running sums, shifted back to its own start.
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[joined] * powers(_BASE, len(joined)), dtype=np.uint64, out=sums[1:])
    edges = np.flatnonzero(np.diff(_BLANK[joined].astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    hashes = mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(joined))[starts])
    # Words of each text, then shingles that do not leave it.
    limits = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first = np.searchsorted(starts, limits + 1)
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        runs = mix(runs + padded[k : k + len(hashes)])
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = mix(short + hashes[k : k + 1])
            yield short
        else:
            yield np.empty(0, dtype=np.uint64)
