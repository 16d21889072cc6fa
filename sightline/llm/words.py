"""Words and lines of many texts at once, as hashes in numpy arrays.

Tasks that compare texts word by word get a whole Arrow batch of UTF-8 text. Splitting it
through Python strings costs a few hundred nanoseconds a word; here the batch's bytes are
cut at separator bytes and every piece is hashed with a few array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. These are single bytes in UTF-8, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = 1 << 16
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """base**0 .. base**(length-1), modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < length:
        size = max(length, _STEP)
        known = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, dtype=np.uint64)]), dtype=np.uint64)
        _powers[int(base)] = known
    return known[:length]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each text begins (one more for the end).

    A null counts as an empty text.
    """
    texts = pa.array(texts, type=pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    content = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return content, bounds - bounds[0]


def hash_pieces(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges are not empty, in order and do not overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # a block at a time: the power tables stay small and in cache
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _STEP, side="right")))
        origin, end = starts[first], ends[last - 1]
        products = _BYTE_VALUES[content[origin:end]] * _power_table(_BASE, int(end - origin))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(products, dtype=np.uint64)])
        begin = starts[first:last] - origin
        totals = sums[ends[first:last] - origin] - sums[begin]
        hashes[first:last] = totals * _power_table(_BASE_INVERSE, int(begin[-1]) + 1)[begin]
        first = last
    return mix(hashes)


def word_ranges(content: np.ndarray, bounds: np.ndarray,
                separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more for the end)."""
    cut = np.ones(len(content) + 1, dtype=bool)  # cut[i]: nothing joins byte i-1 to byte i
    solid = ~separators[content]
    if len(content):
        np.logical_not(solid[:-1], out=cut[1:-1])
        closing = np.ones(len(content) + 1, dtype=bool)
        np.logical_not(solid[1:], out=closing[1:-1])
        cut[bounds], closing[bounds] = True, True
        starts, ends = np.flatnonzero(cut[:-1] & solid), np.flatnonzero(closing[1:] & solid) + 1
    else:
        starts = ends = np.zeros(0, dtype=np.int64)
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of every text, and for each text the index of its first word (one more for the end).

    With ``lower``, A-Z count as a-z.
    """
    content, bounds = text_bytes(texts)
    starts, ends, firsts = word_ranges(content, bounds, separators)
    return hash_pieces(_LOWER[content] if lower else content, starts, ends), firsts


def stem_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of every word. A-Z count as a-z."""
    return hash_pieces(_LOWER[content], starts, np.minimum(ends, starts + size))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that work arrays stay small however long texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; empty when there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total *= _BASE
        total += words[k:k + count]
    return mix(total)
