"""Vectorised word handling over Arrow text columns.

Words are maximal runs of bytes other than ASCII white space.  Everything works
on the UTF-8 buffers of a batch at once, so the cost per word is a few array
operations rather than a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between words if words are to hold ASCII letters, digits and other scripts only.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUE = np.random.default_rng(0x5EED).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each, whole rows only.

    Null texts become empty ones.  A longer text is a slice of its own.
    """
    for batch in batches:
        i = batch.schema.get_field_index(column)
        if not batch.num_rows:
            continue
        batch = batch.set_column(i, column, batch.column(i).cast(pa.large_string()).fill_null(""))
        offsets = text_bytes(batch.column(i))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more at the end)."""
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words in each text.

    ``cuts`` marks bytes that start a new word although none ends before them.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] = inside[1:-1][filled]  # a word never runs on into the next text
    ends[filled[1:] - 1] = inside[1:-1][filled[1:] - 1]
    if cuts is not None:
        starts |= cuts
        ends[:-1] |= cuts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = 1 << len(data).bit_length()
        _powers = tuple(
            np.cumprod(np.where(np.arange(size) > 0, np.uint64(b), np.uint64(1)), dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 2**64))
        )
    values = (_BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE)[data]
    values *= _powers[0][: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def word_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words themselves as one Arrow array."""
    lengths = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=lengths[1:])
    packed = data[~_SPACE[data]]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(packed)])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, as sorted 64-bit hashes.

    Returns all hashes text after text, and where each text's start.  A text
    with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=first[1:])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):  # missing words of a short text count as zeros
        shifted = np.zeros(len(words), np.uint64)
        shifted[: len(words) - k] = words[k:]
        if k:
            last = np.concatenate([first[1:] - j for j in range(1, k + 1)])
            last = last[(last >= 0) & (last >= np.tile(first[:-1], k))]
            shifted[last] = 0
        rolled = mix(rolled + np.uint64(k + 1)) + shifted
    rolled = mix(rolled)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    keep = np.arange(len(words)) - np.repeat(first[:-1], counts) < np.repeat(sizes, counts)
    rolled = rolled[keep]
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rolled[a:b].sort()
    fresh = np.ones(len(rolled), bool)
    fresh[1:] = rolled[1:] != rolled[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    total = np.zeros(len(rolled) + 1, np.int64)
    np.cumsum(fresh, out=total[1:])
    return rolled[fresh], total[bounds]
