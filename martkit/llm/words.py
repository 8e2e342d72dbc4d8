"""Words of whole Arrow text columns as numpy arrays: offsets and 64-bit names, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone and whole.
CHUNK_BYTES = 2_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


mixed = _mixed
_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x5851F42D4C957F2D)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of several texts, in order: row of the text, byte offsets in data, and name."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray
    first: np.ndarray  # first[k] .. first[k + 1]: the words of text k


def words(column: pa.Array, kept: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words are maximal runs of bytes that `kept` marks; equal words get equal names. A null text has none."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = kept[data]
    left, right = np.zeros(len(data), bool), np.zeros(len(data), bool)
    left[1:], right[:-1] = inside[:-1], inside[1:]
    edges = offsets[1:-1]
    left[edges[edges < len(data)]] = False
    right[edges[edges > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~left), np.flatnonzero(inside & ~right) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, row, start, end, np.zeros(0, np.uint64), first)
    value = _BYTE_VALUES[data]
    value[~inside] = 0
    place = np.arange(len(data))
    place[start[0]:] -= np.repeat(start, np.diff(np.append(start, len(data))))
    place[~inside] = 0
    value *= powers(_BASE, int((end - start).max()))[place]
    name = _mixed(np.add.reduceat(value, start) + (end - start).astype(np.uint64))
    return Words(data, row, start, end, name, first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each begins."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def grams(name: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Names of the n consecutive words from each position that has so many after it."""
    if len(name) < n:
        return np.zeros(0, np.uint64)
    base = int(_mixed(np.array([2 * seed + 1], np.uint64))[0]) | 1
    total, length, block, size = np.zeros(len(name) + 1, np.uint64), 0, name, 1  # block: of `size` words from each position
    while size <= n:
        power = np.uint64(pow(base, size, 1 << 64))
        if n & size:
            m = len(name) - length - size + 1
            total, length = total[:m] * power + block[length:length + m], length + size
        if 2 * size <= n:
            block = block[:-size] * power + block[size:]
        size *= 2
    return _mixed(total)


def chunks(batches: Iterable[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        if batch.num_rows:
            lengths = batch.column(text).cast(pa.large_binary()).fill_null(b"")
            _, offsets, _ = lengths.buffers()
            ends = np.frombuffer(offsets, np.int64, len(lengths) + 1, lengths.offset * 8)
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
                yield batch.slice(at, to - at)
                at = to
