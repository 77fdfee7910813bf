"""Words of Arrow text columns as numpy arrays, a few hundred kilobytes at a time.

A block holds the UTF-8 bytes of some whole texts back to back, so the word
bounds and hashes of thousands of texts come from a few array operations and
memory depends on the block, not on the number of rows. Words are runs of
bytes other than ASCII white space (0x20, 0x09-0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 256 << 10
#: Bytes hashed at a time, and the length from which a span is hashed on its own.
_STRETCH, _LONG_SPAN = 256 << 10, 4096
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class TextBlock:
    """Some whole texts: bytes, text bounds, and the row of the first one."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``limit`` bytes; a longer text is its own block. NULL reads as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, bounds, values = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


_POWERS = np.cumprod(np.append(np.uint64(1), np.full(_STRETCH - 1, _BASE)), dtype=np.uint64)
_INVERSE_POWERS = np.cumprod(np.append(np.uint64(1), np.full(_STRETCH - 1, _BASE_INVERSE)), dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere.

    Spans lie in rising order and don't overlap. They are worked through a
    stretch at a time, so that the power tables have a fixed length.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    sums = np.zeros(_STRETCH + 1, dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + _STRETCH, side="right")))
        stretch = data[begin : min(int(ends[last - 1]), begin + _STRETCH)]
        np.cumsum(_BYTE_CODES[stretch] * _POWERS[: len(stretch)], out=sums[1 : len(stretch) + 1])
        left, right = starts[first:last] - begin, np.minimum(ends[first:last] - begin, len(stretch))
        hashes[first:last] = mix((sums[right] - sums[left]) * _INVERSE_POWERS[left] + (right - left).astype(np.uint64))
        first = last
    for i in np.flatnonzero(ends - starts > _LONG_SPAN).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words end at ``gaps`` and never cross from one text into the next."""
    solid = ~gaps[data]
    before, after = np.empty_like(solid), np.empty_like(solid)
    if len(data):
        before[0], before[1:] = False, solid[:-1]
        after[-1], after[:-1] = False, solid[1:]
        edges = offsets[1:-1]
        before[edges[edges < len(data)]] = False
        after[edges[edges > 0] - 1] = False
    kind = np.int32 if len(data) < 1 << 31 else np.int64
    return np.flatnonzero(solid & ~before).astype(kind), np.flatnonzero(solid & ~after).astype(kind) + 1


def text_of(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index within the block of the text that holds each start byte."""
    return (np.searchsorted(offsets, starts, side="right") - 1).astype(np.int32)


def window_hashes(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``width`` words inside one text, and the index of its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    rolled = hashes[:count].copy()
    for step in range(1, width):
        rolled = rolled * _BASE + hashes[step : step + count]
    inside = np.flatnonzero(owners[:count] == owners[width - 1 :])
    return mix(rolled[inside]), inside
