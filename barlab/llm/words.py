"""Words of many texts at once: boundaries and 64-bit hashes as NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13. In UTF-8 these
bytes never occur inside another character, so texts are cut without decoding them. A text is
never split; memory for a block is about 60 bytes per byte of text in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; grown by doubling and kept by the process."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        length = 1 << max(size, BLOCK_BYTES).bit_length()
        table = np.full(length, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Block:
    """Some whole texts: their bytes, and where each text begins and ends in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole texts of about ``block_bytes``. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = bounds[row : stop + 1]
        yield Block(row, data[part[0] : part[-1]], part - part[0])
        row = stop


@dataclass
class Words:
    """Words of a block in order. ``first[i]:first[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(block: Block) -> Words:
    inside = ~_SPACE[block.data]
    edge = np.ones(len(inside) + 1, dtype=bool)
    edge[1:-1] = False
    edge[block.bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def span_hashes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    lower: bool = False,
    keep: np.ndarray | None = None,
) -> np.ndarray:
    """Hash of the bytes of each span; equal bytes, wherever they stand, give equal hashes.

    ``lower`` reads A-Z as a-z. ``keep`` marks the bytes that count; the others are skipped.
    """
    codes = _CODES[_LOWER] if lower else _CODES
    values = codes[data]
    if keep is None:
        order_at_start = starts
        values *= _power_table(_BASE, len(data))[: len(data)]
    else:
        order = np.concatenate(([0], np.cumsum(keep)))
        order_at_start = order[starts]
        values *= _power_table(_BASE, len(data) + 1)[order[:-1]]
        values[~keep] = 0
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    shift = _power_table(_BASE_INVERSE, len(data) + 1)[order_at_start]
    return mix((total[ends] - total[starts]) * shift)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by the run's first word."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which windows of a block's word list lie inside one text."""
    count = max(int(first[-1]) - size + 1, 0)
    whole = np.zeros(count + 1, dtype=np.int64)
    begins = first[:-1]
    stops = np.maximum(first[1:] - size + 1, begins)
    np.add.at(whole, np.minimum(begins, count), 1)
    np.add.at(whole, np.minimum(stops, count), -1)
    return np.cumsum(whole)[:-1] > 0
