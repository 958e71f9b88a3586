"""Vectorised helpers over the bytes of an Arrow batch of texts.

Texts are handled as their UTF-8 bytes. Words are runs of bytes other than the
space and the five controls from tab to carriage return; these are all ASCII,
so splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

#: Odd multipliers of the rolling hashes, one for bytes and one for symbols.
BYTE_BASE = 0x9E3779B97F4A7C15
SYMBOL_BASE = 0xD6E8FEB86659FD93
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array and the offsets of its rows (null: empty)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The batch's column ``name``, or that field of its ``row`` column."""
    return batch.column(name) if name in batch.schema.names else batch.column("row").field(name)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 400_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer row.

    Gives each slice with the bytes and offsets of its texts. The arrays derived from
    them are several times their size, so this bounds a worker's memory by the longest
    text instead of by the batch.
    """
    for batch in batches:
        data, offsets = text_bytes(text_of(batch, text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX_A
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX_B
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any ranges of a symbol array, from prefix sums of powers."""

    #: Powers that a worker keeps for each base; longer arrays have theirs made anew.
    _KEPT = 1 << 19
    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, symbols: np.ndarray, base: int):
        n = len(symbols) + 1
        powers = self._powers.get(base)
        if powers is None or len(powers[0]) < n:
            size = max(n, self._KEPT)
            powers = tuple(
                np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                for b in (np.uint64(base), np.uint64(pow(base, -1, 1 << 64)))
            )
            if size == self._KEPT:
                self._powers[base] = powers
        self._back = powers[1]
        self._sums = np.zeros(n, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers[0][: n - 1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in ``data``, and the offsets of the rows among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a row's end also ends its last word
    before = np.concatenate([[False], solid[:-1]])
    after = np.concatenate([solid[1:], [False]])
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1_000_000) -> np.ndarray:
    """A 64-bit hash of every word, computed a block of text at a time."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + block, side="right")))
        first = starts[at]
        out[at:to] = RollingHash(data[first : ends[to - 1]], BYTE_BASE).of(starts[at:to] - first, ends[at:to] - first)
        at = to
    return out


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its lowest (ties: the first).

    Values are compared by their upper 40 bits, then by position, so the choice
    depends on the window's content alone. Takes under 2**24 values.
    """
    low = np.uint64((1 << 24) - 1)
    packed = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        packed = np.minimum(packed[:-span], packed[span:])
        span *= 2
    if span < width:
        packed = np.minimum(packed[: len(packed) - (width - span)], packed[width - span :])
    return (packed & low).astype(np.int64)


class Seeds:
    """Windows of ``width`` symbols, grouped by the seed that each one picks.

    A window picks the lowest-hashed run of ``gram`` symbols in it (winnowing), so
    equal windows pick equal seeds at the same place. Neighbouring windows with one
    seed form a stretch. For each stretch: the hash of its seed, the hash of all its
    symbols, the row, the first window's start in the row, the number of windows, and
    how far after the first start the seed lies.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, width: int, gram: int, block: int = 1_000_000):
        parts = []
        for at in range(0, max(1, len(symbols) - width + 1), block):
            part = symbols[at : at + block + width - 1]
            n = len(part) - width + 1
            if n < 1:
                break
            hashes = RollingHash(part, SYMBOL_BASE)
            grams = hashes.of(np.arange(len(part) - gram + 1), np.arange(gram, len(part) + 1))
            pick = lowest_in_windows(grams, width - gram + 1)
            start = np.arange(at, at + n)
            row = np.searchsorted(offsets, start, side="right") - 1
            whole = offsets[row + 1] >= start + width  # the window ends in its row
            turn = np.ones(n, bool)
            turn[1:] = (pick[1:] != pick[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
            first = np.flatnonzero(turn)
            end = np.append(first[1:], n)
            first, end = first[whole[first]], end[whole[first]]
            parts.append((grams[pick[first]], hashes.of(first, end + width - 1), row[first], first + at - offsets[row[first]], end - first, pick[first] - first))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 6
        self.seed, self.stretch = (x.astype(np.uint64).view(np.int64) for x in columns[:2])
        self.row, self.start, self.windows, self.shift = columns[2:]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return steps.cumsum()[:-1] > 0


def ranges(column: pa.ListArray, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of each item in a column of lists of structs, and the items' fields."""
    items = column.flatten()
    return column.value_parent_indices().to_numpy(), [items.field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names]
