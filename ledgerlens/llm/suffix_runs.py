"""Sorted runs of strings that never compare a known common prefix again.

A run is written front-coded: for each string, the length of the prefix that it shares
with the one before, and the rest. These lengths also steer the merge. In a loser tree
each waiting string knows how long a prefix it shares with the last winner. Of two
waiting strings, the one that shares more is the smaller; only on a tie are characters
compared, from that length on.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

Entry = tuple[bytes, bytes]  # the string and what belongs to it
_HEAD = struct.Struct("<III")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which ``known`` bytes need no comparison."""
    end, at, step = min(len(a), len(b)), known, 64
    while at < end:
        x, y = a[at : at + step], b[at : at + step]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return at + (size - (differ.bit_length() + 7) // 8 if differ else size)
        at += step
        step *= 2
    return end


def front_coded(entries: Iterable[Entry]) -> bytes:
    """Sorted entries as one run."""
    out, last = [], b""
    for text, rest in entries:
        shared = common_prefix(last, text)
        out += _HEAD.pack(shared, len(text) - shared, len(rest)), text[shared:], rest
        last = text
    return b"".join(out)


def decoded(run: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """The entries of a run, each after the prefix length shared with the one before."""
    at, last = 0, b""
    while at < len(run):
        shared, more, rest = _HEAD.unpack_from(run, at)
        at += _HEAD.size
        last = last[:shared] + run[at : at + more]
        yield shared, last, run[at + more : at + more + rest]
        at += more + rest


def merged(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """All entries of the runs in order, each after the prefix length shared with the one before."""
    sources = [decoded(r) for r in runs]
    size = 1 << max(0, len(sources) - 1).bit_length()
    #: For each run: prefix length shared with the last winner, string, rest; or None at its end.
    heads = [next(s, None) for s in sources] + [None] * (size - len(sources))

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser of two runs' heads; the loser's length is set against the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        shared = common_prefix(x[1], y[1], x[0])
        if x[1][shared : shared + 1] <= y[1][shared : shared + 1]:
            heads[b] = (shared, *y[1:])
            return a, b
        heads[a] = (shared, *x[1:])
        return b, a

    losers = [0] * size
    winners = list(range(size))
    while len(winners) > 1:  # the first round, from the leaves up
        level = len(winners) // 2
        games = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level : 2 * level] = [lost for _, lost in games]
        winners = [won for won, _ in games]
    best = winners[0]
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
