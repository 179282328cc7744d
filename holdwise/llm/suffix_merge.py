"""Merging of front-coded sorted runs with a loser tree that remembers common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_coded(strings: list[bytes], starts: np.ndarray = np.zeros(0, np.int64)) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Code sorted runs that begin at ``starts``: bytes shared with the string before, lengths, and the rest."""
    sizes = np.array([len(s) for s in strings], np.int64)
    width = int(sizes.max(initial=0)) + 1
    ends = np.cumsum(sizes)
    grid = np.full((len(strings), width), -1, np.int16)
    grid[np.repeat(np.arange(len(strings)), sizes), np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)] = np.frombuffer(
        b"".join(strings), np.uint8
    )
    shared = np.zeros(len(strings), np.int64)
    if len(strings) > 1:
        differs = grid[1:] != grid[:-1]
        shared[1:] = np.where(differs.any(1), differs.argmax(1), sizes[1:])
    shared[starts] = 0
    return shared, sizes, b"".join([s[n:] for s, n in zip(strings, shared.tolist(), strict=True)])


def decoded(shared: np.ndarray, sizes: np.ndarray, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield each string of a coded run with its prefix length shared with the one before."""
    before, at = b"", 0
    for n, size in zip(shared.tolist(), sizes.tolist(), strict=True):
        before = before[:n] + rest[at : at + size - n]
        at += size - n
        yield n, before


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs; yields ``(run, prefix shared with the string before, string)``.

    Every waiting string is kept with the length of its prefix shared with the
    last winner of its match.  Of two, the one with the longer prefix is the
    smaller; only equal lengths are compared, and only beyond that prefix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    losers: list[tuple[int, bytes | None, int]] = [(0, None, -1)] * size
    empty = (-1, None, -1)

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser learns its prefix shared with the winner."""
        x, y = a[1], b[1]
        if y is None:
            return a, b
        if x is None:
            return b, a
        n, m = a[0], b[0]
        if n > m:
            return a, b
        if m > n:
            return b, a
        if x == y:
            return a, (len(x), y, b[2])
        least = min(len(x), len(y))
        while n < least and x[n] == y[n]:
            n += 1
        return (a, (n, y, b[2])) if x[n:] < y[n:] else (b, (n, x, a[2]))

    def following(run: int) -> tuple:
        found = next(runs[run], None)
        return (*found, run) if found else empty

    round_ = [following(k) if k < len(runs) else empty for k in range(size)]
    place = size
    while len(round_) > 1:
        place //= 2
        winners = []
        for k in range(0, len(round_), 2):
            winner, losers[place + k // 2] = play(round_[k], round_[k + 1])
            winners.append(winner)
        round_ = winners
    winner = round_[0]
    while winner[1] is not None:
        yield winner[2], winner[0], winner[1]
        place = (winner[2] + size) // 2
        winner = following(winner[2])
        while place:
            other = losers[place]
            if other[1] is not None and (winner[1] is None or winner[0] <= other[0]):
                winner, losers[place] = play(winner, other)
            place //= 2
