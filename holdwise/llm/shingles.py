"""Word shingles of many texts at once, as sorted 64-bit hash sets.

Texts are lower-cased for A-Z only and cut at ASCII white space.  Word hashes
come from prefix sums over the bytes, so the cost per byte is a few vectorised
operations whatever the word lengths are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
WORDS_PER_SHINGLE = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of each word in ``data``."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        if stop < len(data):  # cut at white space, or after a word that fills the block
            gaps = np.flatnonzero(_SPACE[np.frombuffer(data, np.uint8, stop - at, at)])
            while not len(gaps) and stop < len(data):
                step = np.flatnonzero(_SPACE[np.frombuffer(data, np.uint8, min(BLOCK_BYTES, len(data) - stop), stop)])
                gaps = step[:1] + (stop - at)
                stop = stop if len(gaps) else min(len(data), stop + BLOCK_BYTES)
            stop = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        block = np.frombuffer(data, np.uint8, stop - at, at)
        n = len(block)
        up, down = (_UP, _DOWN) if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
        edge = np.diff(np.concatenate(([True], _SPACE[block], [True])).astype(np.int8))
        first, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_CODES[block] * up[:n], dtype=np.uint64)))
        hashes.append(mixed((sums[end] - sums[first]) * down[first]))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def word_lists(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Yield each text's word hashes in order; a null or blank text has none.

    Texts are worked on in groups of about one block, so memory follows the
    longest text, not the batch.
    """
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size >= BLOCK_BYTES:
            yield from _words_of(group)
            group, size = [], 0
    yield from _words_of(group)


def _words_of(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, starts = word_hashes(b"\n".join(texts))
    cuts = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield words[low:high]


def shingles_of(words: np.ndarray, width: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Hash of each ``width``-word window, or of the whole sequence if shorter."""
    width = min(width, len(words))
    n = len(words) - width + 1 if width else 0
    rolled = np.full(n, width, np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + words[k : k + n]
    return mixed(rolled)


def shingle_sets(texts: list[bytes | None], width: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """Yield each text's set of ``width``-word shingles as sorted distinct hashes.

    A text with fewer words has its whole word sequence as its only shingle; a
    null, empty or blank text has none.
    """
    for words in word_lists(texts):
        yield np.unique(shingles_of(words, width))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True if the sets share at least ``percent`` hundredths of their union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    small, large = (a, b) if len(a) < len(b) else (b, a)
    at = np.searchsorted(large, small)
    shared = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
