"""Vectorised hashes of the words of a text, computed on its UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MULTIPLIER = np.uint64(0x100000001B3)
# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of splitmix64: spreads every input bit over the whole 64-bit result."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """MULTIPLIER to the powers 0 .. n-1, modulo 2**64."""
    out = np.full(n, MULTIPLIER)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space into pieces of about PIECE_BYTES, so that working arrays stay small."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = start + PIECE_BYTES
        while cut < len(data) and not IS_SPACE[data[cut]]:
            cut += 1
        yield data[start:cut]
        start = cut
    yield data[start:]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per white-space separated word, in order."""
    found = [_piece_hashes(p) for p in pieces(text.encode("utf-8", "replace"))]
    return np.concatenate(found) if len(found) > 1 else found[0]


def _piece_hashes(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = ~IS_SPACE[raw]
    letters = raw[inside]
    if not letters.size:
        return np.empty(0, dtype=np.uint64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(starts, letters.size))
    place = np.arange(letters.size) - np.repeat(starts, lengths)
    values = (letters.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run of all its words."""
    if not words.size:
        return words
    width = min(width, words.size)
    total = np.zeros(words.size - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * MULTIPLIER + words[i:words.size - width + 1 + i]
    return mix(total)
