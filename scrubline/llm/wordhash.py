"""Hashes of the words of many texts at once, with numpy.

Texts are joined into one buffer and every word gets a 64-bit polynomial
hash from two prefix sums, so no Python code runs per word.  Equal words
always hash alike, on every machine; different words collide with a chance
of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at once; working memory is about forty times this.
BLOCK_BYTES = 1 << 20

#: Byte -> byte with A-Z in lower case.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Which bytes stand between words, as a table of 256 booleans."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = separators((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters and digits (lower case) and non-ASCII characters.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and its inverse, grown when a longer block arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_block(texts: list[bytes], between: np.ndarray) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    data = _LOWER[data]
    inside = ~between[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    limits = np.cumsum([len(t) + 1 for t in texts])
    return np.split(words, np.searchsorted(starts, limits[:-1]))


def word_hashes(texts: pa.Array | pa.ChunkedArray, between: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """Per text, the hashes of its words in order, A-Z taken as a-z; a null text has no words."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        block.append(data)
        size += len(data)
        if size >= BLOCK_BYTES:
            yield from _hash_block(block, between)
            block, size = [], 0
    if block:
        yield from _hash_block(block, between)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(_BASE) + words[i:len(words) - width + 1 + i])
    return out
