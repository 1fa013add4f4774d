"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters
tab to carriage return (or other separators); A-Z count as a-z. Texts are hashed a few megabytes
at a time, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = b" \t\n\v\f\r"
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 64, 256, np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes the words of texts; keeps its power tables between batches."""

    def __init__(self, separators: bytes = WHITE_SPACE, prefixes: tuple[int, ...] = ()) -> None:
        """``prefixes``: also hash the first so many bytes of each word, after the word itself."""
        self._prefixes = prefixes
        self._separates = np.isin(np.arange(256), list(separators))
        self._up = self._down = np.zeros(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index of the first text, word hashes, word offsets per text).

        Null texts have no words.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
            own = bounds[first:last + 1] - bounds[first]
            yield first, *self._words(data[bounds[first]:bounds[last]], own)
            first = last

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
        self._grow(n)
        space = self._separates[data]
        edge = np.ones(n + 1, bool)  # a word may start here, or end before here
        edge[1:n] = space[:-1]
        edge[bounds] = True
        starts = np.flatnonzero(~space & edge[:-1])
        edge[1:n] = space[1:]
        edge[bounds] = True
        ends = np.flatnonzero(~space & edge[1:]) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._up[:n], out=sums[1:])
        offsets = np.searchsorted(starts, bounds) * (1 + len(self._prefixes))
        until = np.stack([ends, *(np.minimum(starts + k, ends) for k in self._prefixes)], axis=1)
        own = (sums[until] - sums[starts][:, None]) * self._down[starts][:, None]
        return mix(own + np.arange(until.shape[1], dtype=np.uint64)).reshape(-1), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with their offsets per text.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(offsets[:-1] - out_offsets[:-1], n) + np.arange(out_offsets[-1])
    length = np.repeat(np.minimum(counts, size), n)
    out = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        word = words[np.where(inside, at + k, 0)] if len(words) else out
        out = np.where(inside, out * np.uint64(_BASE) + word, out)
    return mix(out), out_offsets
