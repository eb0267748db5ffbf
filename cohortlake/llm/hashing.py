"""Words of Arrow text batches as 64-bit hashes, computed with numpy and no Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Letters A-Z count as a-z; other letters keep their case. Texts are cut into words whole,
whatever their length; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_weights = np.zeros(0, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over the whole word (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _position_weights(n: int) -> np.ndarray:
    global _weights
    if len(_weights) < n:
        size = max(n, 2 * len(_weights), 256)
        _weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _weights


@dataclass
class Words:
    """Words of consecutive texts: text i has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    lowered: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, UTF-8 bytes) of consecutive rows holding about ``limit`` bytes, at least one row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """The hashed words of an Arrow string array, a bounded number of bytes at a time."""
    for first, offsets, data in text_slices(texts):
        lowered = _LOWER[data]
        inside = np.flatnonzero(_IS_WORD[data])
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[offsets] = True
        opens = np.empty(len(inside), dtype=bool)
        if len(inside):
            opens[0] = True
            opens[1:] = (inside[1:] != inside[:-1] + 1) | begins[inside[1:]]
        heads = np.flatnonzero(opens)
        starts = inside[heads]
        lengths = np.diff(np.append(heads, len(inside)))
        if len(heads):
            at = inside - np.repeat(starts, lengths)
            terms = (lowered[inside].astype(np.uint64) + np.uint64(1)) * _position_weights(int(lengths.max()))[at]
            hashes = mix(np.add.reduceat(terms, heads))
        else:
            hashes = np.zeros(0, dtype=np.uint64)
        bounds = np.searchsorted(starts, offsets)
        yield Words(first, hashes, starts, starts + lengths, bounds, lowered, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of all runs of ``size`` consecutive words; fewer words count as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + runs])
    return total
