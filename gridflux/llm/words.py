"""Words and word shingles of whole texts, hashed with NumPy over Arrow's text buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z. Text is worked through
in blocks of bytes, so memory follows the block and not the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += 32
    return mix(folded + np.uint64(1)) | np.uint64(1)


_LETTERS = _letters()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word in order the 64-bit hash and the byte it begins at; of each text the index of its first word."""
    data, starts = text_bytes(texts)
    hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            gap = np.flatnonzero(_SPACE[data[end:end + BLOCK_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + BLOCK_BYTES, len(data))
        h, b = _block_words(data[at:end], starts, at)
        hashes.append(h)
        begins.append(b)
        at = end
    begins = np.concatenate(begins)
    return np.concatenate(hashes), begins, np.searchsorted(begins, starts)


def _block_words(data: np.ndarray, starts: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    letter = ~_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + len(data))] - at
    first[edges] |= letter[edges]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.empty(0, np.uint64), begins
    word = np.cumsum(first) - 1
    place = np.arange(len(data)) - begins[np.maximum(word, 0)]
    powers = np.full(int(place[letter].max()) + 1, _ODD, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    value = np.where(letter, _LETTERS[data] * powers[np.where(letter, place, 0)], np.uint64(0))
    return mix(np.add.reduceat(value, begins)), begins + at


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles of `size` words.

    A text with fewer words has one shingle, its whole sequence of words; one
    without words has none.
    """
    words, _, first = word_hashes(texts)
    for a, b in zip(first[:-1], first[1:]):
        yield _shingles(words[a:b], size)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k:len(words) - width + 1 + k] * _ODD)
    return np.unique(total)


def pieces(batch: pa.RecordBatch, column: str, size: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with about `size` bytes of text."""
    _, starts = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
