"""Content-chosen anchor positions: equal stretches of text get anchors at equal places."""

from __future__ import annotations

import numpy as np

from gridflux.llm.words import mix

#: Bytes that name an anchor.
GRAM = 24
_BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    """The array moved so that place i holds what stood at i + by; zeros follow."""
    out = np.zeros_like(x)
    out[:max(len(x) - by, 0)] = x[by:]
    return out


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    level, width, known = _BYTES[data], 1, {}
    while width <= GRAM:
        known[width] = level
        level = level * np.uint64(0x9E3779B97F4A7C15 + 2 * width) ^ (_ahead(level, width) * np.uint64(0xD6E8FEB86659FD93))
        width *= 2
    total, at = np.zeros(len(data), np.uint64), 0
    for width in sorted(known, reverse=True):
        if GRAM & width:
            total = total * np.uint64(0xA0761D6478BD642F) + _ahead(known[width], at)
            at += width
    return mix(total) | np.uint64(1)


def anchors(data: np.ndarray, starts: np.ndarray, window: int, block: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """Positions of anchors and their hashes, for texts that begin at `starts` (the last entry ends the last text).

    Every stretch of `window` bytes inside one text holds an anchor, and which of
    its positions are anchors for it depends on its bytes alone: those with the
    smallest hash. So stretches that are equal share an anchor at the same place.
    """
    found = [_block_anchors(data[at:at + block + window], starts - at, window, block) for at in range(0, len(data), block)]
    at = np.concatenate([np.empty(0, np.int64), *[places + k * block for k, (places, _) in enumerate(found)]])
    hashes = np.concatenate([np.empty(0, np.uint64), *[h for _, h in found]])
    at, first = np.unique(at, return_index=True)
    return at, hashes[first]


def _block_anchors(data: np.ndarray, starts: np.ndarray, window: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of the stretches that begin in the first `block` bytes."""
    hashes = gram_hashes(data)
    span = window - GRAM + 1
    least = _over(hashes, span, np.minimum, _ahead)
    least[block:] = 0
    for edge in starts[np.searchsorted(starts, 1):np.searchsorted(starts, len(data) + window)]:
        least[max(edge - window + 1, 0):edge] = 0  # a stretch from here would leave its text
    at = np.flatnonzero(_over(least, span, np.maximum, _behind) == hashes)
    return at, hashes[at]


def _behind(x: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(x)
    out[by:] = x[:max(len(x) - by, 0)]
    return out


def _over(x: np.ndarray, span: int, pick, move) -> np.ndarray:
    """The extreme of each run of `span` places, by runs of doubling length."""
    width = 1
    while 2 * width <= span:
        x = pick(x, move(x, width))
        width *= 2
    return pick(x, move(x, span - width)) if span > width else x
