"""Blocks of text that can hold a repeated passage.

Every passage of ``PASSAGE`` bytes has one anchor: its gram of ``GRAM`` bytes
with the smallest hash, the first of them if several are equal. Equal passages
have equal anchors. Neighbouring passages with one anchor form a block, so the
passages of a document are cut into blocks, and a passage can only repeat in
blocks with an equal anchor.
"""

from __future__ import annotations

import numpy as np

from curvefold.llm.arrow import ranges

PASSAGE = 100
GRAM = 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two adjoining stretches as one."""
    x = (left ^ (left >> np.uint64(32))) * _ODD + right
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes (a power of two) from each position on."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    size = 1
    while size < GRAM:
        h = _join(h[:max(len(h) - size, 0)], h[size:])
        size *= 2
    return h


def passage_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the passage that starts at each of the places ``at``."""
    grams = gram_hashes(data)
    out = grams[at]
    for k in range(GRAM, PASSAGE, GRAM):
        out = _join(out, grams[at + min(k, PASSAGE - GRAM)])
    return out


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among ``width`` neighbours from each position on."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def blocks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start and number of passages of all blocks.

    ``data`` holds texts one after another, ``starts`` where each begins, and
    the end. No block crosses a text; texts shorter than a passage have none. A
    block of n passages is ``n + PASSAGE - 1`` bytes long.
    """
    passages = ranges(starts[:-1], np.maximum(np.diff(starts) - PASSAGE + 1, 0))
    if not len(passages):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_hashes(data)
    # The low bits hold the place of a gram, so that the first of equal ones wins.
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    places = np.arange(len(grams), dtype=np.uint64)
    anchors = (_window_minimum((grams & ~low) | places, PASSAGE - GRAM + 1) & low).astype(np.int64)[passages]
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(first, len(anchors)))
    begin = passages[first]
    last = begin + counts + (PASSAGE - 1 - GRAM)
    content = counts.astype(np.uint64)
    for k in range(0, 2 * PASSAGE, GRAM):
        content = _join(content, grams[np.minimum(begin + k, last)])
    return grams[anchors[first]], content, begin, counts
