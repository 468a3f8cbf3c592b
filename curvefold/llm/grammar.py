"""Re-Pair compression of token ids, with access to single documents.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again, until no pair is frequent or no symbol is left. Each pass takes many pairs
at once, the most frequent first; where two of them overlap, the more frequent
one wins. Pairs never contain the end id, so a document's symbols can be expanded
without those of its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from curvefold.llm.arrow import ranges

LEAST_COUNT = 8
# Rules found in one pass, at most.
PASS_RULES = 1 << 14
# Pairs this many times rarer than the best one wait for a later pass.
NEAR_BEST = 12


def symbol_type(vocabulary: int) -> np.dtype:
    """Symbols take 16 bits if that leaves room for rules above the token ids, else 32."""
    return np.dtype("<u2" if vocabulary <= 60_000 else "<u4")


@dataclass
class Grammar:
    """Rule ``r`` stands for the symbols ``left[r], right[r]``; its symbol is
    ``first_rule + r`` and it expands to ``expansion[r]`` ids."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    expansion: np.ndarray


def _slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """A number below ``2 ** bits`` for each pair code, by hash."""
    factor = codes.dtype.type(2654435761 if codes.itemsize == 4 else 0x9E3779B97F4A7C15)
    hashed = codes * factor
    hashed >>= codes.dtype.type(8 * codes.itemsize - bits)
    return hashed


def _frequent_pairs(codes: np.ndarray, most: int) -> np.ndarray:
    """The pair codes that are nearly as frequent as the best one, best first.

    Pairs made of the new symbols may turn out more frequent than the rest.
    """
    ordered = np.sort(codes)
    starts = np.append(np.zeros(min(len(ordered), 1), np.int64), np.flatnonzero(ordered[1:] != ordered[:-1]) + 1)
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero(counts >= max(LEAST_COUNT, counts.max(initial=0) / NEAR_BEST))
    best = often[np.argsort(-counts[often], kind="stable")[:most]]
    return ordered[starts[best]]


def _replace(symbols: np.ndarray, codes: np.ndarray, pairs: np.ndarray,
             first: int) -> np.ndarray:
    """Replace the chosen pairs; ``pairs[k]`` becomes symbol ``first + k``. Changes ``symbols``."""
    # A table by hash; of pairs that share a slot only the best is found.
    slot = np.full(1 << 18, -1, np.int16)
    slot[_slots(pairs, 18)[::-1]] = np.arange(len(pairs))[::-1]
    rank = slot[_slots(codes, 18)]
    at = np.flatnonzero(rank >= 0)
    at = at[pairs[rank[at]] == codes[at]]
    rank = rank[at].astype(np.int32)
    # Of overlapping pairs the better rank stays; in a run of one pair, every other.
    while len(at):
        close = at[1:] - at[:-1] == 1
        if not close.any():
            break
        loses = np.zeros(len(at), bool)
        loses[1:] |= close & (rank[:-1] < rank[1:])
        loses[:-1] |= close & (rank[1:] < rank[:-1])
        same = np.flatnonzero(close & (rank[:-1] == rank[1:])) + 1
        run = np.flatnonzero(np.diff(same, prepend=-1) != 1)
        loses[same[(same - np.repeat(same[run], np.diff(np.append(run, len(same))))) % 2 == 0]] = True
        at, rank = at[~loses], rank[~loses]
    symbols[at] = first + rank
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    return symbols[keep]


def compress(ids: np.ndarray, vocabulary: int, end_id: int) -> tuple[np.ndarray, Grammar]:
    """Symbols and rules for ``ids`` (all below ``vocabulary``)."""
    kind = symbol_type(vocabulary)
    wide = np.uint32 if kind.itemsize == 2 else np.uint64
    bits, room = wide(8 * kind.itemsize), min(1 << 8 * kind.itemsize, vocabulary + (1 << 20)) - vocabulary
    symbols = ids.astype(kind)
    lefts, rights, made = [], [], 0
    while len(symbols) > 1 and made < room:
        codes = (symbols[:-1].astype(wide) << bits) | symbols[1:]
        inside = (symbols[:-1] != end_id) & (symbols[1:] != end_id)
        pairs = _frequent_pairs(codes[inside], min(room - made, PASS_RULES))
        if not len(pairs):
            break
        symbols = _replace(symbols, codes, pairs, vocabulary + made)
        lefts.append(pairs >> bits)
        rights.append(pairs & ((wide(1) << bits) - wide(1)))
        made += len(pairs)
    left, right = (np.concatenate([np.zeros(0, kind), *x]).astype(kind) for x in (lefts, rights))
    expansion = [1] * vocabulary
    for a, b in zip(left.tolist(), right.tolist()):
        expansion.append(expansion[a] + expansion[b])
    return symbols, Grammar(vocabulary, left, right, np.array(expansion[vocabulary:], np.uint32))


def expand(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    base = grammar.first_rule
    lengths = np.concatenate([np.ones(base, np.int64), grammar.expansion.astype(np.int64)])
    starts = np.concatenate([np.arange(base), base + np.cumsum(lengths[base:]) - lengths[base:]])
    pool = np.concatenate([np.arange(base), np.zeros(int(lengths[base:].sum()), np.int64)]).astype(np.int32)
    for r, (a, b) in enumerate(zip(grammar.left.tolist(), grammar.right.tolist())):
        at = starts[base + r]
        middle, end = at + lengths[a], at + lengths[base + r]
        pool[at:middle] = pool[starts[a]:starts[a] + lengths[a]]
        pool[middle:end] = pool[starts[b]:starts[b] + lengths[b]]
    return pool[ranges(starts[symbols], lengths[symbols])]
