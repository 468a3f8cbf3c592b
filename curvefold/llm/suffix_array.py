"""Suffix arrays by induced sorting, and common prefixes of neighbours.

The steps follow the linear-time construction: suffixes are classed as larger
or smaller than the next one; the leftmost smaller ones are sorted by their
substrings, named, and ordered recursively; all others are induced from them in
two scans. A scan takes whole buckets of one first byte at a time, so NumPy does
the work.
"""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number (zeros after the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(data)]
    return out


def _same(words: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``sizes`` bytes from ``a`` and from ``b`` on are equal."""
    equal = np.ones(len(a), bool)
    alive, done = np.arange(len(a)), 0
    while len(alive):
        left = np.clip(sizes[alive] - done, 0, 8)
        skip = ((8 - left) * 8).astype(np.uint64)
        differ = ((words[a[alive] + done] ^ words[b[alive] + done]) >> np.minimum(skip, np.uint64(63))) > 0
        equal[alive[differ]] = False
        done += 8
        alive = alive[~differ & (sizes[alive] > done)]
    return equal


class _Buckets:
    """A text with its end mark, ready for inducing."""

    def __init__(self, data: np.ndarray):
        self.text = np.concatenate([data.astype(np.uint16) + np.uint16(1), np.zeros(1, np.uint16)])
        n = len(self.text)
        changes = np.flatnonzero(self.text[1:] != self.text[:-1])
        run = np.diff(np.concatenate([[-1], changes]))
        self.smaller = np.append(np.repeat(self.text[changes] < self.text[changes + 1], run), True)
        self.leftmost = np.flatnonzero(self.smaller & ~np.concatenate([[True], self.smaller[:-1]]))
        counts = np.bincount(self.text, minlength=257)
        self.tails = np.cumsum(counts)
        self.heads = self.tails - counts
        self.present = np.flatnonzero(counts)
        self.size = n

    def _by_first(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stable grouping by first byte: suffixes, bytes, place in the group, counts."""
        first = self.text[suffixes]
        order = np.argsort(first, kind="stable")
        first = first[order]
        counts = np.bincount(first, minlength=257)
        place = np.arange(len(first)) - (np.cumsum(counts) - counts)[first]
        return suffixes[order], first, place, counts

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """Order of all suffixes, given that of the leftmost smaller ones."""
        out = np.full(self.size, -1, np.int32)
        suffixes, first, place, counts = self._by_first(leftmost)
        marks = self.tails - counts
        out[marks[first] + place] = suffixes
        heads = self.heads.copy()

        def add(found: np.ndarray, wanted: np.ndarray, ends: np.ndarray, sign: int) -> None:
            before = found[found > 0] - 1
            before = before[self.smaller[before] == wanted]
            if len(before):
                suffixes, first, place, counts = self._by_first(before)
                out[ends[first] + (place if sign > 0 else -1 - place)] = suffixes
                ends += sign * counts

        for c in self.present:
            done = self.heads[c]
            while done < heads[c]:
                stop = heads[c]
                add(out[done:stop].copy(), False, heads, 1)
                done = stop
            if marks[c] < self.tails[c]:
                add(out[marks[c]:self.tails[c]].copy(), False, heads, 1)
        tails = self.tails.copy()
        for c in self.present[::-1]:
            done = self.tails[c]
            while done > tails[c]:
                stop = tails[c]
                add(out[stop:done][::-1], True, tails, -1)
                done = stop
            add(out[self.heads[c]:heads[c]][::-1], True, tails, -1)
        out[0] = self.size - 1
        return out


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a reduced text by their first ``depth`` names.

    Each level sorts pairs of names of the level below, among those that still
    share a name.
    """
    rank, step = names.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while step < depth:
        ordered = rank[order]
        fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        who = order[at]
        after = np.where(who + step < len(rank), rank[np.minimum(who + step, len(rank) - 1)] + 1, 0)
        own = rank[who]
        again = np.lexsort((after, own)) if int(own.max()) >= 1 << 31 else np.argsort((own << 32) | after, kind="stable")
        order[at] = who[again]
        own, after = own[again], after[again]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (after[1:] != after[:-1])])
        rank = rank.copy()
        rank[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        if step == 1:  # ranks are places from here on, for untied names too
            rank[order[~tied]] = np.flatnonzero(~tied)
        step *= 2
    return order


def suffix_array(data: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes of ``data`` by their first ``depth`` bytes at least."""
    if not len(data):
        return np.zeros(0, np.int32)
    buckets = _Buckets(data)
    leftmost = buckets.leftmost
    if len(leftmost) > 1:
        sizes = np.zeros(buckets.size, np.int64)
        sizes[leftmost[:-1]] = np.diff(leftmost) + 1
        sorted_ = buckets.induce(leftmost)
        is_left = np.zeros(buckets.size, bool)
        is_left[leftmost] = True
        by_part = sorted_[is_left[sorted_]]
        a, b = by_part[1:-1], by_part[2:]  # the end mark comes first and stands alone
        ends = (a + sizes[a] > len(data)) | (b + sizes[b] > len(data))
        new = np.concatenate([[True, True][:len(by_part)], (sizes[a] != sizes[b]) | ends])
        check = np.flatnonzero(~new)
        new[check] = ~_same(words, by_part[check - 1], by_part[check], sizes[by_part[check]])
        name = np.zeros(buckets.size, np.int32)
        name[by_part] = np.cumsum(new) - 1
        # Leftmost smaller suffixes are at least two bytes apart.
        leftmost = leftmost[_order_names(name[leftmost], depth // 2 + 1)]
    return buckets.induce(leftmost)[1:]


def common_prefixes(data_words: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Per position of the text, the bytes its suffix shares with the one sorted
    before it, up to ``most``; positions absent from ``order`` have none."""
    out = np.zeros(len(data_words), np.int64)
    a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    done = 0
    while len(a) and done < most:
        inside = np.maximum(a, b) + done < len(data_words)
        a, b = a[inside], b[inside]
        differ = data_words[a + done] ^ data_words[b + done]
        whole = differ == 0
        shared = np.where(whole, 8, 0)
        for k in range(1, 8):
            shared += ~whole & ((differ >> np.uint64(64 - 8 * k)) == 0)
        out[b] = done + shared
        a, b, done = a[whole], b[whole], done + 8
    return np.minimum(out, most)
