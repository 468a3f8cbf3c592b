"""Segmentation of a stretch of text whose surroundings are known only in part.

A sequence of vocabulary pieces is what the merge rules make of a text exactly
when every two neighbours stay apart if merged on their own. So segmentation
is a path through the pieces found in the text, where a step between two
pieces weighs 0 if they stay apart and minus infinity if not. For every piece
that may cross the start of a stretch there is at most one such path to each
piece that may cross its end. These pairs are the finite entries of a
max-plus matrix, and the matrices of adjoining stretches multiply.
"""

from __future__ import annotations

from functools import lru_cache

# A piece that crosses a cut: where it starts and ends, counted from the cut.
State = tuple[int, int]
START: State = (0, 0)


class PieceLattice:
    """Paths through the pieces of one vocabulary (piece to score)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.stay_apart = lru_cache(1 << 16)(self._stay_apart)

    def _stay_apart(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while True:
            best = max(((self.scores[m], -i) for i in range(len(parts) - 1)
                        if (m := parts[i] + parts[i + 1]) in self.scores), default=None)
            if best is None:
                return parts == [left, right]
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def free(self, text: str, i: int) -> bool:
        """Whether no piece crosses position ``i`` of any text."""
        a, b = text[i - 1], text[i]
        return b == "▁" != a or a not in self.scores or b not in self.scores

    def _pieces(self, text: str, i: int) -> list[int]:
        """Ends of the pieces that start at ``i``; a single character always counts."""
        return [j for j in range(i + 1, min(len(text), i + self.longest) + 1)
                if j == i + 1 or text[i:j] in self.scores]

    def crossing(self, text: str, cut: int) -> list[State]:
        """All pieces that start before ``cut`` and end at or after it."""
        return [(h - cut, e - cut) for h in range(max(0, cut - self.longest), cut)
                for e in self._pieces(text, h) if e >= cut]

    def _paths(self, text: str, stop: int, first: dict[int, dict]) -> dict[int, dict]:
        """Pieces reachable from ``first`` that start before ``stop``, by their end:
        for each start, the earlier start it came from by source."""
        nodes = {e: {h: dict(src) for h, src in row.items()} for e, row in first.items()}
        for i in range(min(nodes, default=stop), stop):
            for j in self._pieces(text, i) if i in nodes else ():
                for h, sources in nodes[i].items():
                    if h == i or self.free(text, i) or self.stay_apart(text[h:i], text[i:j]):
                        nodes.setdefault(j, {}).setdefault(i, {}).update(dict.fromkeys(sources, h))
        return nodes

    def free_span(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """First and last free position of a stretch, before its end."""
        inside = range(max(start, 1), stop)
        first = next((i for i in inside if self.free(text, i)), None)
        return None if first is None else (first, next(i for i in reversed(inside) if self.free(text, i)))

    def transfer(self, text: str, start: int, stop: int) -> dict[tuple[State, State], int]:
        """The finite entries of the matrix from ``start`` to ``stop``.

        ``text`` holds the stretch and up to ``longest`` characters on each side.
        """
        sources = self.crossing(text, start) if start else [START]
        first: dict[int, dict] = {}
        for s in sources:
            first.setdefault(start + s[1], {})[start + s[0]] = {s: None}
        span = self.free_span(text, start, stop)
        if span:
            alive = {s for sources in self._paths(text, span[0], first).get(span[0], {}).values()
                     for s in sources}
            first = {span[1]: {span[1]: dict.fromkeys(alive)}}
        nodes = self._paths(text, stop, first)
        return {(s, (h - stop, e - stop)): 0 for e, row in nodes.items() if e >= stop
                for h, sources in row.items() for s in sources}

    def path(self, text: str, begin: State, start: int, end: State, stop: int) -> list[tuple[int, int]]:
        """Start and end of every piece between two known states of a stretch.

        The piece of ``end`` belongs to the stretch, that of ``begin`` does not.
        """
        source = start + begin[0]
        nodes = self._paths(text, stop, {start + begin[1]: {source: {begin: None}}})
        out, h, e = [], stop + end[0], stop + end[1]
        while (h, e) != (source, start + begin[1]):
            out.append((h, e))
            h, e = nodes[e][h][begin], h
        return out[::-1]


def multiply(a: dict[tuple[State, State], int],
             b: dict[tuple[State, State], int]) -> dict[tuple[State, State], int]:
    """Max-plus product: the best sum over the state between two stretches."""
    onward: dict[State, list] = {}
    for (middle, end), weight in b.items():
        onward.setdefault(middle, []).append((end, weight))
    out: dict[tuple[State, State], int] = {}
    for (begin, middle), weight in a.items():
        for end, more in onward.get(middle, ()):
            out[begin, end] = max(weight + more, out.get((begin, end), weight + more))
    return out
