"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or holds an optional system turn and then user and
assistant turns in alternation. How far a conversation has been read and which
role came last are a node of a lattice, and every edit is an arc of whole-number
cost. An auction finds the cheapest way through it: every node has a price, a
lower bound of the cost from there on. A path grows along the arc that its last
node's price pays for, and where none is paid for, the price rises to the
cheapest offer and the path takes a step back. Once prices have settled, an arc
lies on a cheapest way exactly if the price drops by its cost along it (the arc
is tight). Following tight arcs by their letters gives the first of equally
cheap repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvefold.llm.arrow import strings, text_slices

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Added for a truncated turn that stays.
TRUNCATED_COST = 1

# What was read last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The only role that may be written next, and the one that may also be kept at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
# Rows of a lattice that are settled together, from the end on.
SECTION = 8
# Turns of a conversation that are put in order together.
SLICE = 1000

REPORT = ("conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, gaps bigint")
REPAIRED = "conv_id bigint, place bigint, turn bigint, role string, text string, edit string"


def turn_code(fault: int, initial: int) -> str:
    """One letter for a turn's fault and the role it starts with (0: another)."""
    return chr(65 + 4 * fault + initial)


@lru_cache(None)
def _arcs(code: str | None, state: int) -> tuple[tuple[str, int, int, int], ...]:
    """Letter, cost, turns read and next state of all edits, by letter."""
    after = NEXT[state]
    arcs = [(INSERT, COST[INSERT], 0, after)]
    if code:
        fault, initial = divmod(ord(code) - 65, 4)
        arcs.append((DELETE, COST[DELETE], 1, state))
        if fault < DUPLICATE:
            more = TRUNCATED_COST * (fault == TRUNCATED)
            arcs.append((REROLE, COST[REROLE] + more, 1, after))
            if initial == after or initial == SYSTEM and state == START:
                arcs.append((KEEP, COST[KEEP] + more, 1, initial))
    return tuple(sorted(arcs))


class Auction:
    """Prices of the lattice of one conversation, given as one letter per turn."""

    def __init__(self, codes: str):
        self.codes = codes
        self.price = [0] * (4 * len(codes) + 4)
        self.settled = bytearray(len(self.price))
        # Where a conversation may end.
        self.settled[4 * len(codes) + START] = self.settled[4 * len(codes) + ASSISTANT] = 1
        # Paths are short, since what lies behind a section is settled already, and
        # no way out of a section costs less than the cheapest node behind it.
        for state in range(4):
            self.cost(4 * len(codes) + state)
        for end in range(len(codes), 0, -SECTION):
            first = max(end - SECTION, 0)
            self.price[4 * first:4 * end] = [min(self.price[4 * end:4 * end + 4])] * (4 * (end - first))
            for state in range(4):
                self.cost(4 * first + state)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Letter, cost and end of every arc out of a node."""
        turn, state = divmod(node, 4)
        code = self.codes[turn] if turn < len(self.codes) else None
        return [(letter, cost, 4 * (turn + read) + then) for letter, cost, read, then in _arcs(code, state)]

    def cost(self, start: int) -> int:
        """The settled price of a node: the cost of the cheapest way from it to the end."""
        price, settled, path = self.price, self.settled, [start]
        while not settled[path[-1]]:
            node = path[-1]
            offer, best = min((cost + price[end], end) for _, cost, end in self.arcs(node))
            if offer > price[node]:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            settled[node] = 1
        return price[start]

    def audit(self) -> tuple[int, str]:
        """Least cost, and the letters of the first of the cheapest repairs."""
        node, letters, total = START, [], self.cost(START)
        while node // 4 < len(self.codes) or node % 4 not in (START, ASSISTANT):
            letter, node = next((letter, end) for letter, cost, end in self.arcs(node)
                                if cost + self.cost(end) == self.price[node])
            letters.append(letter)
        return total, "".join(letters)


@lru_cache(1 << 14)
def _short_audit(codes: str) -> tuple[int, str]:
    return Auction(codes).audit()


def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and letters of the repair of a conversation given by its turn codes."""
    return _short_audit(codes) if len(codes) <= 40 else Auction(codes).audit()


def illegal_pairs(codes: str) -> int:
    """Neighbouring turns that no sound conversation has."""
    initials = [(ord(c) - 65) % 4 for c in codes]
    return sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
               for a, b in zip(initials, initials[1:]))


def _own_order(text: Column) -> list[Column]:
    """Order of a conversation's turns: null turns first, ties by role and a checksum."""
    return [F.col("turn").cast("bigint").alias("turn"), F.col("role"), F.md5(text).alias("mark")]


def _cleaned(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return (conversations.select(F.col("conv_id").cast("bigint"), "turn", role.alias("role"), text.alias("text"))
            .where("conv_id is not null"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Per ``conv_id``: ``blank``, ``duplicate`` and ``truncated`` turns (each counts
    for its first fault only), ``illegal`` pairs of neighbours, ``cost`` and
    ``audit`` of the repair, one letter per edit, and ``gaps``, the turn numbers
    missing between the first and the last. A null role or text counts as empty;
    null turn numbers come first and fill no gap; equal turn numbers are ordered
    by role and checksum of the text. Conversations hold any number of turns: a
    turn is one letter where they come together.
    """
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    marked = _cleaned(conversations).select(
        "conv_id", *_own_order(F.col("text")), end.alias("end"))
    earlier = Window.partitionBy("conv_id", "role", "mark").orderBy("turn")
    fault = (F.when(F.col("end") == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(F.col("end").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    initial = F.when(F.col("role") == "", 0).otherwise(F.position(F.substring("role", 1, 1), F.lit(INITIALS)))
    coded = marked.select("conv_id", "turn", "role", "mark", F.char(65 + 4 * fault + initial).alias("code"))
    # Short runs of turns are sorted first, then put one after another.
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "mark", "code")))
    runs = (coded.groupBy("conv_id", F.floor(F.col("turn") / SLICE).alias("run")).agg(
        F.array_join(turns["code"], "").alias("codes"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("known")))
    whole = runs.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("run", "codes")))["codes"], "").alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("known"), F.lit(0)).cast("bigint").alias("gaps"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "codes"):
            codes = strings(batch.column("codes"))
            faults = [[sum(c.count(turn_code(fault, k)) for k in range(4)) for c in codes]
                      for fault in (BLANK, DUPLICATE, TRUNCATED)]
            repairs = [cheapest_repair(c) for c in codes]
            numbers = [*faults, [illegal_pairs(c) for c in codes], [cost for cost, _ in repairs]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(n, pa.int64()) for n in numbers),
                 pa.array([audit for _, audit in repairs], pa.string()), batch.column("gaps")],
                ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "gaps"])

    return whole.mapInArrow(run, REPORT)


def repaired_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, inserted ones with an empty text.

    ``audits`` has the ``conv_id`` and ``audit`` of ``audit_conversations`` for the
    same rows. Turns are numbered by ``place`` and keep their old ``turn`` (null if
    inserted); ``edit`` is the letter of what happened to them. A conversation's
    turns pass through a task one after another, behind their letters, so that
    even a huge one is never held together.
    """
    letters = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"),
                            F.lit("").alias("role"), F.lit("").alias("mark"), F.col("audit").alias("text"))
    turns = _cleaned(conversations).select("conv_id", F.lit(1).alias("kind"), *_own_order(F.col("text")), "text")
    stream = (letters.unionByName(turns).repartition("conv_id")
              .sortWithinPartitions("conv_id", "kind", "turn", "role", "mark"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, left, state, place = None, iter(""), START, 0
        out: list[tuple] = []

        def put(turn: int | None, role: str, text: str, edit: str) -> None:
            nonlocal place
            out.append((conv, place, turn, role, text, edit))
            place += 1

        def before_next() -> str | None:
            """Write inserted turns; the letter of the next old turn, if any."""
            nonlocal state
            for letter in left:
                if letter != INSERT:
                    return letter
                state = NEXT[state]
                put(None, NAMES[state], "", INSERT)
            return None

        for batch in text_slices(batches):
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "kind", "turn", "role", "text"))
            for own, kind, turn, role, text in zip(*columns):
                if not kind:
                    before_next()
                    conv, left, state, place = own, iter(text), START, 0
                    continue
                edit = before_next()
                if edit == KEEP:
                    state = INITIALS.index(role[0]) + 1
                    put(turn, role, text, KEEP)
                elif edit == REROLE:
                    state = NEXT[state]
                    put(turn, NAMES[state], text, REROLE)
            yield _batch(out)
            out = []
        before_next()
        yield _batch(out)

    return stream.mapInArrow(run, REPAIRED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "place", "turn", "role", "text", "edit"]
    kinds = [pa.int64()] * 3 + [pa.string()] * 3
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
