"""Conversation repair, the conversation trie and language filters against brute force."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from curvefold.llm import conversation_repair as repair
from curvefold.llm import conversation_trie, language_id
from curvefold.llm.ordered_digest import EMPTY

# Made-up turns; the last columns clash with names that the operators use.
TURNS = "conv_id bigint, turn bigint, role string, text string, audit string, block string, a string"


def cheapest_by_trying(codes: str) -> tuple[int, str]:
    @lru_cache(None)
    def best(i: int, last: int, inserted: int) -> tuple[int, str] | None:
        found = [(0, "")] if i == len(codes) and last in (0, 3) else []
        then = 3 if last == 2 else 2
        ways = [(2, "I", 0, then)] if inserted < 3 else []
        if i < len(codes):
            fault, role = divmod(ord(codes[i]) - 65, 4)
            ways += [(3, "D", 1, last)]
            if fault < 2:
                ways += [(2 + fault, "R", 1, then)]
                ways += [(fault, "K", 1, role)] if role == then or role == 1 and last == 0 else []
        for cost, letter, read, state in ways:
            rest = best(i + read, state, 0 if read else inserted + 1)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found) if found else None

    return best(0, 0, 0)


def test_auction_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(1)
    for _ in range(3000):
        codes = "".join(repair.turn_code(rng.choice([0, 0, 0, 1, 2, 3]), rng.choice([0, 1, 2, 3, 2, 3]))
                        for _ in range(rng.randint(0, 12)))
        assert repair.cheapest_repair(codes) == repair.Auction(codes).audit() == cheapest_by_trying(codes)


def test_long_conversations_are_repaired_section_by_section():
    rng = random.Random(2)
    codes = "".join(repair.turn_code(rng.choice([0] * 9 + [1, 2, 3]), rng.choice([2 + k % 2] * 9 + [0, 1])) for k in range(200))
    assert repair.Auction(codes).audit() == cheapest_by_trying(codes)


def test_repaired_turns_follow_their_letters(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "And?"),
            (2, None, "assistant", "Sure."), (2, 5, None, " "), (3, 0, "user", None), (4, 2, "system", "Be kind."),
            (4, 3, "tool", "No. \n"), (4, None, "user", "?"), (None, 1, "user", "Lost."), (5, 7, "user", "Half a"), (5, 8, "assistant", "Ok.")]
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], TURNS).repartition(3)
    audits = repair.audit_conversations(table).persist()
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.gaps) for r in audits.collect()}
    assert got == {1: (0, 1, 0, 1, 5, "KKDKI", 2), 2: (1, 0, 0, 1, 5, "IKD", 0),
                   3: (1, 0, 0, 0, 3, "D", 0), 4: (0, 0, 0, 2, 5, "KDR", 0), 5: (0, 0, 1, 0, 1, "KK", 0)}
    turns = repair.repaired_conversations(table, audits).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in turns] == [
        (1, 0, 0, "user", "Hello.", "K"), (1, 1, 1, "assistant", "Yes!", "K"), (1, 2, 4, "user", "And?", "K"),
        (1, 3, None, "assistant", "", "I"), (2, 0, None, "user", "", "I"), (2, 1, None, "assistant", "Sure.", "K"),
        (4, 0, None, "user", "?", "K"), (4, 1, 3, "assistant", "No. \n", "R"), (5, 0, 7, "user", "Half a", "K"), (5, 1, 8, "assistant", "Ok.", "K")]
    assert repair.audit_conversations(table.limit(0)).count() == 0
    assert repair.repaired_conversations(table.limit(0), audits.limit(0)).count() == 0


def test_trie_of_long_shared_conversations(spark):
    """Conversations that part inside blocks, at their ends, and never."""
    rng = random.Random(4)
    base = [(rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None, "d e f"])) for _ in range(23)]
    plain = lambda turns: tuple((r or "", t or "") for r, t in turns)
    convs = {k: base[:cut] + [("user", f"own {k}")] * more for k, (cut, more) in enumerate(
        [(23, 0), (23, 0), (9, 3), (8, 0), (8, 2), (4, 1), (3, 5), (0, 2), (0, 0), (23, 4), (8, 0), (1, 0)], 5)}
    rows = [(k, p, r, t, "x", "x", "x") for k, turns in convs.items() for p, (r, t) in enumerate(turns, 1)]
    rows += [(k, None, None, None, "x", "x", "x") for k in convs] + [(None, 1, "user", "lost", "x", "x", "x")]
    table = spark.createDataFrame(rows, TURNS.replace("turn", "place", 1)).repartition(3)

    members: dict[tuple, list[int]] = {}
    for k, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members.setdefault(plain(turns[:d]), []).append(k)
    want = set()
    for node, inside in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(k) for k in inside if len(convs[k]) == len(node))
        want.add((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside),
                  sum(len(m) == len(node) + 1 for m in below),
                  sum(not any(len(o) > len(m) and o[:len(m)] == m for o in below) for m in below),
                  sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m),
                  hashlib.sha256(ends.encode()).hexdigest() if ends else EMPTY))
    got = [tuple(r) for r in conversation_trie.prefix_trie(table).collect()]
    assert len(got) == len(want) and set(got) == want
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    """Invented languages with letters of their own, many more than one mask holds."""
    rng = random.Random(3)
    parts = {f"l{k:02}": ["".join(rng.choices("abcdefghijklmnoprstuvzéß", k=3)) for _ in range(12)] for k in range(70)}
    text = lambda own, n: " ".join("".join(rng.choices(own, k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, text(own, 60), lang) for i, (lang, own) in enumerate(list(parts.items()) * 8)]
    odd = [(9000, None, "l01"), (9001, "12 ,.! 34", None), (9002, "", "l02"), (None, text(parts["l03"], 50), None)]
    return spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string").repartition(4)


def test_languages_of_held_out_texts(languages):
    filters = language_id.fit(languages, "doc_id % 4 <> 0")
    assert len(filters.languages) == 70 and len(filters.table) == 2
    got = {r.doc_id: r for r in language_id.identify(languages, filters).collect()}
    held = [r for r in languages.where("doc_id % 4 = 0 and doc_id < 9000").collect()]
    assert np.mean([got[r.doc_id].lang_pred == r.lang for r in held]) > 0.98
    assert [(got[k].lang_pred, got[k].score) for k in (9000, 9001, 9002)] == [("und", 0.0)] * 3
    assert got[None].lang_pred == "l03" and all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit(languages, "false")
    assert {r.lang_pred for r in language_id.identify(languages, nothing).collect()} == {"und"}


def test_filters_hold_what_was_put_in_and_know_their_chance_hits(languages):
    filters = language_id.fit(languages, "true")
    texts = pa.array(["", "qqwx xwqq wqxwq", None])
    assert (filters.hits(texts) < 3).all()
    own = pa.array([r.text for r in languages.where("lang = 'l05'").collect()])
    assert (filters.hits(own).argmax(axis=1) == filters.languages.index("l05")).all()
