"""Small invented texts for the corpus operators, odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"


def sentences(rng: random.Random, n: int) -> str:
    parts = ["th", "er", "an", "ing", "ou", "le", "ß", "é", "ti", "on"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    return " ".join(word() for _ in range(n))


def documents_rows() -> list[tuple]:
    rng = random.Random(5)
    shared = sentences(rng, 60)
    texts: list[str | None] = [None, "", "  \n\t ", "one", "a b c d", "x" * 9000, "é" * 400, "á ▁b\x00c \x01"]
    texts += [sentences(rng, rng.randint(5, 300)) for _ in range(30)]
    base = texts[-1].split()
    for k in (1, 2, 3, 8, 30):  # near copies with ever more changes
        changed = base.copy()
        for i in rng.sample(range(len(base)), min(k, len(base))):
            changed[i] = "zz"
        texts.append(" ".join(changed))
    texts += [texts[-7], texts[-7], f"Ahead.\n{shared} end", f"{shared}\n{shared}", "word " * 200, sentences(rng, 12_000)]
    return [(i, t, "en", "hot" if i % 3 else None, len(t or ""), "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(documents_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
