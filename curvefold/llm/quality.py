"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once. The ledger stores what was measured and one bit
per failed rule, so a policy is only a set of rules: applying another one, or
asking what a rule alone removes, never reads the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8

# Rules by name, in the order of their bits; each says when measurements fail.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "shouting": lambda m: 10 * m["n_marks"] > 3 * m["n_words"],
    "stutter": lambda m: 5 * m["n_stutter"] > m["n_words"],
    "few_letters": lambda m: 2 * m["n_letters"] < m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 50 * m["n_words"]),
}
BASE = ("few_words", "repeated_windows")
# What each version of the policy rejects.
POLICIES = {1: BASE, 2: tuple(RULES)[:5], 3: tuple(RULES)}


def bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def mask(version: int) -> int:
    """The failure bits that a policy looks at."""
    return sum(map(bit, POLICIES[version]))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, wherever Spark moves it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more in the array."""
    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(pairs, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"])
                                               | (x["h"] == F.get(p, k + 1)["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"])

    windows = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    return F.coalesce(_let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0))


def _measured(text: Column) -> Column:
    """What the rules need to know of a text. Words are runs of anything but
    ASCII white space."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return _let(words, lambda w: _let(lines, lambda x: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", F.lit(""))).alias("n_symbols"),
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.char_length(F.regexp_replace(text, r"[^!]+", F.lit(""))).alias("n_marks"),
        F.size(F.filter(w, lambda v, i: v == F.get(w, i - 1))).alias("n_stutter"),
        F.char_length(F.regexp_replace(text, r"\P{L}+", F.lit(""))).alias("n_letters"),
        _repeated_words(w).alias("n_repeat_words"))))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_marks", "n_stutter", "n_letters",
            "n_repeat_words")


def ledger(documents: DataFrame) -> DataFrame:
    """Every document with its measurements and failure bits.

    Adds ``ledger``, a struct of ``MEASURES`` and ``failures``, the bits of the
    rules that the whole text fails. A null text has no words. A column of that
    name in ``documents`` is replaced.
    """
    def entry(m: Column) -> Column:
        failed = [F.when(test(m), F.lit(bit(rule))).otherwise(F.lit(0)) for rule, test in RULES.items()]
        return F.struct(*(m[c].alias(c) for c in MEASURES), reduce(Column.bitwiseOR, failed).alias("failures"))

    return documents.withColumn("ledger", _let(_measured(F.coalesce("text", F.lit(""))), entry))


def apply_policy(marked: DataFrame, version: int) -> DataFrame:
    """Adds ``kept``, or replaces it: whether the policy finds no failure in the ledger."""
    return marked.withColumn("kept", F.col("ledger.failures").bitwiseAND(F.lit(mask(version))) == 0)


def ablation(marked: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only it removes."""
    seen = F.col("ledger.failures").bitwiseAND(F.lit(mask(version)))
    counts = marked.groupBy(seen.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bit(r)).alias("bit")) for r in POLICIES[version]])
    return (counts.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("removed_alone")))
