"""Language of texts, by filters of the letter sequences that each language uses.

One Bloom filter per language would be asked one by one. Here their bits lie
side by side: a slot holds one bit for every language, so looking up a sequence
(an n-gram) gives the set of all languages that use it as a bit mask. The bits
of a text's n-grams are counted per language, the hits that a filter of such a
fill gives by chance are taken off, and the language with the most hits left
wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.arrow import strings, text_slices
from curvefold.session import scratch_path

# About so many texts of each language take part in training.
SAMPLE = 5000
# Letters in an n-gram; the blank before and after a word counts as one.
GRAMS = (2, 3, 4, 5)
# An n-gram belongs to the languages that use it this often, compared with the
# one that uses it most.
LEAST_RATE = 0.5
LEAST_SEEN = 3
# Slots of the filters and slots asked for an n-gram.
SLOTS = 1 << 20
PROBES = 3
# Language of texts without any letter.
UNKNOWN = "und"

_BLANK = 32


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of letters, the number of each word met, and the text it is in."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
    split = pc.ascii_split_whitespace(letters)
    coded = pc.dictionary_encode(split.flatten())
    words = strings(coded.dictionary)
    met, text = coded.indices.to_numpy(), pc.list_parent_indices(split).to_numpy()
    if "" in words:  # before a leading blank and behind a trailing one
        real = met != words.index("")
        met, text = met[real], text[real]
    return words, met, text


def _grams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all n-grams of the words and the word of each, length by length."""
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    blank = letters == _BLANK
    word = np.cumsum(blank) - 1
    # An n-gram may start or end with a blank, but not hold one inside.
    rolled, whole = letters, np.ones(len(letters), bool)
    for n in range(2, max(GRAMS) + 1):
        if len(rolled) < 2:
            break
        rolled = _mix(rolled[:-1]) + letters[n - 1:]
        whole = whole[:-1] & ~blank[n - 2:-1] if n > 2 else whole[:-1]
        if n in GRAMS:
            # Two blanks in a row hold an empty word.
            here = np.flatnonzero(whole if n > 2 else ~(blank[:-1] & blank[1:]))
            yield _mix(rolled[here] + np.uint64(n)), word[here]


@dataclass
class LanguageFilters:
    """``table[i, slot]`` holds one bit for each of the languages from 64 * i on."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self) -> None:
        fill = [((self.table[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(self.languages))]
        # Chance that a filter holds an n-gram that was never put in.
        self.by_chance = np.array(fill) ** PROBES

    def hits(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, how many n-grams the language uses, less those
        found by chance."""
        words, met, text = _words(texts)
        every, found = np.zeros(len(words)), np.zeros((len(self.languages), len(words)))
        for grams, owner in _grams(words):
            masks = np.full((len(self.table), len(grams)), ~np.uint64(0))
            for probe in range(PROBES):
                masks &= self.table[:, (grams >> np.uint64(20 * probe)) & np.uint64(SLOTS - 1)]
            every += np.bincount(owner, minlength=len(words))
            for k, row in enumerate(found):
                row += np.bincount(owner, (masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1), len(words))
        chance = self.by_chance[:, None]
        found = (found - every * chance) / np.maximum(1 - chance, 1e-9)
        return np.stack([np.maximum(np.bincount(text, row[met], len(texts)), 0) for row in found], axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the winner's share of all hits.

        Ties go to the language that comes first in ``languages``.
        """
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = self.hits(texts)
        best = found.argmax(axis=1)
        score = np.where(lettered, found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9), 0.0)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.clip(score, 0, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, met, text = _words(batch.column("text"))
        kinds = batch.column("lang").to_numpy()[text]
        times = {kind: np.bincount(met[kinds == kind], minlength=len(words)) for kind in np.unique(kinds)}
        for grams, owner in _grams(words):
            values, place = np.unique(grams, return_inverse=True)
            for kind, in_words in times.items():
                n = np.bincount(place, in_words[owner], len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[n > 0].view(np.int64)), pa.array(np.full((n > 0).sum(), kind, np.int32)),
                     pa.array(n[n > 0])], ["gram", "lang", "n"])


def fit(documents: DataFrame, learnable: str) -> LanguageFilters:
    """Learn filters from ``text`` and ``lang`` of rows that pass the SQL test ``learnable``.

    About ``SAMPLE`` texts of each language are drawn by a hash of ``doc_id``.
    Rows without a language teach nothing; without any such row every text's
    language is ``UNKNOWN``. Languages are ordered by their number of texts.
    """
    spark = documents.sparkSession
    known = documents.where(learnable).where("lang is not null")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageFilters([], np.zeros((0, SLOTS), np.uint64))
    at = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    share = F.get(F.array(*[F.lit(min(1.0, SAMPLE / r["count"])) for r in sizes]), at)
    drawn = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
             .select("text", at.alias("lang")))
    path = scratch_path(spark, "grams")
    (drawn.mapInArrow(_counted, "gram bigint, lang int, n bigint").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
     .write.parquet(path))
    counts = spark.read.parquet(path)
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rate = F.col("n") / F.get(F.array(*[F.lit(float(totals.get(k, 1))) for k in range(len(languages))]), F.col("lang"))
    users = (counts.where(F.col("n") >= LEAST_SEEN).withColumn("rate", rate).groupBy("gram")
             .agg(F.max("rate").alias("most"), F.collect_list(F.struct("lang", "rate")).alias("all"))
             .select("gram", "most", F.inline("all")).where(F.col("rate") >= LEAST_RATE * F.col("most")))
    probes = F.array(*[F.shiftrightunsigned("gram", 20 * k).bitwiseAND(F.lit(SLOTS - 1)) for k in range(PROBES)])
    bits = (users.select(F.explode(probes).alias("slot"), (F.col("lang") / 64).cast("int").alias("part"),
                         F.expr("shiftleft(1L, lang % 64)").alias("bit"))
            .groupBy("part", "slot").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros((-(-len(languages) // 64), SLOTS), np.int64)
    table[bits["part"], bits["slot"]] = bits["bits"]
    return LanguageFilters(languages, table.view(np.uint64))


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    Texts that are null or hold no letter get ``UNKNOWN`` and a score of 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)  # 8 MB for every 64 languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")
