"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Nobody has confirmed that unlabelled text is clean, so it is not used as a
negative class. The risk of calling clean text toxic is estimated from
unlabelled text, less the share that toxic text takes in it, and is never
allowed below zero (non-negative positive-unlabelled learning). The model is
linear in which words and word beginnings occur in a text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.arrow import WORD_SLICE_BYTES, text_slices
from curvefold.llm.word_codec import WordMemory

# Most texts that training looks at.
TOXIC_SAMPLE = 3000
UNLABELLED_SAMPLE = 15_000

BUCKETS = 1 << 20
BEGINNINGS = (4, 6)
# A feature must occur in so many toxic texts, and so much more often there.
LEAST_TEXTS = 5
LEAST_LIFT = 3.0
STEPS = 200

_EDGES = ".,;:!?*#$%&()[]\"'|<>-"


class WordFeatures(WordMemory):
    """Hashed features of texts: each word and its beginnings."""

    # Workers keep these words while later stages run in them.
    kept_words = 200_000

    def _split(self, texts: pa.Array) -> pa.ListArray:
        return pc.ascii_split_whitespace(pc.utf8_lower(texts))

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        out = []
        for word in words:
            word = word.strip(_EDGES)
            parts = [word] * bool(word) + [word[:n] + "~" for n in BEGINNINGS if len(word) > n]
            out.append([zlib.crc32(p.encode()) % BUCKETS for p in parts])
        return out


@dataclass
class Model:
    """``weights[i]`` belongs to the hashed feature ``features[i]``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability-like score of texts, given their features (repeats allowed)."""
        slot = np.full(BUCKETS, -1, np.int32)
        slot[self.features] = np.arange(len(self.features))
        known = slot[found]
        at = np.flatnonzero(known >= 0)
        text = np.searchsorted(bounds, at, side="right") - 1
        pairs = np.unique(text * max(len(self.features), 1) + known[at])
        sums = np.bincount(pairs // max(len(self.features), 1), self.weights[pairs % max(len(self.features), 1)],
                           len(bounds) - 1) if len(pairs) else np.zeros(len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -50, 50)))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Fit the classifier to distinct features of toxic and of unlabelled texts.

    ``prior`` is the share of toxic texts among unlabelled ones. Without toxic
    or unlabelled texts every score is the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    flat = [np.concatenate([np.zeros(0, np.int32), *x]) for x in (toxic, unlabelled)]
    seen = [np.bincount(f, minlength=BUCKETS) for f in flat]
    lift = (seen[0] / max(len(toxic), 1)) / ((seen[1] + 1) / max(len(unlabelled), 1))
    features = np.flatnonzero((seen[0] >= LEAST_TEXTS) & (lift > LEAST_LIFT))
    weights, bias = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    if not (len(features) and toxic and unlabelled):
        return Model(features, weights, bias)

    slot = np.full(BUCKETS, -1, np.int32)
    slot[features] = np.arange(len(features))

    def entries(texts: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = slot[values]
        used = np.flatnonzero(place >= 0)
        ends = np.cumsum([len(t) for t in texts])
        return np.searchsorted(ends, used, side="right"), place[used]

    (row_t, at_t), (row_u, at_u) = entries(toxic, flat[0]), entries(unlabelled, flat[1])
    first, second = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1):
        s_t = bias + np.bincount(row_t, weights[at_t], len(toxic))
        s_u = bias + np.bincount(row_u, weights[at_u], len(unlabelled))
        p_t, p_u = (1 / (1 + np.exp(-np.clip(s, -50, 50))) for s in (s_t, s_u))
        clean_risk = np.logaddexp(0, s_u).mean() - prior * np.logaddexp(0, s_t).mean()
        if clean_risk >= 0:
            g_t, g_u = -prior * np.ones(len(toxic)) / len(toxic), p_u / len(unlabelled)
        else:  # undo the overfitting of the unlabelled part first
            g_t, g_u = prior * p_t / len(toxic), -p_u / len(unlabelled)
        slope = np.append(np.bincount(at_t, g_t[row_t], len(features)) + np.bincount(at_u, g_u[row_u], len(features))
                          + 1e-4 * weights, g_t.sum() + g_u.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(features, weights, float(bias))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory = WordFeatures.at()
    for batch in text_slices(batches, limit=WORD_SLICE_BYTES):
        found, bounds = memory.encode(batch.column("text"))
        own = [np.unique(found[a:b]).astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.binary())], ["toxic", "features"])


def fit(documents: DataFrame, labels: DataFrame, learnable: str) -> Model:
    """Train on a bounded sample of rows for which the SQL test ``learnable`` holds.

    ``labels`` has ``doc_id`` and ``toxic``. Up to ``TOXIC_SAMPLE`` confirmed
    texts and ``UNLABELLED_SAMPLE`` others are drawn by a hash of doc_id. The
    prior is the share of toxic rows among the labelled ones.
    """
    known = labels.where(learnable).where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    draw = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").select("doc_id", F.lit(True).alias("toxic")).orderBy(draw).limit(TOXIC_SAMPLE)
    others = (documents.where(learnable).select("doc_id").distinct().orderBy(draw).limit(UNLABELLED_SAMPLE)
              .withColumn("toxic", F.lit(False)))
    # At most TOXIC_SAMPLE + UNLABELLED_SAMPLE ids, so they can go to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(toxic.unionByName(others)), "doc_id")
            .mapInArrow(_features, "toxic boolean, features binary").collect())
    sets: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in rows:
        sets[row.toxic].append(np.frombuffer(row.features, "<i4"))
    return train(sets[True], sets[False], float(prior))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordFeatures.at()
        for batch in text_slices(batches, limit=WORD_SLICE_BYTES):
            scores = model.score(*memory.encode(batch.column("text")))
            yield batch.drop_columns(["text"]).append_column("score", pa.array(scores))

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(documents: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents, in the same columns, whose texts score below ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordFeatures.at()
        for batch in text_slices(batches, limit=WORD_SLICE_BYTES):
            yield batch.filter(pa.array(model.score(*memory.encode(batch.column("text"))) < least))

    return documents.mapInArrow(run, documents.schema)
