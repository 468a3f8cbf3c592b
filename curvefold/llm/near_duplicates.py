"""Groups of near-duplicate texts, by MinHash bands and sequential verification.

Texts are sets of word shingles. Equal sets form one class, with its smallest
doc_id as representative. Representatives that agree in all rows of a band are
candidates; chains of candidates form families, the only places where links
can be. Within a family, signatures are compared batch by batch: a pair is
dropped as soon as its similarity is, given the agreement so far, at least
the threshold with a probability below ``MISS``. Pairs that survive all
batches are confirmed on their full sets. Texts that are already connected need
no comparison, so a large group of copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.arrow import ranges, strings, text_slices
from curvefold.llm.components import connected_components
from curvefold.llm.id_filter import id_filter, may_hold
from curvefold.session import scratch_path

SHINGLE_WORDS = 5
# Least similarity of a link, in percent.
THRESHOLD = 75
# 32 bands of 4 rows miss one pair in 190,000 at the threshold.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-4
# Members of a family that meet in one task.
BLOCK = 4000

PROFILE = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    A text of fewer words is one shingle; without words it has none. ASCII
    letters count as lower case.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    bounds = split.offsets.to_numpy().astype(np.int64)
    flat = split.flatten()
    bounds -= bounds[0]
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
    coded = pc.dictionary_encode(flat.filter(pa.array(filled)))
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in strings(coded.dictionary)], np.uint64)
    words = known[coded.indices.to_numpy()] if len(known) else known
    rolled = words.copy()
    for k in range(1, words_each):
        rolled = _mix(rolled[:max(len(words) - k, 0)]) + words[k:]
    rolled = _mix(rolled)
    out = []
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        if stop - start >= words_each:
            out.append(np.unique(rolled[start:stop - words_each + 1]))
        else:
            whole = words[start:stop].tobytes()
            out.append(np.array([xxhash.xxh3_64_intdigest(whole)] if whole else [], np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` MinHash values per non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((HASHES, len(sets)), np.uint32)
    for k, factor in enumerate(factors):
        out[k] = np.minimum.reduceat(((flat ^ factor) * factor) >> np.uint64(32), starts)
    return out.T


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64) << np.uint64(40)
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        full = [k for k, s in enumerate(sets) if len(s)]
        prints: list[bytes | None] = [None] * len(sets)
        signs, bands = list(prints), list(prints)
        if full:
            rows = signatures([sets[k] for k in full])
            pairs = np.ascontiguousarray(rows).view(np.uint64).reshape(len(rows), BANDS, ROWS // 2)
            keys = _mix(salt + _mix(pairs[:, :, 0]) + pairs[:, :, 1]).view(np.int64)
            for k, sign, key in zip(full, rows.astype(np.uint8), keys):
                prints[k], signs[k], bands[k] = xxhash.xxh3_128_digest(sets[k].tobytes()), sign.tobytes(), key
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
             pa.array(signs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "fingerprint", "signature", "bands"])


@lru_cache
def least_agreement(compared: int, threshold: float = THRESHOLD / 100, miss: float = MISS) -> int:
    """Fewest equal values among ``compared`` that leave a chance of ``miss``.

    All similarities are equally likely beforehand. One byte of each MinHash
    value is kept, so unequal ones agree once in 256.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256
    for equal in range(compared + 1):
        weight = agree**equal * (1 - agree)**(compared - equal)
        if weight[similarity >= threshold].sum() >= miss * weight.sum():
            return equal
    return compared


def family_links(ids: np.ndarray, signs: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly what the threshold connects in a family."""
    need = {k: least_agreement(k) for k in range(BATCH, HASHES + 1, BATCH)}
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)
    # Texts that agree with most others come first: they connect most.
    usual = np.array([np.bincount(column).argmax() for column in signs.T], np.uint8)
    order = np.argsort(-(signs == usual).sum(axis=1), kind="stable")
    group, later, links = np.arange(len(ids)), np.ones(len(ids), bool), []
    for i in order:
        later[i] = False
        near = np.flatnonzero(later & (group != group[i]))
        equal = np.zeros(len(near), np.int64)
        for k in range(0, HASHES, BATCH):
            equal += (signs[near, k:k + BATCH] == signs[i, k:k + BATCH]).sum(axis=1)
            alive = equal >= need[k + BATCH]
            near, equal = near[alive], equal[alive]
        if not len(near):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat[ranges(starts[near], sizes[near])]].astype(np.int64),
                                 np.cumsum(sizes[near]) - sizes[near])
        marked[own] = False
        linked = near[100 * shared >= THRESHOLD * (sizes[i] + sizes[near] - shared)]
        if len(linked):
            joined, first = np.unique(group[linked], return_index=True)
            links += [(int(ids[i]), int(ids[j])) for j in linked[first]]
            group[np.isin(group, joined)] = group[i]
    return links


def _family(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("rep")
    links = family_links(rows["rep"].to_numpy(),
                         np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), HASHES),
                         [np.frombuffer(x, np.uint64) for x in rows["shingles"]])
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``THRESHOLD`` percent; ``component_id`` is the smallest doc_id that
    links reach. Texts without words, null ones among them, are linked with
    nothing. Doc_ids should be unique; rows that repeat one stay, each in the
    group of its own text.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    path = scratch_path(spark, "profiles")
    documents.mapInArrow(_profiles, PROFILE).write.parquet(path)
    profiles = spark.read.schema(PROFILE).parquet(path)

    classes = (profiles.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
               .agg(F.min(F.struct("doc_id", "signature", "bands")).alias("x"))
               .select("fingerprint", F.col("x.doc_id").alias("rep"), "x.signature", "x.bands"))
    entries = classes.select("rep", F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(F.min("rep").alias("leader"), F.max("rep").alias("last")).where("leader < last")
    # One link from a text to its smallest leader, and from its other leaders to
    # that one, connects the same texts as a link to each leader. Texts of a large
    # family share their leaders, so few distinct links are left.
    led = (entries.join(leaders, "band").groupBy("rep")
           .agg(F.min("leader").alias("b"), F.collect_set("leader").alias("all")))
    chains = (led.select(F.explode(F.array_append("all", F.col("rep"))).alias("a"), "b")
              .where("a <> b").distinct())
    families = connected_components(chains)

    wanted = id_filter(families, "node")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = batch.column("doc_id").fill_null(-1).to_numpy()
            batch = batch.filter(pa.array(may_hold(wanted, ids)))
            sets = shingle_sets(batch.column("text"))
            prints = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["rep", "fingerprint", "shingles"])

    sets = documents.mapInArrow(sets_of, "rep bigint, fingerprint binary, shingles binary")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (families.withColumnRenamed("node", "rep").join(blocks, "component")
               .join(classes.drop("bands"), "rep").join(sets, ["rep", "fingerprint"])
               .withColumn("own", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "rep", "signature", "shingles"))
    links = members.groupBy("component", "i", "j").applyInPandas(_family, "a bigint, b bigint")
    groups = connected_components(links)

    smallest = (classes.select("fingerprint", F.col("rep").alias("node")).join(groups, "node", "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "fingerprint").join(smallest, "fingerprint", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
