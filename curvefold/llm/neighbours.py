"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Each vector is turned by one random rotation and keeps only the signs of its
coordinates, packed into bits, and two scalars: its length and how well the
signs agree with it. From these the inner product with any query can be
estimated without bias, with a known spread. Queries meet the codes block by
block: the k best estimates are compared exactly, and then every other vector
whose upper bound reaches the k-th of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
# Estimates at once: queries times rows.
CELLS = 2_000_000
# Half-width of the error bound in standard deviations.
SPREAD = 2.5

BLOCK = "ids binary, vectors binary, codes binary, norms binary, agreement binary"
FOUND = "query_id bigint, vec_id bigint, score double"


def rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode_block(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the inner product of each unit vector with its signs."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    turned = (vectors / norms[:, None]) @ turn
    agreement = np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, agreement


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     codes: np.ndarray, norms: np.ndarray, agreement: np.ndarray, turn: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and exact score of the ``k`` best rows for each query."""
    dimension = vectors.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1) / math.sqrt(dimension)
    error = (norms * SPREAD * np.sqrt(np.maximum(1 - agreement**2, 0) / max(dimension - 1, 1)) / agreement
             + 1e-6 * norms).astype(np.float32)
    scale = (norms / agreement).astype(np.float32)
    by_id = np.argsort(ids, kind="stable")
    first, last = (np.searchsorted(ids[by_id], query_ids, side=side) for side in ("left", "right"))

    def exact(q: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", q[row[i:i + 500_000]], vectors[column[i:i + 500_000]].astype(np.float64))
            for i in range(0, len(row), 500_000))])

    parts = []
    step = max(1, CELLS // len(ids))
    for at in range(0, len(queries), step):
        q = queries[at:at + step].astype(np.float64)
        lengths = np.linalg.norm(q, axis=1).astype(np.float32)[:, None]
        estimate = ((q @ turn).astype(np.float32) @ signs.T) * scale
        for i, (start, stop) in enumerate(zip(first[at:at + step], last[at:at + step])):
            estimate[i, by_id[start:stop]] = -np.inf  # a query's own rows
        wanted = estimate > -np.inf
        if len(ids) > k:
            # The k best estimates, scored exactly, set what others must be able to reach.
            top = np.argpartition(estimate, len(ids) - k, axis=1)[:, len(ids) - k:]
            rows = np.repeat(np.arange(len(q)), k)
            known = np.where(wanted[rows, top.ravel()], exact(q, rows, top.ravel()), -np.inf).reshape(-1, k)
            near = estimate + lengths * error >= known.min(axis=1)[:, None]
            near[rows, top.ravel()] = True
            wanted &= near
        # One product scores all that is left; its last digits depend on the
        # place in it, so the best are scored again, alike for equal vectors.
        columns = np.flatnonzero(wanted.any(axis=0))
        score = np.where(wanted[:, columns], q @ vectors[columns].astype(np.float64).T, -np.inf)
        if len(columns) > k:
            kth = np.partition(score, len(columns) - k, axis=1)[:, len(columns) - k, None]
            score[score < kth - 1e-9 * lengths * norms.max()] = -np.inf
        row, column = np.nonzero(score > -np.inf)
        column = columns[column]
        parts.append((row + at, column, exact(q, row, column)))
    row, column, score = map(np.concatenate, zip(*parts))
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], score[best]


def _valid(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the usable rows of a batch."""
    column = batch.column("vector")
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    full = sizes == dimension
    ids = batch.column("vec_id").filter(pa.array(full)).to_numpy(zero_copy_only=False)
    flat = column.filter(pa.array(full)).flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(ids), dimension)
    good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return ids[good].astype(np.int64), vectors[good]


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of usable vectors, the larger of equally frequent ones."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    most = (vectors.where(usable).groupBy(F.size("vector").alias("length")).count()
            .orderBy(F.desc("count"), F.desc("length")).first())
    return most["length"] if most else 1


def _blocks(rows: DataFrame, dimension: int, size: int, seed: int) -> DataFrame:
    """Blocks of at most ``size`` coded vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimension, seed)

        def coded(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
            codes, norms, agreement = encode_block(vectors, turn)
            parts = dict(ids=ids, vectors=vectors, codes=codes, norms=norms, agreement=agreement)
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts.values()], list(parts))

        ids, vectors = np.zeros(0, np.int64), np.zeros((0, dimension), np.float32)
        for batch in batches:
            more, found = _valid(batch, dimension)
            if len(more):
                ids, vectors = np.concatenate([ids, more]), np.concatenate([vectors, found.astype(np.float32)])
            while len(ids) >= size:
                yield coded(ids[:size], vectors[:size])
                ids, vectors = ids[size:], vectors[size:]
        if len(ids):
            yield coded(ids, vectors)

    return rows.mapInArrow(run, BLOCK)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, seed: int = 0) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``vector`` (array of float); ``is_query``
    picks the queries among them. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id, and a query never finds its own id. Rows whose
    id or vector is null, or whose vector is zero, holds a null or non-finite
    number or has another length than most usable ones, take no part. Identical
    rows count once.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    dimension = usual_length(vectors)
    rows = _blocks(vectors, dimension, BLOCK_ROWS, seed)
    queries = (_blocks(vectors.where(is_query), dimension, QUERY_ROWS, seed)
               .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimension, seed)
        for batch in batches:
            for x in batch.to_pylist():
                query_ids, ids = np.frombuffer(x["query_ids"], np.int64), np.frombuffer(x["ids"], np.int64)
                wide = lambda name, kind=np.float32: np.frombuffer(x[name], kind).reshape(-1, dimension)
                row, column, score = nearest_in_block(
                    wide("queries"), query_ids, wide("vectors"), ids,
                    np.frombuffer(x["codes"], np.uint8).reshape(len(ids), -1), np.frombuffer(x["norms"]),
                    np.frombuffer(x["agreement"]), turn, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score)], ["query_id", "vec_id", "score"])

    # Every block of queries meets every block of rows: the blocks are few, the rows in them many.
    pairs = rows.crossJoin(queries).repartition("query_ids", "ids")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
