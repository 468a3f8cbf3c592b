"""SHA-256 of texts that belong together, joined in a given order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from curvefold.llm.arrow import strings

EMPTY = hashlib.sha256().hexdigest()


def ordered_digest(rows: DataFrame, keys: Sequence[str], order: Column, part: Column, separator: str) -> DataFrame:
    """The bigint ``keys`` with ``sha256``, the lower-case hex digest of their parts.

    The parts are joined by ``separator`` in the given order. They pass through
    one task as a stream, since the digest of a text can't be put together from
    those of its pieces, but are never held together. Rows with a null part or
    key are left out.
    """
    glue = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: tuple | None = None
        state = hashlib.sha256()
        for batch in batches:
            done = []
            ids = zip(*(batch.column(k).to_numpy().tolist() for k in keys))
            for key, text in zip(ids, strings(batch.column("part"))):
                if key == now:
                    state.update(glue)
                else:
                    if now is not None:
                        done.append((*now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                state.update(text.encode())
            yield _result(done, keys)
        if now is not None:
            yield _result([(*now, state.hexdigest())], keys)

    narrow = rows.select(*keys, order.alias("place"), part.alias("part")).dropna(subset=[*keys, "part"])
    return (narrow.repartition(*keys).sortWithinPartitions(*keys, "place")
            .mapInArrow(run, ", ".join(f"{k} bigint" for k in keys) + ", sha256 string"))


def _result(rows: list[tuple], keys: Sequence[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(keys) + 1)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())], [*keys, "sha256"])
