"""Packing documents into training sequences of a fixed token length.

Every document becomes its token ids and one end id. Documents longer than a
sequence are cut into full pieces and a rest; nothing else is cut. Pieces are
then placed by the sum-of-squares rule: with N(g) the number of open sequences
that have g tokens left, a piece goes where the sum of N(g)^2 becomes
smallest. That keeps many different gaps open, so later pieces fit exactly.

The rule needs one shared count of gaps, so pieces are dealt into even groups
and each task packs its group. A group leaves a few sequences partly filled,
whatever the size of the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.arrow import WORD_SLICE_BYTES, text_slices
from curvefold.llm.word_codec import WordCodec
from curvefold.session import scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces packed by one task.
GROUP_PIECES = 40_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"


def token_pieces(documents: DataFrame, tokenizer_path: str,
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document's ids: its start, length and checksum.

    A null or empty text is the end id alone. Repeated rows and repeated or
    null doc_ids stay, as rows of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec.at(tokenizer_path)
        for batch in text_slices(batches, limit=WORD_SLICE_BYTES):
            ids, bounds = codec.encode(batch.column("text"))
            rows = []
            for row in range(batch.num_rows):
                own = np.append(ids[bounds[row]:bounds[row + 1]], end_id).astype("<u4")
                for start in range(0, len(own), capacity):
                    part = own[start:start + capacity]
                    rows.append((row, start // capacity, start, len(part), zlib.crc32(part)))
            row, piece, start, length, crc = map(np.array, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, long pieces first.

    Moving a bin from gap g to gap g - s changes the sum of squares by
    2 (N(g - s) - N(g) + 1), less 1 if that fills the bin. Ties go to the
    smaller gap.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        change = 2 * (count[:capacity - size] - count[size:capacity] + 1)
        change[:1] -= 1  # a filled bin leaves the count
        change[count[size:capacity] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change)) if len(change) else -1
        if best >= 0 and count[size + best]:
            gap = size + best
            b = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - gap
        if gap > size:
            open_bins[gap - size].append(b)
            count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (columns of ``PIECES``) in sequences.

    Adds ``sequence_id`` and ``offset``. Offsets in a sequence are gapless
    from 0. An empty table gives an empty result.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        bins, offsets = sum_of_squares(table["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 32
        for column, values in (("sequence_id", first + bins), ("offset", offsets)):
            table = table.append_column(column, pa.array(values))
        yield from table.to_batches()

    groups = max(1, math.ceil(n_pieces / group_pieces))
    return pieces.repartition(groups).mapInArrow(place, PLACED)


def pack_documents(documents: DataFrame, tokenizer_path: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents. Pieces are written once, so that no
    text is encoded twice and a lost executor costs only its own group."""
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(documents, tokenizer_path, capacity).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    return pack(pieces, pieces.count(), capacity)
