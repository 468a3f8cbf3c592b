"""Token ids of a corpus as compressed blocks in document order.

A stored block holds whole documents. Its columns: ``shard`` and ``block``
(their order is the order of documents), ``n_tokens``, and little-endian
binaries: ``doc_ids`` (int64; ``null_ids`` marks the null ones), ``lengths``
(uint32 ids of each document), ``spans`` (uint32 symbols of each document),
``symbols``, ``left`` and ``right`` (16 or 32 bits) and ``expansion`` (uint32), which
are the grammar of :mod:`curvefold.llm.grammar`. One document can be read by
expanding its span alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvefold.llm.arrow import WORD_SLICE_BYTES, text_slices
from curvefold.llm.grammar import Grammar, compress, expand, symbol_type
from curvefold.llm.word_codec import WordCodec

END_ID = 2
# Ids compressed with one set of rules.
BLOCK_IDS = 4_000_000

BLOCKS = ("shard int, block int, n_tokens bigint, vocabulary int, doc_ids binary, null_ids binary, "
          "lengths binary, spans binary, symbols binary, left binary, right binary, expansion binary")
COUNTS = "shard int, block int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _stored(shard: int, block: int, doc_ids: list[pa.Array], lengths: list[np.ndarray],
            ids: list[np.ndarray], vocabulary: int, end_id: int) -> pa.RecordBatch:
    docs = pa.concat_arrays(doc_ids)
    symbols, rules = compress(np.concatenate(ids), vocabulary, end_id)
    counted = np.concatenate([np.ones(vocabulary, np.int64), rules.expansion.astype(np.int64)])
    ends = np.searchsorted(np.cumsum(counted[symbols]), np.cumsum(np.concatenate(lengths))) + 1
    parts = {
        "doc_ids": docs.fill_null(0).to_numpy().astype("<i8"),
        "null_ids": docs.is_null().to_numpy(zero_copy_only=False).astype("u1"),
        "lengths": np.concatenate(lengths).astype("<u4"),
        "spans": np.diff(ends, prepend=0).astype("<u4"), "symbols": symbols,
        "left": rules.left, "right": rules.right,
        "expansion": rules.expansion.astype("<u4"),
    }
    row = {"shard": shard, "block": block, "n_tokens": int(sum(x.sum() for x in lengths)),
           "vocabulary": vocabulary} | {k: v.tobytes() for k, v in parts.items()}
    kinds = {"shard": pa.int32(), "block": pa.int32(), "n_tokens": pa.int64(), "vocabulary": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()], list(row))


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write them as blocks in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null doc_ids come first; rows with one doc_id are ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec.at(tokenizer_path)
        vocabulary = codec.tokenizer.get_vocab_size(with_added_tokens=True)
        shard, block, held = TaskContext.get().partitionId(), 0, 0
        docs, lengths, ids = [], [], []
        for batch in text_slices(batches, limit=WORD_SLICE_BYTES):
            own, bounds = codec.encode(batch.column("text"))
            sizes = np.diff(bounds) + 1
            spaced = np.full(int(sizes.sum()), end_id, np.int32)
            inner = np.ones(len(spaced), bool)
            inner[np.cumsum(sizes) - 1] = False
            spaced[inner] = own
            docs.append(batch.column("doc_id"))
            lengths.append(sizes)
            ids.append(spaced)
            held += len(spaced)
            if held >= BLOCK_IDS:
                yield _stored(shard, block, docs, lengths, ids, vocabulary, end_id)
                block, held = block + 1, 0
                docs, lengths, ids = [], [], []
        if docs:
            yield _stored(shard, block, docs, lengths, ids, vocabulary, end_id)

    (documents.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def block_documents(row: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of one stored block with its ids."""
    symbol = symbol_type(row["vocabulary"])
    part = {k: np.frombuffer(row[k], kind) for k, kind in (
        ("doc_ids", "<i8"), ("null_ids", "u1"), ("lengths", "<u4"), ("symbols", symbol),
        ("left", symbol), ("right", symbol), ("expansion", "<u4"))}
    ids = expand(part["symbols"], Grammar(row["vocabulary"], part["left"], part["right"],
                                          part["expansion"]))
    end = np.cumsum(part["lengths"], dtype=np.int64)
    for k, stop in enumerate(end.tolist()):
        yield (None if part["null_ids"][k] else int(part["doc_ids"][k]),
               ids[stop - int(part["lengths"][k]):stop])


def one_document(row: dict, k: int) -> np.ndarray:
    """Ids of the ``k``-th document of a stored block, expanding nothing else."""
    spans = np.frombuffer(row["spans"], "<u4").astype(np.int64)
    start = int(spans[:k].sum())
    symbol = symbol_type(row["vocabulary"])
    rules = Grammar(row["vocabulary"], *(np.frombuffer(row[c], t) for c, t in (
        ("left", symbol), ("right", symbol), ("expansion", "<u4"))))
    return expand(np.frombuffer(row["symbols"], symbol)[start:start + int(spans[k])], rules)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ids before it, its ids and their checksum."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                docs = list(block_documents(row))
                sizes = np.array([len(x) for _, x in docs], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(docs), pa.int32()),
                     pa.array([row["block"]] * len(docs), pa.int32()),
                     pa.array([d for d, _ in docs], pa.int64()), pa.array(np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array([zlib.crc32(x.astype("<u4")) for _, x in docs], pa.int64())],
                    ["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    order = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("shard", "block", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(decode, COUNTS).join(before, ["shard", "block"])
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
