"""SentencePiece encoding and decoding of whole documents.

Documents are encoded word by word (see :mod:`curvefold.llm.word_codec`).
Giant documents are cut into chunks that different tasks take. A cut can fall
inside a word, so each chunk first yields the max-plus matrix between the
pieces that may cross its two ends. The product of a document's matrices
tells which pieces really cross its cuts; then every chunk finds its own path
(see :mod:`curvefold.llm.piece_lattice`). The ids equal those of encoding the
document at once.

A null or empty text has no ids. The vocabulary writes a space as U+2581, so
that character decodes to a space; every other text decodes to itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curvefold.llm.arrow import ranges, text_slices
from curvefold.llm.piece_lattice import START, PieceLattice, multiply
from curvefold.llm.word_codec import WordMemory
from curvefold.session import scratch_path

# Documents of more characters are cut into chunks of this size.
CHUNK_CHARS = 50_000

IDS = "doc_id bigint, chunk int, ids binary"
CHUNKS = "row bigint, doc_id bigint, chunk int, text string, start int, stop int"
_STATE = "struct<first:int,last:int>"
TRANSFERS = f"row bigint, chunk int, entries array<struct<begin:{_STATE},end:{_STATE}>>"
STATES = f"row bigint, chunk int, begin {_STATE}, end {_STATE}"


class PieceCodec(WordMemory):
    """Encodes and decodes with the merge model stored at ``path``."""

    # Chunks and their lattice need room beside the words.
    kept_words = 200_000

    def __init__(self, path: str):
        super().__init__()
        self.model = m = SentencePieceProcessor(model_file=path)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        self.lattice = PieceLattice({p: m.get_score(i) for i, p in enumerate(pieces) if not (
            m.is_control(i) or m.is_byte(i) or m.is_unknown(i) or m.is_unused(i))})
        shown = [bytes([int(p[3:5], 16)]) if m.is_byte(i) else
                 b"" if m.is_control(i) or m.is_unknown(i) else p.replace("▁", " ").encode()
                 for i, p in enumerate(pieces)]
        self.sizes = np.array([len(x) for x in shown], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(shown), np.uint8)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Cut ``texts`` where no piece can cross: before spaces and around line ends."""
        mark = next(c for c in map(chr, [*range(1, 9), *range(0xE000, 0xF8FF)])
                    if not pc.any(pc.match_substring(texts, c)).as_py())
        texts = pc.replace_substring(texts, "\n", f"{mark}\n{mark}")
        return pc.split_pattern(pc.replace_substring_regex(texts, "([^▁])▁", rf"\1{mark}▁"), mark)

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        # The model puts a space before every text that isn't empty; with a line
        # end after it, both can be cut off again.
        spaced = [w[:1] == "▁" and len(w) > 1 for w in words]
        ids = self.model.encode([w[1:] if s else "\n" + w for w, s in zip(words, spaced)], num_threads=1)
        return [i if s else i[2:] for i, s in zip(ids, spaced)]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts and where each text's ids start (and the last end)."""
        texts = pc.fill_null(texts, "")
        marked = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", "▁"), pc.replace_substring(texts, " ", "▁"), "")
        return self.encode(marked)

    def encode_chunk(self, text: str, begin: tuple, start: int, end: tuple, stop: int) -> np.ndarray:
        """Ids of a chunk between two known states."""
        span = self.lattice.free_span(text, start, stop)
        if span is None:
            parts = [self.lattice.path(text, begin, start, end, stop)]
            middle = np.zeros(0, np.int32)
        else:
            first, last = span
            head, tail = text[:first], text[last:]
            exits = [e for b, e in self.lattice.transfer(head, start, first) if b == begin and e[1] == 0]
            parts = [self.lattice.path(head, begin, start, exits[0], first) if first > start + begin[1] else [],
                     [(a + last, b + last) for a, b in
                      self.lattice.path(tail, START, 0, end, stop - last)]]
            middle = self.encode(pa.array([text[first:last]]))[0]
        edge = [np.array([i for a, b in part for i in self._piece_ids(text[a:b])], np.int32) for part in parts]
        return np.concatenate([edge[0], middle, *edge[1:]])

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self.lattice.scores:
            return [self.model.piece_to_id(piece)]
        return [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ``ids``, with the space that starts every document."""
        return self.bytes[ranges(self.begins[ids], self.sizes[ids])].tobytes()


def _cut(limit: int, reach: int):
    """Chunks of long texts, with ``reach`` characters around each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                full, row = "▁" + text.replace(" ", "▁"), row + 1
                for chunk, at in enumerate(range(0, len(full), limit)):
                    low, end = max(0, at - reach), min(len(full), at + limit)
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "doc_id": doc_id, "chunk": chunk, "text": full[low:end + reach],
                        "start": at - low, "stop": end - low}], schema=pa.schema([
                            ("row", pa.int64()), ("doc_id", pa.int64()), ("chunk", pa.int32()),
                            ("text", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    return run


def _crossings(entries: pd.DataFrame) -> pd.DataFrame:
    """The pieces that cross each cut of one document."""
    entries = entries.sort_values("chunk")
    state = lambda s: (int(s["first"]), int(s["last"]))
    matrices = [{(state(x["begin"]), state(x["end"])): 0 for x in row} for row in entries["entries"]]
    so_far = list(accumulate(matrices, multiply))
    end = next(e for b, e in so_far[-1] if b == START and e[1] == 0)
    ends = [end]
    for matrix, before in zip(matrices[:0:-1], so_far[-2::-1]):
        ends.append(next(b for b, e in matrix if e == ends[-1] and (START, b) in before))
    ends.reverse()
    shown = [dict(zip(("first", "last"), s)) for s in [START, *ends]]
    return pd.DataFrame({"row": entries["row"].to_numpy(), "chunk": entries["chunk"].to_numpy(),
                         "begin": shown[:-1], "end": shown[1:]})


def encode_documents(documents: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Ids of every document: ``doc_id, chunk, ids`` (little-endian int32).

    Chunks count from 0; only documents of more than ``chunk_chars``
    characters have several.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.at(model_path)
        for batch in text_slices(batches):
            ids, bounds = codec.encode_texts(batch.column("text"))
            offsets = pa.py_buffer((bounds * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.zeros(batch.num_rows, np.int32)),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                       [None, offsets, pa.py_buffer(ids.astype("<i4"))])],
                ["doc_id", "chunk", "ids"])

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceCodec.at(model_path).lattice
        kind = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        schema = pa.schema([("row", pa.int64()), ("chunk", pa.int32()),
                            ("entries", pa.list_(pa.struct([("begin", kind), ("end", kind)])))])
        for batch in batches:
            named = lambda s: {"first": s[0], "last": s[1]}
            yield pa.RecordBatch.from_pylist([
                {"row": x["row"], "chunk": x["chunk"], "entries": [
                    {"begin": named(b), "end": named(e)}
                    for b, e in lattice.transfer(x["text"], x["start"], x["stop"])]}
                for x in batch.to_pylist()], schema=schema)

    def chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.at(model_path)
        for batch in batches:
            rows = batch.to_pylist()
            ids = [codec.encode_chunk(x["text"], (x["begin"]["first"], x["begin"]["last"]), x["start"],
                                      (x["end"]["first"], x["end"]["last"]), x["stop"]) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("chunk"),
                 pa.array([x.astype("<i4").tobytes() for x in ids], pa.binary())],
                ["doc_id", "chunk", "ids"])

    giant = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    path = scratch_path(spark, "chunks")
    reach = PieceCodec.at(model_path).lattice.longest
    (documents.where(giant).mapInArrow(_cut(chunk_chars, reach), CHUNKS).write.parquet(path))
    chunks = spark.read.schema(CHUNKS).parquet(path).repartition("row", "chunk")
    crossings = (chunks.mapInArrow(transfers, TRANSFERS).groupBy("row").applyInPandas(_crossings, STATES))
    return (documents.where(~giant).mapInArrow(whole, IDS)
            .unionByName(chunks.join(crossings, ["row", "chunk"]).mapInArrow(chunk_ids, IDS)))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text`` to ``doc_id, chunk, ids``: the text of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.at(model_path)
        for batch in text_slices(batches, "ids"):
            texts = [codec.decode(np.frombuffer(x, "<i4"))[chunk == 0:] for x, chunk in zip(
                batch.column("ids").to_pylist(), batch.column("chunk").to_pylist())]
            yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))

    return encoded.select("doc_id", "chunk", "ids").mapInArrow(run, IDS + ", text string")


def encoding_summary(encoded: DataFrame, model_path: str) -> DataFrame:
    """Per chunk of a document: number and checksum of its ids, and length and
    checksum of the text they decode to."""
    return decode_documents(encoded, model_path).select(
        "doc_id", "chunk", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"), F.char_length("text").cast("bigint").alias("n_chars"),
        F.crc32("text").alias("text_crc32"))
