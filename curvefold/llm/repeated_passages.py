"""Removal of passages that already stand earlier in the corpus.

A byte goes if it lies in a passage of ``PASSAGE`` bytes that also starts
earlier: in a document with a smaller doc_id, or earlier in the same one.

1. Texts are cut into blocks (see :mod:`curvefold.llm.repeat_blocks`). Of equal
   blocks only the earliest can hold a passage for the first time.
2. Blocks that differ but share an anchor may share some passages. Their text
   is gathered by anchor into shards. Each shard gets a suffix array by induced
   sorting, where equal passages are neighbours with a long common prefix.
   A text that many documents quote gives each of them blocks of its own, half
   quote and half surroundings, that share an anchor. Such common anchors would
   fill a task, so their passages are dealt out one by one, by their hashes.
3. What was found is joined back to the documents.

Documents without doc_id are left whole. Rows that repeat one count as one
document if their texts are equal, or else as documents side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.arrow import ranges, string_parts, text_slices
from curvefold.llm.repeat_blocks import GRAM, PASSAGE, blocks, passage_hashes
from curvefold.llm.suffix_array import common_prefixes, suffix_array, words_at
from curvefold.session import scratch_path

# Text that gets one suffix array; blocks with one anchor stay together.
SHARD_BYTES = 2 << 20
# An anchor with more differing blocks than this is common.
COMMON = 1000
# Differing blocks of one anchor that a slice of text sends to the anchor's bucket.
SENT = 8

_FIELDS = {"key": "<u8", "content": "<u8", "doc": "<i8", "start": "<i8", "check": "<u2", "size": "u1"}
# Added to ``size``: the block is known to stand earlier, or to need comparing.
_COPY = PASSAGE - GRAM + 2
_ASKED = 2 * _COPY

MATCHED = "key bigint, doc bigint, check int, start bigint, size int"
# The text of a block, or the hash of one passage, or neither: passages known to stand earlier.
BLOCKS = MATCHED + ", block binary, passage bigint"
REPEATS = "doc bigint, check int, start bigint, size bigint"
SUMMARY = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _packed(columns: dict[str, np.ndarray]) -> bytes:
    """Columns as planes of equal-valued bytes, which shuffles compress well."""
    return b"".join(np.ascontiguousarray(columns[c].astype(t)).view(np.uint8).reshape(-1, np.dtype(t).itemsize)
                    .T.tobytes() for c, t in _FIELDS.items())


def _unpacked(parts: list[bytes]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(t).itemsize for t in _FIELDS.values())
    rows: dict[str, list[np.ndarray]] = {c: [] for c in _FIELDS}
    for part in parts:
        n, at = len(part) // width, 0
        for c, t in _FIELDS.items():
            k = np.dtype(t).itemsize
            plane = np.frombuffer(part, np.uint8, n * k, at).reshape(k, n)
            rows[c].append(np.ascontiguousarray(plane.T).view(t).ravel())
            at += n * k
    return {c: np.concatenate(v) if v else np.zeros(0, _FIELDS[c]) for c, v in rows.items()}


def _stand_earlier(same: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Per row, whether a row with equal ``same`` has an earlier place."""
    order = np.lexsort((start, doc, *same))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in same], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def _runs(chosen: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of chosen passages within a block."""
    at = np.flatnonzero(chosen)
    new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (block[at[1:]] != block[at[:-1]])])[:len(at)]
    return at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at


def _beyond(key: np.ndarray, most: int) -> np.ndarray:
    """Per row, whether ``most`` rows before it have its key."""
    order = np.argsort(key, kind="stable")
    out = np.zeros(len(key), bool)
    out[order[most:]] = key[order[most:]] == key[order[:-most]]
    return out


def _find(buckets: int):
    """Blocks of every text, dealt into ``buckets`` by anchor.

    Where more than ``SENT`` blocks of a slice differ but share an anchor, the
    others need comparing in any case, and go by document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(pc.is_valid(batch.column("doc_id")))
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            data, starts = string_parts(batch.column("text"))
            key, content, begin, size = blocks(data, starts)
            row = np.searchsorted(starts, begin, side="right") - 1
            doc = batch.column("doc_id").to_numpy()[row]
            begin = begin - starts[row]
            # Documents are in order, so the first of equal blocks is the earliest.
            both = key ^ (content * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(both, kind="stable")
            fresh = np.concatenate([[True], both[order[1:]] != both[order[:-1]]])[:len(order)]
            first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
            later = (doc[order] != doc[first]) | (begin[order] != begin[first])
            found = {"key": key, "content": content, "doc": doc, "start": begin,
                     "check": batch.column("check").to_numpy()[row], "size": size}
            found = {c: v[order] for c, v in found.items()}
            asked = np.zeros(len(order), bool)
            asked[fresh] = _beyond(found["key"][fresh], SENT)
            found["size"] = found["size"] + np.where(fresh, np.where(asked, _ASKED, 0), _COPY)
            bucket = np.where(fresh & ~asked, found["key"] % np.uint64(buckets),
                              (found["doc"] % buckets).astype(np.uint64))
            used = np.flatnonzero(fresh | later)
            # Within a bucket in document order, for the shuffle's sake.
            used = used[np.lexsort((found["start"][used], found["doc"][used], bucket[used]))]
            ends = np.cumsum(np.bincount(bucket[used].astype(np.int64), minlength=buckets))
            held = [(b, _packed({c: v[used[s:e]] for c, v in found.items()}))
                    for b, (s, e) in enumerate(zip([0, *ends[:-1]], ends)) if e > s]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in held], pa.int32()),
                                              pa.array([x for _, x in held], pa.binary())], ["bucket", "blocks"])

    return run


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks that stand earlier (without key), and those whose text must be compared."""
    rows = _unpacked([x for b in batches for x in b.column("blocks").to_pylist()])
    kind = rows["size"] // _COPY
    order = np.flatnonzero(kind == 0)
    order = order[np.lexsort([rows[c][order] for c in ("start", "doc", "content", "key")])]
    key, content, doc, start = (rows[c][order] for c in ("key", "content", "doc", "start"))
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(order)]
    fresh = new_key | np.concatenate([[True], content[1:] != content[:-1]])[:len(order)]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    copy = order[(doc != doc[first]) | (start != start[first])]
    single = np.flatnonzero(fresh)
    group = np.cumsum(new_key)[single] - 1
    asked = order[single[np.bincount(group, minlength=1)[group] > 1]] if len(single) else single
    asked = np.concatenate([asked, np.flatnonzero(kind == _ASKED // _COPY)])
    out = np.concatenate([np.flatnonzero(kind == 1), copy, asked])
    compared = np.arange(len(out)) >= len(out) - len(asked)
    for at in range(0, len(out), 100_000):
        part = out[at:at + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["key"][part].view(np.int64), mask=~compared[at:at + 100_000]),
             pa.array(rows["doc"][part]), pa.array(rows["check"][part].astype(np.int32)),
             pa.array(rows["start"][part]), pa.array((rows["size"][part] % _COPY).astype(np.int32))],
            ["key", "doc", "check", "start", "size"])


def _passages(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Blocks with common anchors as single passages.

    Of equal ones only the earliest is left to be compared with other tasks'.
    """
    key, docs, checks, starts, sizes = (rows.column(c).to_numpy() for c in ("key", "doc", "check", "start", "size"))
    texts, sizes = rows.column("block").to_pylist(), sizes.astype(np.int64)
    block = np.repeat(np.arange(len(texts)), sizes)
    place = ranges(starts, sizes)
    passage = passage_hashes(np.frombuffer(b"".join(texts), np.uint8),
                             ranges(np.cumsum([0, *map(len, texts[:-1])]), sizes)).view(np.int64)
    later = _stand_earlier([passage, key[block]], docs[block], place)
    first, last = _runs(later, block)
    left = np.flatnonzero(~later)
    at = np.concatenate([first, left])
    known = np.arange(len(at)) < len(first)
    # Known ones need no meeting, so any even spread will do.
    dealt = np.where(known, docs[block[at]], key[block[at]] ^ passage[at])
    return pa.RecordBatch.from_arrays(
        [pa.array(dealt), pa.array(docs[block[at]]), pa.array(checks[block[at]]), pa.array(place[at]),
         pa.array(np.concatenate([last - first + 1, np.ones(len(left), np.int64)]).astype(np.int32)),
         pa.nulls(len(at), pa.binary()), pa.array(passage[at], mask=known)],
        ["key", "doc", "check", "start", "size", "block", "passage"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the blocks asked for; passages of those with common anchors."""
    for batch in text_slices(batches):
        batch = batch.filter(pc.is_valid(batch.column("_repeat_asks")))
        if not batch.num_rows:
            continue
        rows = []
        for text, asks, doc, check in zip(*(batch.column(c).to_pylist() for c in (
                "text", "_repeat_asks", "_repeat_doc", "_repeat_check"))):
            data = text.encode()
            rows += [(a["key"], doc, check, a["start"], a["size"], data[a["start"]:a["start"] + a["size"] + PASSAGE - 1],
                      None, a["common"]) for a in asks]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.bool_())
        found = pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(zip(*rows), kinds)],
                                           ["key", "doc", "check", "start", "size", "block", "passage", "common"])
        common, found = found.column("common"), found.drop_columns(["common"])
        yield found.filter(pc.invert(common))
        if pc.any(common).as_py():
            yield _passages(found.filter(common))


def later_passages(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per passage of the given blocks, whether it also stands earlier in one of them."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    at = ranges(begins, sizes)
    block = np.repeat(np.arange(len(texts)), sizes)
    number = np.full(len(data), -1, np.int64)
    number[at] = np.arange(len(at))
    words = words_at(data)
    order = suffix_array(data, words, PASSAGE)
    order = order[number[order] >= 0]
    repeated = common_prefixes(words, order, PASSAGE)[order] >= PASSAGE
    group = np.cumsum(~repeated)
    tied = repeated.copy()
    tied[:-1] |= repeated[1:]
    who, group = number[order[tied]], group[tied]
    doc, start = docs[block[who]], starts[block[who]] + at[who] - begins[block[who]]
    ranked = np.lexsort((start, doc, group))
    who, group, doc, start = who[ranked], group[ranked], doc[ranked], start[ranked]
    new = np.concatenate([[True], group[1:] != group[:-1]])[:len(who)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(who)), 0))
    out = np.zeros(len(at), bool)
    out[who[(doc != doc[first]) | (start != start[first])]] = True
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that stand earlier in another block with the same anchor."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    single = table.filter(pc.is_null(table["block"]))
    if len(single):
        hashed = single.filter(pc.is_valid(single["passage"]))
        passage, key, doc, start = (hashed[c].to_numpy() for c in ("passage", "key", "doc", "start"))
        later = _stand_earlier([passage, key], doc, start)
        for part in (single.filter(pc.is_null(single["passage"])), hashed.filter(pa.array(later))):
            size = pc.add(part["size"].cast(pa.int64()), PASSAGE - 1)
            yield from part.select(["doc", "check", "start"]).append_column("size", size).to_batches()
    table = table.filter(pc.is_valid(table["block"])).sort_by("key").combine_chunks()
    if not len(table):
        return
    key = table["key"].to_numpy()
    ends = np.cumsum(pc.binary_length(table["block"]).to_numpy())
    bounds = np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key))
    low = 0
    while low < len(key):
        done = ends[low - 1] if low else 0
        full = np.searchsorted(ends, done + SHARD_BYTES, side="right")
        high = int(max(bounds[np.searchsorted(bounds, full, side="right") - 1], bounds[np.searchsorted(bounds, low, side="right")]))
        part = table.slice(low, high - low)
        docs, checks, starts, sizes = (part[c].to_numpy() for c in ("doc", "check", "start", "size"))
        later = later_passages(part["block"].to_pylist(), docs, starts, sizes.astype(np.int64))
        block = np.repeat(np.arange(len(docs)), sizes)
        place = ranges(starts, sizes.astype(np.int64))
        first, last = _runs(later, block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[block[first]]), pa.array(checks[block[first]]), pa.array(place[first]),
             pa.array(last - first + PASSAGE)], ["doc", "check", "start", "size"])
        low = high


def _checked(documents: DataFrame) -> DataFrame:
    """``documents`` without null texts, and with a checksum that tells rows of one doc_id apart."""
    return documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "_repeat_check", F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int"))


def _matched(documents: DataFrame) -> DataFrame:
    """Blocks that stand earlier, and with a key those to be compared, written once."""
    spark = documents.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "blocks")
    (documents.select(F.col("doc_id").cast("bigint"), F.col("_repeat_check").alias("check"), "text")
     .mapInArrow(_find(buckets), "bucket int, blocks binary").repartition("bucket")
     .mapInArrow(_match, MATCHED).write.parquet(path))
    return spark.read.schema(MATCHED).parquet(path)


def _joined(documents: DataFrame, rows: DataFrame) -> DataFrame:
    # All joins keep all documents and so shuffle them alike: Spark does it once.
    rows = rows.withColumnRenamed("doc", "_repeat_doc").withColumnRenamed("check", "_repeat_same")
    same = (F.col("doc_id") == F.col("_repeat_doc")) & (F.col("_repeat_check") == F.col("_repeat_same"))
    return documents.join(rows, same, "left").drop("_repeat_same")


def _compared(documents: DataFrame, matched: DataFrame) -> DataFrame:
    """What must be compared, by key (columns of ``BLOCKS``)."""
    asked = matched.where("key is not null")
    # At most one key for every COMMON blocks, so the list is short.
    common = asked.groupBy("key").count().where(F.col("count") > COMMON).select("key", F.lit(True).alias("common"))
    asks = (asked.join(F.broadcast(common), "key", "left").groupBy("doc", "check")
            .agg(F.collect_list(F.struct("key", "start", "size", F.coalesce("common", F.lit(False)).alias("common")))
                 .alias("_repeat_asks")))
    return _joined(documents, asks).mapInArrow(_texts, BLOCKS)


def _with_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_repeat_spans``, the stretches (start, size) to remove."""
    documents = _checked(documents)
    matched = _matched(documents)
    found = _compared(documents, matched).repartition("key").mapInArrow(_compare, REPEATS)
    copies = matched.where("key is null").select("doc", "check", "start", (F.col("size") + PASSAGE - 1).alias("size"))
    spans = (copies.unionByName(found).groupBy("doc", "check")
             .agg(F.collect_list(F.struct("start", "size")).alias("_repeat_spans")))
    return _joined(documents, spans).drop("_repeat_doc", "_repeat_check")


def _kept(text: str, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, and its removed bytes and stretches."""
    data = text.encode()
    if not spans:
        return data, 0, 0
    start, size = np.array([(s["start"], s["size"]) for s in spans], np.int64).T
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate((start + size)[order])
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    begins, ends = start[new].tolist(), reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1].tolist()
    left = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
    return left, len(data) - len(left), len(begins)


def repeat_summary(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, spans = (batch.column(c).to_pylist() for c in ("text", "_repeat_spans"))
            rows = [(len(k) + n, n, s, hashlib.sha256(k).hexdigest()) for k, n, s in map(_kept, texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(v)) for v in zip(*rows))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_repeats(documents.select(F.col("doc_id").cast("bigint"), "text")).mapInArrow(run, SUMMARY)


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents, in the same columns, without repeated passages.

    A character that loses some of its bytes goes as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, spans = (batch.column(c).to_pylist() for c in ("text", "_repeat_spans"))
            kept = [_kept(t, s)[0].decode(errors="ignore") for t, s in zip(texts, spans)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text",
                                   pa.array(kept, pa.string())).drop_columns(["_repeat_spans"])

    return _with_repeats(documents).mapInArrow(run, documents.schema)
