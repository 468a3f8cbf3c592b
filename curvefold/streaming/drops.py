"""Continuous processing of catalogue drop files.

Drop files (rows of ``file_name, line_no, received_at, line``) land in a
folder; :func:`drop_stream` reads them with Structured Streaming and
:func:`run_drop_stream` hands every micro-batch to a handler through
``foreachBatch``, with offsets kept in a checkpoint.

Exactly-once output comes from idempotent writes: every table a handler
writes is a folder of ``batch_id=<n>`` partitions, and a batch always
(over)writes only its own partition. A batch replayed after a failure
therefore rewrites the same rows instead of adding them twice, and state
read by batch ``n`` is always "partitions below ``n``".

Redeliveries (a good line whose text was delivered before) are removed
against a table of content keys of earlier good lines. That table is
ordered by observing night, and a batch reads only the range of nights its
lines touch, not the whole history.
Within a batch, the earliest delivery (received_at, file_name, line_no) of
a text wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvefold.codebook import CATALOG_COLUMNS
from curvefold.sources.catalog_text import BAD, GOOD, classify_lines, data_text

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

DROP_ORDER = ("received_at", "file_name", "line_no")


def drop_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of delivered lines from Parquet drop files.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size
    of a micro-batch. Lines are dealt out evenly before they are parsed, since
    a large drop file may be readable by a single task only.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).repartition("file_name", "line_no")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to its own partition.

    Only a previous attempt of the same batch (written by this stream) can
    be there; replacing it is what makes a replayed batch add nothing twice.
    """
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All rows written by batches (below ``before``), or an empty table."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        fields = list(schema.fields) + [T.StructField("batch_id", T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df


def write_nights(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows in the order of their ``_night``.

    A file holds a short range of nights. Their number depends on the rows alone,
    and readers of some nights skip the others by the files' statistics.
    """
    order = ["_night", *(c for c in df.columns if c != "_night")]
    write_batch(df.repartitionByRange(*order).sortWithinPartitions("_night"), root, batch_id)


def read_nights(spark: SparkSession, root: str, schema: T.StructType, like: DataFrame,
                before: int) -> DataFrame:
    """Rows of batches below ``before``, from the first to the last night in ``like``.

    Rows without a night (-1) are always among them.
    """
    first, last = like.where("_night != -1").agg(F.min("_night"), F.max("_night")).first()
    nights = F.col("_night") == -1
    if first is not None:
        nights |= F.col("_night").between(first, last)
    return read_batches(spark, root, schema, before).where(nights)


def latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """For an upsert log of ``batch_id`` partitions, the newest row per key."""
    value_cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id"))
                                   .alias("_row"))
    return newest.select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols])


@dataclass
class DropFolders:
    """Where a drop stream keeps its outputs and state."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    @property
    def seen(self) -> str:
        return self.path("_seen")

    def static_snapshot(self) -> str:
        """A new folder for the static inputs of this start of the stream."""
        return self.path(f"_static/{uuid.uuid4().hex[:12]}")


_SEEN_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType()),
    T.StructField("_night", T.LongType()),
])


def night_key():
    """Observing night of a line, -1 when its time is null."""
    return F.coalesce(F.floor("MJD_obs").cast("bigint"), F.lit(-1).cast("bigint"))


def new_good_lines(batch: DataFrame, batch_id: int, folders: DropFolders) -> DataFrame:
    """The batch's good lines that are not redeliveries, and record their keys.

    Returns ``file_name, line_no, received_at``, the 22 catalogue columns and
    ``_key``. Writes the keys of these lines as this batch's partition of
    the seen-keys table. The result is persisted for the batch's handler;
    a lost cached block is recomputed from the batch, which gives the same
    rows because state is read strictly below this batch.
    """
    spark = batch.sparkSession
    judged = classify_lines(batch).where(F.col("kind") == GOOD)
    keyed = judged.select(
        *DROP_ORDER, *CATALOG_COLUMNS,
        F.sha2(data_text(F.col("line")), 256).alias("_key"),
        night_key().alias("_night"))
    row = F.struct(*DROP_ORDER, *CATALOG_COLUMNS)
    earliest = keyed.groupBy("_key", "_night").agg(F.min(row).alias("_r")).select(
        "_key", "_night", *[F.col("_r")[c].alias(c) for c in list(DROP_ORDER)
                            + list(CATALOG_COLUMNS)]).persist()
    seen = read_nights(spark, folders.seen, _SEEN_SCHEMA, earliest, before=batch_id)
    fresh = earliest.join(seen.select("_night", "_key"), on=["_night", "_key"],
                          how="left_anti")
    fresh = fresh.select(*DROP_ORDER, *CATALOG_COLUMNS, "_key").persist()
    write_nights(fresh.select("_key", night_key().alias("_night")), folders.seen, batch_id)
    earliest.unpersist()
    return fresh


def bad_lines(batch: DataFrame) -> DataFrame:
    """The batch's unparsable data lines with their reason."""
    return classify_lines(batch).where(F.col("kind") == BAD).select(
        "file_name", "line_no", "received_at", F.col("n_tokens").cast("int"), "reason")


BatchHandler = Callable[[DataFrame, DataFrame, int, DropFolders], None]


def run_drop_stream(lines: DataFrame, folders: DropFolders, handler: BatchHandler,
                    available_now: bool = True):
    """Run ``handler(new_lines, batch, batch_id, folders)`` on every micro-batch.

    ``new_lines`` are the batch's good lines without redeliveries (see
    :func:`new_good_lines`), ``batch`` the raw delivered lines. ``lines`` is
    a streaming DataFrame of delivered lines. With ``available_now`` the
    query processes what has arrived and stops (a scheduled run); otherwise
    it keeps running. Returns the query.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_good_lines(batch, batch_id, folders)
        try:
            handler(fresh, batch, batch_id, folders)
        finally:
            fresh.unpersist()

    writer = (lines.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", folders.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
