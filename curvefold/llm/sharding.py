"""Shards that all hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Sorting by
rank / rows of the source spreads every source evenly over the whole order,
which is then cut into shards whose row counts differ by at most one.

No task ranks a whole source: hashes and fractional ranks are spread evenly,
so both rankings run in equal slices of their range, and each slice starts at
the count of rows before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvefold.operators.common import null_safe_join
from curvefold.session import scratch_path

# Rows ranked by one task, about.
SLICE_ROWS = 50_000


def _ranked(rows: DataFrame, groups: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Adds the 0-based rank within ``groups``; ``slice`` rises with ``order``."""
    window = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*groups, "slice").agg(F.count("*").alias("_n"))
              .select(*groups, "slice", F.coalesce(F.sum("_n").over(window), F.lit(0)).alias("_before")))
    inner = Window.partitionBy(*groups, "slice").orderBy(*order)
    numbered = rows.withColumn(name, F.row_number().over(inner) - 1)
    return (null_safe_join(numbered, before, [*groups, "slice"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before", "slice"))


def interleaved_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shard and slot of every row: ``doc_id, source, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text (null: 0) plus 16. Slots count
    from 0 without gaps. A null source is a source of its own, and repeated
    rows each get a slot. With fewer rows than shards some shards stay empty.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "sized")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                             (F.octet_length(text) + 16).cast("bigint").alias("size"),
                             F.crc32(text).alias("text_crc32"))
    sized.write.parquet(path)
    sized = spark.read.schema(sized.schema).parquet(path)
    total = sized.count()
    slices = max(1, math.ceil(total / SLICE_ROWS))

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32"), 33)
    rows = (sized.withColumn("draw", draw)
            .withColumn("slice", F.floor(F.col("draw") * slices / 2.0**31)))
    rows = _ranked(rows, ["source"], ["draw", "doc_id", "text_crc32"], "rank")
    sources = sized.groupBy("source").agg(F.count("*").alias("_rows"))
    rows = (null_safe_join(rows, sources, ["source"])
            .withColumn("share", (F.col("rank") + 0.5) / F.col("_rows"))
            .withColumn("slice", F.floor(F.col("share") * slices)))
    rows = _ranked(rows, [], ["share", "draw", "source", "doc_id"], "place")
    shard = F.floor(F.col("place") * n_shards / F.lit(max(total, 1)))
    return (rows.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("place") - F.ceil(F.col("shard") * F.lit(total) / n_shards))
            .select("doc_id", "source", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot")))
