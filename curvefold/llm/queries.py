"""Ready-to-run jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each job runs one operator with its production settings over a whole table.
Vocabulary files come from the folder named by the environment variable
TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.llm import (language_id, near_duplicates, neighbours, packing, page_text, piece_codec, quality,
                           repeated_passages, sharding, token_store, toxicity)
from curvefold.session import scratch_path
from curvefold.sources import read_table

QUALITY_POLICY = 3
SHARDS = 40
NEIGHBOURS = 20
# One document in five never takes part in training, by a checksum of its id.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, true)"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces placed in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  tokenizer or vocabulary("word_bpe_49k.json"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measured in every document, and their verdict.

    The ledger is stored first. The policy in force, the one before it and the
    question which documents a single rule removes only read its bits.
    """
    path = scratch_path(spark, "quality-ledger")
    quality.ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text").write.parquet(path)
    stored = spark.read.parquet(path)
    before = quality.apply_policy(stored, QUALITY_POLICY - 1).withColumnRenamed("kept", "kept_before")
    marked = quality.apply_policy(before, QUALITY_POLICY)
    base = sum(map(quality.bit, quality.BASE))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return marked.select("doc_id", *(F.col(f"ledger.{c}").cast("bigint").alias(c) for c in counts),
                         (F.col("ledger.failures").bitwiseAND(F.lit(base)) != 0).alias("base_failed"), "kept", "ledger.failures",
                         "kept_before", (F.bit_count("ledger.failures") == 1).alias("removed_alone"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it stays."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels"), f"not {HELD_OUT}")
    return toxicity.score_documents(documents, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out ones."""
    documents = read_table(spark, tables_dir, "documents")
    filters = language_id.fit(documents, f"not {HELD_OUT}")
    return language_id.identify(documents, filters).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def piece_encodings(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    model = model or vocabulary("piece_bpe_32k.model")
    encoded = piece_codec.encode_documents(read_table(spark, tables_dir, "documents"), model)
    return piece_codec.encoding_summary(encoded, model)


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards that share one mixture of sources."""
    placed = sharding.interleaved_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids as compressed blocks and count what they hold."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"),
                             tokenizer or vocabulary("word_bpe_49k.json"), path)
    return token_store.read_counts(spark, path)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(read_table(spark, tables_dir, "pages"))


def repeated_passage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    return repeated_passages.repeat_summary(read_table(spark, tables_dir, "documents"))
