"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns a
DataFrame with the same columns; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from curvefold.llm.queries import QUALITY_POLICY, vocabulary
from curvefold.session import scratch_path
from curvefold.sources import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no rule of the quality policy rejects."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.apply_policy(quality.ledger(rows), QUALITY_POLICY).where("kept").select("row.*")


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds clean."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels"), "true"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    doc_id. Documents without doc_id belong to no group and stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that stand earlier in the corpus."""
    return repeated_passages.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens placed in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing and rereading each result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
