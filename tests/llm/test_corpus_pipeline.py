"""The stages from raw documents to packed sequences, odd rows among them."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from curvefold.llm import packing


def test_pipeline_keeps_whole_clean_texts_once(spark, documents, no_documents, scratch):
    # The labels are made up: none of these texts is toxic.
    labels = spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id bigint, quality int, toxic int")
    for name, docs in (("some", documents), ("none", no_documents)):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    rows = corpus_pipeline.run(spark, f"{scratch}/some").toPandas()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(texts) > rows.doc_id.nunique() > 20
    assert all(texts[d] and len(texts[d].split()) >= 20 for d in rows.doc_id)
    kept = Counter(texts[d] for d in set(rows.doc_id))
    assert max(kept.values()) == 1 and any(n > 1 and kept[t] for t, n in Counter(texts.values()).items())
    assert rows.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_stages_keep_the_columns_of_documents(spark, documents, scratch):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, scratch).columns == documents.columns, name
