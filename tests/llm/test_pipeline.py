"""The corpus pipeline from documents to packed pieces."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from linemill.llm import mixing


def test_stages_keep_the_documents_columns(spark, data_root):
    root = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, root), name)
        assert kept.columns == documents.columns
        if name == "mixing":  # rare documents are drawn more than once
            assert kept.count() == mixing.with_weight(docs).agg(F.sum("_copies")).first()[0] > 0
        else:
            assert 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.where("offset + length > 1024").count() == 0
