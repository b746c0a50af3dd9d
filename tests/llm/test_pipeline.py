import os

import pytest


def test_stages_keep_the_columns_until_the_last(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stash(stage(spark, docs, sf0001), "stage")
        counts.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert docs.columns == ["doc_id", "ids", "decoded"]
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0 and counts[4] == counts[5]
