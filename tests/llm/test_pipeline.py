import os

import corpus_pipeline


def test_stages_keep_columns_and_rows(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    result = corpus_pipeline.run(spark, sf_small)
    assert result.columns == ["doc_id", "ids", "decoded"]
    assert 0.6 * left < result.count() < left
    assert corpus_pipeline.keep_good_texts(spark, docs, sf_small).columns == columns


def test_stages_take_odd_rows(spark, sf_small, odd_documents, no_documents):
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, odd_documents, sf_small).count() > 0
        assert stage(spark, no_documents, sf_small).count() == 0
