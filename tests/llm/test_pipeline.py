import os

import corpus_pipeline


def test_stages_pass_on_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = first = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == first.columns and 0 < after.count() <= docs.count()
        docs = after
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*first.columns, "token_ids", "decoded", "n_tokens"]
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert all(r.decoded == (r.text or "") for r in rows)
