import corpus_pipeline
from snapshot_panel.llm.shared import saved


def test_stages_keep_clean_documents_and_their_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    seen = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, small), "stage")
        assert docs.columns == columns
        assert 0.7 * seen < docs.count() <= seen
    tokens = corpus_pipeline.tokenize(spark, docs, small)
    assert tokens.where("n_tokens != size(ids)").count() == 0
