import corpus_pipeline


def test_stages_hand_on_the_columns_of_documents(spark, data_dir):
    base = f"{data_dir}/../sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.dtypes, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, base))
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.dtypes == columns and left <= ids and len(left) == docs.count(), name
        ids = left
    assert len(ids) > 400
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, base).collect()} == ids


def test_stages_take_odd_rows_and_none(spark, data_dir):
    base = f"{data_dir}/../odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.run(spark, base).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0
