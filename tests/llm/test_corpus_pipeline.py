"""The whole pipeline on the small tables, and its stages on an empty table."""

import corpus_pipeline


def test_pipeline(spark, data_root):
    d = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    out = corpus_pipeline.run(spark, d)
    assert out.count() > 0 and out.columns == [*docs.columns, "copy"]
    assert out.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_on_an_empty_table(spark, data_root):
    d = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, d)
        assert docs.count() == 0
