"""The corpus pipeline goes on where a stopped run ended."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stopped_run_goes_on(spark, scratch_dir, monkeypatch):
    folder, calls = f"{scratch_dir}/resumed", []
    spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string").write.parquet(f"{scratch_dir}/resume-data/documents.parquet")

    def stage(name, least, fails=False):
        def keep(spark, docs, data_dir):
            calls.append(name)
            return docs.where(F.assert_true(F.col("doc_id") < 15).isNull()) if fails else docs.where(F.col("doc_id") >= least)

        return name, keep

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a", 5), stage("b", 8, fails=True), stage("c", 10)])
    with pytest.raises(Exception, match="assert|true"):
        corpus_pipeline.run(spark, f"{scratch_dir}/resume-data", folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a", 5), stage("b", 8), stage("c", 10)])
    for _ in range(2):
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, f"{scratch_dir}/resume-data", folder).collect()) == list(range(10, 20))
    assert calls == ["a", "b", "b", "c"]
