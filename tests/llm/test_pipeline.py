"""All stages of the corpus pipeline, on made-up documents."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_their_columns(spark, small, tmp_path):
    folder = str(tmp_path / "corpus")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"score": F.lit("own"), "size": F.lit(777)})
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns, name
        assert {(r.score, r.size) for r in out.select("score", "size").distinct().collect()} == {("own", 777)}, name
        sizes.append(out.select("doc_id").distinct().count())
        docs = out
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 100
    slots = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {i for r in slots.select("doc_ids").collect() for i in r.doc_ids} == {r.doc_id for r in docs.select("doc_id").collect()}
