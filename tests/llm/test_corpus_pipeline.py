import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardsleuth.llm.common import table


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small tables with extra columns, repeats, copies and odd rows in the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = table(spark, small_dir, "documents")
    copies = docs.filter("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    odd = docs.limit(3).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    every = docs.unionByName(copies).unionByName(docs.filter("doc_id = 5")).unionByName(odd)
    every.selectExpr("*", "1 as shard", "2 as bits", "3 as label").write.parquet(f"{path}/documents.parquet")
    table(spark, small_dir, "labels").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_drop_copies(spark, folder):
    docs = table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored_table(stage(spark, docs, folder))
        assert docs.columns == before.columns and 0 < docs.count() <= before.count(), name
    assert docs.filter("doc_id >= 1000000").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()


def test_no_documents_give_no_sequences(spark, folder):
    none = table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, folder)
        assert none.count() == 0
