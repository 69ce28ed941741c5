"""The corpus pipeline stage by stage on made-up rows, and on the smallest tables as a whole."""

from __future__ import annotations

import os

import corpus_pipeline
from memberpulse.llm import simhash
from tests.conftest import data_dir
from tests.llm import corpus


def fold(text):
    return (text or "").encode().lower()  # bytes fold A-Z alone


def written(df, path):
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_stages_keep_whole_rows_and_decide(spark, scratch_dir):
    docs = corpus.documents(spark)
    folder = f"{scratch_dir}/tables"
    spark.createDataFrame([(i, i % 2) for i in range(-9, 90, 3)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    passage = docs.where("doc_id = 81").select("text").first()[0].split("\n")[2]
    spark.createDataFrame([("one", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    n_good = corpus_pipeline.good_documents(spark, docs, folder).count()
    assert 0 < n_good <= docs.count()
    unique = written(corpus_pipeline.one_of_each_text(spark, docs, folder), f"{scratch_dir}/unique")
    texts = [fold(r["text"]) for r in docs.collect()]
    assert unique.columns == docs.columns
    assert sorted(fold(r["text"]) for r in unique.collect()) == sorted(set(texts))
    apart = written(corpus_pipeline.one_of_near_copies(spark, unique, folder), f"{scratch_dir}/apart")
    classes = simhash.near_duplicates(unique.where("doc_id is not null")).select("component_id").distinct().count()
    assert classes <= apart.count() <= classes + 2 and apart.columns == docs.columns
    clean = corpus_pipeline.without_benchmark_passages(spark, apart, folder).collect()
    assert 0 < len(clean) < apart.count() and not any(passage[:200] in (r["text"] or "") for r in clean)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus.empty(spark), folder).count() == 0


def test_whole_pipeline(spark):
    folder = data_dir("sf0.001")
    found = corpus_pipeline.run(spark, folder)
    n_docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert 0.5 * n_docs < found.count() < n_docs
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
