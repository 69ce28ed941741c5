"""Prepare a corpus for training: quality, exact copies, near copies, benchmark leaks, token ids.

Each stage works on all documents that the stage before it kept. Its input is
the documents table: `doc_id`, `text` and any other columns. All stages but the
last return whole rows of their input. A missing text is an empty document.
Inside a stage a row is known by a hash of all its columns, so missing or
repeated ids do no harm; rows that are equal in every column are one document
from the second stage on. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm import benchmark_overlap, compression_quality, digest_index, queries, simhash
from memberpulse.llm.common import shared_folder


def _rows_that_stay(docs: DataFrame, choose: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows of `docs` whose key `choose(rows, key column)` returns as `doc_id`."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = docs.withColumn(key, F.xxhash64(*docs.columns))
    stay = choose(rows, key).select(F.col("doc_id").alias(key))
    return rows.join(stay, key, "left_semi").select(key, *docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the labelled good ones."""
    labels = queries.table(spark, folder, "labels").where(~queries.held_out())
    model = compression_quality.fit_quality_model(docs, labels)
    return _rows_that_stay(docs, lambda rows, key: compression_quality.quality_scores(rows, model, id_col=key)
                           .where("predicted = 1")).select(*docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for the case of A-Z."""
    name = f"text_digests_{uuid.uuid4().hex}"
    index = digest_index.DigestIndex(spark, name)
    stay = _rows_that_stay(docs, lambda rows, key: index.add(rows, id_col=key).where("kept"))
    spark.sql(f"DROP TABLE {name}")  # made above; the result does not read it
    return stay.dropDuplicates([stay.columns[0]]).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints within 3 bits."""
    return _rows_that_stay(docs, lambda rows, key: simhash.near_duplicates(rows, shingle=3, distance=3, id_col=key)
                           .where("doc_id = component_id")).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item."""
    items = queries.table(spark, folder, "benchmark")
    return _rows_that_stay(docs, lambda rows, key: benchmark_overlap.benchmark_overlap(rows, items, id_col=key)
                           .where(~F.col("contaminated"))).select(*docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, as digests with the text that they decode to."""
    return queries.piece_round_trip(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder; each one's result is written to the shared folder and read again."""
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES:
        path = shared_folder(spark)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
