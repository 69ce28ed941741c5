"""The corpus operators with production settings over a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm import (balanced_shards, benchmark_overlap, compression_quality, digest_index, line_dedup,
                             piece_codec, repeated_spans, simhash, token_counts, token_store)
from memberpulse.llm.common import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, told by the checksum of the id, that classifiers never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and whether it outgrows a context of 512."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in an earlier document, and a digest of the rest."""
    docs = table(spark, folder, "documents")
    left = repeated_spans.remove_spans(docs, repeated_spans.repeated_spans(docs))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies and which copy stays, by a new digest index."""
    name = f"text_digests_{uuid.uuid4().hex}"
    result = digest_index.DigestIndex(spark, name).add(table(spark, folder, "documents"))
    spark.sql(f"DROP TABLE {name}")  # made above; the result does not read it
    return result


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, cut by language, source and length."""
    docs = table(spark, folder, "documents")
    dimensions = [balanced_shards.text_rank(F.col("lang")), balanced_shards.text_rank(F.col("source")), F.log1p("n_chars")]
    return (balanced_shards.balanced_shards(docs, dimensions, 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and report what is read back."""
    path = shared_folder(spark)
    token_store.write_token_store(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, path)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes: 3-word shingles, fingerprints within 3 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others have them, and a digest of the rest."""
    docs = table(spark, folder, "documents")
    left = line_dedup.keep_lines(docs, line_dedup.line_keep_bitmaps(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of them is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = compression_quality.fit_quality_model(docs, labels.where(~held_out()))
    return compression_quality.quality_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in each document."""
    found = benchmark_overlap.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def piece_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode; ids and decoded text come out as digests."""
    tokens = piece_codec.encode_pieces(docs, model_path, decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text that they decode to."""
    return piece_round_trip(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
