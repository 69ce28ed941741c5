"""Exact duplicates: a persistent index of text digests that new documents are held against."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm.common import NO_ID, checkpointed, outer_id, text_bytes


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, digest`: SHA-256 of each text with A-Z in lower case (missing text: empty)."""

    def digest(batches):
        for batch in batches:
            found = [hashlib.sha256(x.lower()).digest() for x in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "digest"])

    return (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), text_col)
            .mapInArrow(digest, "id long, digest binary"))


class DigestIndex:
    """A table of every digest seen so far and the document that was kept for it.

    The table is bucketed and sorted by digest, so holding new documents
    against it shuffles the new digests only. `path` puts its files in a
    folder of the caller's; an index written there by an earlier session is
    opened again.
    """

    def __init__(self, spark: SparkSession, table: str, path: str | None = None, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        place = f"LOCATION '{path}'" if path else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {place}")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add documents; return `doc_id, keep_id, group_size, kept, text_sha256` for each of them.

        Texts are equal when they are identical after lower-casing A-Z;
        a missing text counts as empty. Of equal new texts the largest id
        stays, unless the index holds the text already: then `keep_id` names the
        indexed document and all others go. `group_size` counts the added rows
        with the text. Rows that repeat the kept id and text are all
        marked as kept. Rows without an id come last in line for staying.
        Adding the same documents again, as after a lost run, gives the same result.
        """
        digests = checkpointed(text_digests(docs, id_col, text_col))
        groups = digests.groupBy("digest").agg(F.max("id").alias("new_id"), F.count("*").alias("group_size"))
        known = self.spark.table(self.table)
        fresh = checkpointed(groups.join(known.hint("merge"), "digest", "left_anti"))
        old = groups.join(known.hint("merge"), "digest").select("digest", "keep_id", "group_size")
        # One row per digest, kept apart from the index: a later append does not change this result,
        # and a digest with very many copies can be split over tasks in the join below.
        decided = checkpointed(old.union(fresh.select("digest", "new_id", "group_size")))
        (fresh.select("digest", F.col("new_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        return digests.join(decided, "digest").select(
            outer_id().alias("doc_id"), outer_id("keep_id").alias("keep_id"), "group_size",
            (F.col("id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
