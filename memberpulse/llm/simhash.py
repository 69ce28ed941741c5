"""Near duplicates by SimHash: documents whose fingerprints differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.common import NO_ID, checkpointed, outer_id, text_bytes
from memberpulse.llm.components import components

#: Fingerprints that are compared with each other at once; larger groups are split by more bits first.
GROUP = 4096


def fingerprint(words: list[bytes], shingle: int) -> int:
    """64 bits, as a signed number: a bit is set where over half of the shingles' hashes have it."""
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in shingles], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, bits` of each row; words are cut at ASCII white space and A-Z lower-cased."""

    def sketch(batches):
        for batch in batches:
            bits = [fingerprint(x.lower().split(), shingle) for x in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["id", "bits"])

    return (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), text_col)
            .mapInArrow(sketch, "id long, bits long"))


def masks(blocks: int, distance: int) -> list[int]:
    """Signed 64-bit masks of all choices of `blocks - distance` blocks.

    Fingerprints that differ in at most `distance` bits agree on one of them.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(x)).astype(np.int64)) for x in combinations(parts, blocks - distance)]


def _keys(blocks: int, distance: int) -> Column:
    """One (mask, masked bits) for each choice of blocks."""
    return F.explode(F.array(*(F.struct(F.lit(m).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
                               for m in masks(blocks, distance))))


def _trees(distance: int):
    """Within each group, link close fingerprints by as few links as connect them."""

    def link(batches):
        for batch in batches:
            left, right = [], []
            for group in batch.column(0):
                rest = np.unique(group.values.to_numpy()).view(np.uint64)
                while len(rest) > 1:
                    queue, rest = [rest[0]], rest[1:]
                    while queue and len(rest):
                        near = np.bitwise_count(rest ^ queue[-1]) <= distance
                        here, found = queue.pop(), rest[near]
                        left += [here] * len(found)
                        right += found.tolist()
                        queue += list(found)
                        rest = rest[~near]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (left, right)],
                                             names=["a", "b"])

    return link


def close_fingerprints(bits: DataFrame, distance: int) -> DataFrame:
    """Links `a, b` that connect all distinct fingerprints in `bits` within `distance` of each other.

    Blocks of bits bring close pairs together. Groups that share half of the
    bits are compared at once; where such a group is large, its members are
    grouped again by three quarters of the bits, so no group outgrows a task.
    """
    near = bits.select("bits", _keys(2 * distance, distance).alias("key"))
    sizes = near.groupBy("key").count().where("count > 1")
    grouped = checkpointed(near.join(sizes, "key"))
    finer = grouped.where(F.col("count") > GROUP).select("bits").distinct().select(
        "bits", _keys(4 * distance, distance).alias("key"))
    groups = (grouped.where(F.col("count") <= GROUP).select("bits", "key").union(finer)
              .groupBy("key").agg(F.collect_list("bits").alias("group")).where(F.size("group") > 1))
    return groups.select("group").mapInArrow(_trees(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, fingerprint, component_id` for each row of `docs`.

    Documents are linked when their fingerprints differ in at most `distance`
    bits; `component_id` is the smallest id that links lead to. Texts without
    words, missing ones too, have the fingerprint 0 and are linked like any
    other. A row without id takes part in linking but never names a component:
    where no linked row has an id, `component_id` is null.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    smallest = checkpointed(prints.groupBy("bits").agg(F.min(outer_id()).alias("first")))
    roots = components(close_fingerprints(smallest, distance))
    rooted = smallest.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = checkpointed(rooted.join(named, "root").select("bits", "component_id"))
    return prints.join(classes, "bits").select(
        outer_id().alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
