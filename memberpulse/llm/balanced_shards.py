"""Shards of near-equal bytes that keep documents with like metadata together (a k-d tree)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.common import checkpointed, running_sum


def text_rank(column: Column) -> Column:
    """A number that orders texts by their first seven bytes."""
    return F.conv(F.hex(F.rpad(F.substring(column.cast("binary"), 1, 7), 7, b"\x00")), 16, 10).cast("long")


def balanced_shards(docs: DataFrame, dimensions: list[Column], shards: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, size, text_crc32, shard, slot` for each row of `docs`.

    `size` is the text's UTF-8 bytes plus 1 (missing text: 1). The set is cut
    in two at the weighted median of its widest metadata dimension, relative to
    that dimension's range over all documents, and so are its parts, until
    there are `shards` of them, each with one share of the bytes. Documents that
    tie in the dimension are ordered by text and id, so a value that holds a
    large part of all bytes is cut as well and equal texts mostly stay
    together. Shards differ by no more than the documents on their borders.
    `slot` numbers the rows of a shard from 0 without gaps. Dimensions are
    numbers; a missing value is the smallest.
    """
    dims = [f"d{i}" for i in range(len(dimensions))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(0).alias("node"),
        *(F.coalesce(x.cast("double"), F.lit(float("-inf"))).alias(d) for x, d in zip(dimensions, dims))))
    limits = [x for d in dims for x in (F.min(F.nullif(d, F.lit(float("-inf")))), F.max(d))]
    whole = rows.agg(*limits).first()
    ranges = [max((whole[2 * i + 1] or 0) - (whole[2 * i] or 0), 0) or 1.0 for i in range(len(dims))]
    parts = {0: shards}  # the first shard of each part and how many shards it will make
    while max(parts.values()) > 1:
        stats = {r["node"]: r for r in rows.groupBy("node").agg(
            F.sum("size").alias("bytes"), *(((F.max(d) - F.min(F.when(F.col(d) > float("-inf"), F.col(d)))) / F.lit(width)).alias(d)
                                            for d, width in zip(dims, ranges))).collect()}
        widest, cuts, before, after = [], [], 0, {}
        for node, count in sorted(parts.items()):
            found = stats.get(node)
            size = found["bytes"] if found else 0
            width = [(found[d] if found else None) or 0 for d in dims]
            low = (count + 1) // 2
            widest.append(dims[width.index(max(width))])
            cuts.append((node, before + size * low / count, node + low if count > 1 else node))
            after |= {node: low} | ({node + low: count - low} if count > 1 else {})
            before += size
        # One short expression for each part: there are at most `shards` of them.
        nodes = list(sorted(parts))
        pick = F.coalesce(*(F.when(F.col("node") == n, F.col(d)) for n, d in zip(nodes, widest)))
        placed = running_sum(rows.withColumn("place", pick), ["node", "place", "text_crc32", "doc_id"], "size", "upto")
        middle = F.col("upto") + F.col("size") / 2
        right = F.coalesce(*(F.when((F.col("node") == n) & (middle > F.lit(cut)), F.lit(to)) for n, cut, to in cuts), "node")
        rows = checkpointed(placed.withColumn("node", right).drop("place", "upto"))
        parts = after
    counts = {r["node"]: r["count"] for r in rows.groupBy("node").count().collect()}
    first, before = [], 0
    for node in sorted(parts):
        first += [F.lit(node), F.lit(before).cast("long")]
        before += counts.get(node, 0)
    numbered = running_sum(rows.withColumn("one", F.lit(1)), ["node", "doc_id", "text_crc32"], "one", "at")
    return numbered.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"),
                           (F.col("at") - F.create_map(*first)[F.col("node")]).alias("slot"))
