"""Benchmark leaks: which words of a document lie in a passage of a benchmark item?

Passages are searched with the multi-pattern method of Wu and Manber, on words
instead of characters: the last two words under the search window say how far it
can move without missing a passage; where they end one, the passages with that
ending are compared with the text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.common import NO_ID, outer_id, row_slices, text_bytes

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class PassageFinder:
    """Search tables for passages of one length."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                block = passage[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.ending[passage[-self.block:]][passage] = items

    def find(self, words: list[bytes]):
        """(start, end, items) of every occurrence."""
        length, block, shift = self.length, self.block, self.shift.get
        furthest, at, last = length - block + 1, length, len(words)
        while at <= last:
            tail = tuple(words[at - block:at])
            step = shift(tail, furthest)
            if not step:
                items = self.ending[tail].get(tuple(words[at - length:at]))
                if items:
                    yield at - length, at, items
                step = 1
            at += step


@lru_cache(maxsize=1)
def finders(items: tuple[tuple[str, bytes], ...], window: int) -> list[PassageFinder]:
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])].add(item)
    return [PassageFinder(passages, length) for length, passages in by_length.items()]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 2_000_000,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`doc_id, n_words, n_hit, items, contaminated` for each row of `docs`.

    A passage is `window` consecutive words of an item, or the whole item if
    it is shorter; `items` lists (as text, sorted) the items with a passage in
    the document and `n_hit` counts the document's words inside passages.
    Texts without words, missing ones too, neither hit nor are hit. An item
    without id is named by an empty text; items that repeat an id count once.
    Repeated documents each get their row.

    Search tables go to the executors for about `part_bytes` of benchmark text
    at a time; a larger benchmark takes several passes over the documents.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text")).where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // part_bytes + 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    found = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        one = _search(rows, tuple(sorted((r["item"], r["text"].encode()) for r in some)), window)
        found = one if found is None else found.union(one)
    if passes > 1:  # bring the passes together; rows that are equal come out as often as they went in
        found = (found.groupBy("id", "text_key", "n_words")
                 .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"),
                      (F.count("*") / passes).cast("int").alias("copies"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    inside = F.array_distinct(F.flatten(F.transform("hits", lambda x: F.sequence(x[0], x[1] - 1))))
    n_hit = F.when(F.size("hits") > 0, F.size(inside)).otherwise(0).cast("long")
    return found.select(outer_id().alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), (F.size("hits") > 0).alias("contaminated"))


def _search(rows: DataFrame, items: tuple[tuple[str, bytes], ...], window: int) -> DataFrame:
    """`hits` has the stretches [start, end) of words that passages cover, each as long as it goes."""
    shared = rows.sparkSession.sparkContext.broadcast(items)
    schema = "id long, text_key long, n_words long, hits array<array<int>>, items array<string>"

    def search(batches):
        tables = finders(shared.value, window)
        for batch in batches:
            for part in row_slices(batch, 1, 4_000_000):
                n_words, hits, names = [], [], []
                for text in text_bytes(part.column(1)):
                    words = words_of(text)
                    stretches, own = [], set()
                    for table in tables:
                        for start, end, passage_items in table.find(words):
                            own |= passage_items
                            if stretches and stretches[-1][0] <= start <= stretches[-1][1]:
                                stretches[-1][1] = max(end, stretches[-1][1])
                            else:
                                stretches.append([start, end])
                    n_words.append(len(words))
                    hits.append(stretches)
                    names.append(sorted(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(n_words, pa.int64()),
                     pa.array(hits, pa.list_(pa.list_(pa.int32()))), pa.array(names, pa.list_(pa.string()))],
                    names=["id", "text_key", "n_words", "hits", "items"])

    return rows.mapInArrow(search, schema)
