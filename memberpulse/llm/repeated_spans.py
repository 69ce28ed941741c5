"""Passages that repeat from one document to another, found in the graph of word sequences.

Every window of consecutive words is an edge of a De Bruijn graph. Edges that
several documents walk are joined to the place where they first occur; where a
document and that source go on side by side, edges compact into one span.
"""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.llm.common import keyed, outer_id, row_slices, text_bytes
from memberpulse.llm.word_hashes import sequence_hashes, word_hashes

#: Words in an anchor. Every window holds the anchor with its smallest hash, so equal windows share it.
ANCHOR = 6
STEP_BYTES = 2_000_000


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest anchor hash in each window."""
    least = sequence_hashes(words, min(ANCHOR, window))
    held, want = 1, window - min(ANCHOR, window) + 1
    while held < want:
        step = min(held, want - held)
        least = np.minimum(least[:-step], least[step:])
        held += step
    return least


def _windows(part: pa.RecordBatch, column: int, window: int, seed: int):
    """Word hashes, the row of each window, whether it lies in one row, and its anchor."""
    words, rows = word_hashes(part.column(column), seed)
    count = max(0, len(words) - window + 1)
    whole = rows[:count] == rows[len(rows) - count:]
    return words, rows, whole, _anchors(words, window) if count else np.empty(0, np.uint64)


def _anchor_rows(rows: DataFrame, window: int, seed: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            for part in row_slices(batch, 1, STEP_BYTES):
                _, row, whole, anchor = _windows(part, 1, window, seed)
                row, anchor = row[:len(anchor)][whole], anchor[whole]
                new = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][:len(anchor)]
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), part.column(0).take(pa.array(row[new]))],
                                                 names=["anchor", "id"])

    return rows.select("id", "text").mapInArrow(find, "anchor long, id long")


def _edge_rows(rows: DataFrame, window: int, seed: int) -> DataFrame:
    """`edge, id, at` of the windows whose anchor is in `anchors`.

    `at` is the position of the first word, above 16 bits that tell rows of one
    id apart and 16 bits of a second hash of the window.
    """

    def find(batches):
        for batch in batches:
            for part in row_slices(batch, 1, STEP_BYTES):
                words, row, whole, anchor = _windows(part, 1, window, seed)
                shared = [x.values.to_numpy().view(np.uint64) for x in part.column(3)]
                bounds = np.searchsorted(row[:len(anchor)], np.arange(len(shared) + 1))
                for i, own in enumerate(shared):
                    whole[bounds[i]:bounds[i + 1]] &= np.isin(anchor[bounds[i]:bounds[i + 1]], own)
                at = np.flatnonzero(whole)
                first = np.searchsorted(row, np.arange(len(shared)))
                place = (at - first[row[at]]).astype(np.int64)
                tag = (np.asarray(part.column(2))[row[at]] & 0xFFFF).astype(np.int64)
                check = (sequence_hashes(words ^ np.uint64(0xA5A5A5A5), window)[at] & np.uint64(0xFFFF)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sequence_hashes(words, window)[at].view(np.int64)), part.column(0).take(pa.array(row[at])),
                     pa.array(place << 32 | tag << 16 | check)], names=["edge", "id", "at"])

    return rows.select("id", "text", "text_key", "anchors").mapInArrow(find, "edge long, id long, at long")


def repeated_spans(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, tag, start, n_words, source_id, source_start`: stretches of words that an earlier document has too.

    A stretch is made of windows of `window` words that also start in a document
    with a smaller id; the source is the smallest such id and the first place
    there. Words are cut at ASCII white space and compared unchanged. `tag` are
    16 bits of the text's hash, for tables that repeat ids.

    Only windows around anchors that occur in two documents are compared, so
    text that nothing else resembles leaves few rows to shuffle.
    """
    rows, seed = keyed(docs, id_col, text_col), secrets.randbits(64)
    # Filters stand before each exchange, so that both readers of it ask for the same rows and share it.
    anchors = _anchor_rows(rows, window, seed).where("anchor is not null and id is not null").repartition("anchor")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    by_doc = (anchors.join(shared.select("anchor"), "anchor")
              .groupBy("id").agg(F.collect_list("anchor").alias("anchors")))
    edges = (_edge_rows(rows.repartition("id").join(by_doc, "id"), window, seed)
             .where("edge is not null and id is not null and at is not null").repartition("edge"))
    first = (edges.groupBy("edge").agg(F.min(F.struct("id", "at")).alias("source"), F.max("id").alias("high"))
             .where("source.id < high"))
    # From here on all rows of a document stay together: its spans and its text need no further exchange.
    repeats = (edges.join(first, "edge").where("id > source.id and ((at ^ source.at) & 65535) = 0")
               .select("id", F.shiftright("at", 16).alias("spot"), F.col("source.id").alias("source_id"),
                       (F.shiftright("source.at", 32) - F.shiftright("at", 32)).alias("ahead"))
               .repartition("id")
               .select("id", F.col("spot").bitwiseAND(0xFFFF).alias("tag"), F.shiftright("spot", 16).alias("place"),
                       "source_id", "ahead"))
    path = Window.partitionBy("id", "tag", "source_id", "ahead").orderBy("place")
    return (repeats.withColumn("run", F.col("place") - F.row_number().over(path))
            .groupBy("id", "tag", "source_id", "ahead", "run").agg(F.min("place").alias("start"), F.count("*").alias("n"))
            .select("id", "tag", "start", (F.col("n") + window - 1).alias("n_words"), "source_id",
                    (F.col("start") + F.col("ahead")).alias("source_start")))


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, text, n_words, n_removed`: the words outside the spans, joined by single spaces.

    Missing and empty texts have no words. Repeated rows each get their row.
    """
    by_doc = spans.groupBy("id").agg(
        F.collect_list(F.array("start", F.col("start") + F.col("n_words"), "tag")).alias("spans"))

    def remove(batches):
        for batch in batches:
            for part in row_slices(batch, 1, STEP_BYTES):
                texts, n_words, n_removed = [], [], []
                for text, key, spans in zip(text_bytes(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist()):
                    words = text.split()
                    kept, upto = words, 0
                    if spans:
                        kept = []
                        for start, end, tag in sorted(spans):
                            if tag == key & 0xFFFF:
                                kept += words[upto:start]
                                upto = max(upto, end)
                        kept += words[upto:]
                    texts.append(b" ".join(kept))
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64())], names=["id", "text", "n_words", "n_removed"])

    rows = keyed(docs, id_col, text_col).repartition("id")
    return (rows.join(by_doc, "id", "left").select("id", "text", "text_key", "spans")
            .mapInArrow(remove, "id long, text string, n_words long, n_removed long")
            .select(outer_id().alias("doc_id"), "text", "n_words", "n_removed"))
