"""Lines that many documents share, removed by bitmaps of the lines to keep."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.common import checkpointed, keyed, outer_id, row_slices, text_bytes


def _line_hashes(rows: DataFrame, min_chars: int) -> DataFrame:
    """`hash, id, text_key, line` of each line with a key of at least `min_chars` characters.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower case.
    """

    def lines(batches):
        for batch in batches:
            for part in row_slices(batch, 1, 4_000_000):
                hashes, owners, numbers = [], [], []
                for row, text in enumerate(text_bytes(part.column(1))):
                    for number, line in enumerate(text.split(b"\n")):
                        key = line.strip().lower()
                        if len(key) >= min_chars and len(key.decode()) >= min_chars:
                            hashes.append(xxhash.xxh3_64_intdigest(key))
                            owners.append(row)
                            numbers.append(number)
                owner = pa.array(owners, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(hashes, np.uint64).view(np.int64)), part.column(0).take(owner),
                     part.column(2).take(owner), pa.array(numbers, pa.int32())], names=["hash", "id", "text_key", "line"])

    return rows.select("id", "text", "text_key").mapInArrow(lines, "hash long, id long, text_key long, line int")


def _columns(batches) -> list[np.ndarray]:
    held = [[np.asarray(x) for x in batch.columns] for batch in batches if batch.num_rows]
    return [np.concatenate(x) for x in zip(*held)] if held else []


def _groups(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash begins in sorted rows, and how many documents it has."""
    new_hash = np.r_[True, hashes[1:] != hashes[:-1]]
    new_doc = new_hash | np.r_[True, ids[1:] != ids[:-1]]
    starts = np.flatnonzero(new_hash)
    return starts, np.add.reduceat(new_doc.astype(np.int64), starts)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, text_key, keep` for each document that loses lines.

    A line found in `min_docs` documents or more stays in the document with
    the largest id alone. `keep` is a zlib-compressed bitmap of whole bytes that
    reaches to the last line that goes; later lines stay.

    Line hashes are sorted by hash, falling id and line over range partitions,
    so a hash in very many documents spreads over several tasks. Each task
    reads its rows in order; what it must know of a hash that began before or
    goes on after it comes from a summary of one row for each partition.
    """
    order = ["hash", F.desc("id"), "text_key", "line"]
    ordered = checkpointed(_line_hashes(keyed(docs, id_col, text_col), min_chars)
                           .repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("part", F.spark_partition_id()))

    def summary(batches):
        if rows := _columns(batches):
            hashes, ids, *_, part = rows
            starts, n_docs = _groups(hashes, ids)
            ends = [(starts[0], starts[1] - 1 if len(starts) > 1 else len(ids) - 1, n_docs[0])]
            if len(starts) > 1:
                ends.append((starts[-1], len(ids) - 1, n_docs[-1]))
            first, last, count = map(np.array, zip(*ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part[first], hashes[first], ids[first], ids[last], count)],
                names=["part", "hash", "first_id", "last_id", "n_docs"])

    borders: dict[int, list[int]] = {}  # hash: documents, document that keeps the line, last document seen
    for row in sorted(ordered.mapInArrow(summary, "part int, hash long, first_id long, last_id long, n_docs long").collect(),
                      key=lambda r: (r["part"], r["hash"])):
        known = borders.setdefault(row["hash"], [0, row["first_id"], None])
        known[0] += row["n_docs"] - (known[2] == row["first_id"])
        known[2] = row["last_id"]

    def drops(batches):
        if rows := _columns(batches):
            hashes, ids, text_keys, numbers, _ = rows
            starts, n_docs = _groups(hashes, ids)
            keepers = ids[starts]
            for at in {0, len(starts) - 1}:
                n_docs[at], keepers[at], _ = borders[int(hashes[starts[at]])]
            size = np.diff(np.r_[starts, len(ids)])
            gone = np.repeat(n_docs >= min_docs, size) & (ids != np.repeat(keepers, size))
            yield pa.RecordBatch.from_arrays([pa.array(x[gone]) for x in (ids, text_keys, numbers)],
                                             names=["id", "text_key", "line"])

    def bitmaps(batches):
        for batch in batches:
            maps = []
            for lines in batch.column(2):
                gone = lines.values.to_numpy()
                keep = np.ones(gone.max() // 8 * 8 + 8, bool)
                keep[gone] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                                             names=["id", "text_key", "keep"])

    return (ordered.mapInArrow(drops, "id long, text_key long, line int")
            .groupBy("id", "text_key").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(bitmaps, "id long, text_key long, keep binary"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, text, n_lines, n_dropped`: each document's text with the lines that its bitmap keeps.

    A document without bitmap keeps its text; a missing or empty text is one
    empty line. Repeated rows each get their row.
    """

    def apply(batches):
        for batch in batches:
            for part in row_slices(batch, 1, 4_000_000):
                texts, n_lines, n_dropped = [], [], []
                for text, keep in zip(text_bytes(part.column(1)), part.column(2).to_pylist()):
                    lines = text.split(b"\n")
                    stay = lines
                    if keep is not None:
                        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                        bits = np.r_[bits, np.ones(len(lines) - len(bits), np.uint8)]
                        stay = [line for line, bit in zip(lines, bits.tolist()) if bit]
                    texts.append(b"\n".join(stay))
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(stay))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                     pa.array(n_dropped, pa.int64())], names=["id", "text", "n_lines", "n_dropped"])

    return (keyed(docs, id_col, text_col).join(bitmaps, ["id", "text_key"], "left").select("id", "text", "keep")
            .mapInArrow(apply, "id long, text string, n_lines long, n_dropped long")
            .select(outer_id().alias("doc_id"), "text", "n_lines", "n_dropped"))
