"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

#: Stands for a missing document id inside an operator, so such rows sort first.
NO_ID = -(2**63)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` (missing: NO_ID), `text` (missing: empty) and `text_key`, which tells rows of one id apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       text.alias("text"), F.xxhash64(text).alias("text_key"))


def outer_id(name: str = "id") -> Column:
    """The document id as callers see it: null where it was missing."""
    return F.when(F.col(name) != NO_ID, F.col(name))


def shared_folder(spark: SparkSession) -> str:
    """A new folder below `spark.checkpoint.dir`, which the driver and all executors reach.

    Where the setting is absent (a session on one machine), a temporary folder serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; missing texts are empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)


def row_slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice have about `limit` bytes (one text is never cut)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else np.array([], dtype=int)
    for start, end in zip(cuts, [*cuts[1:], len(group)]):
        yield batch.slice(int(start), int(end - start))


def make_room(memory: dict, coming: int, limit: int) -> None:
    """Forget the older half of what a worker remembers if `coming` more entries could pass `limit`."""
    if len(memory) + coming > limit:
        for key in list(islice(memory, len(memory) // 2)):
            del memory[key]


def running_sum(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over all earlier rows in the total order `order`.

    Rows are range-partitioned and sorted, so no key needs to fit in a task.
    The driver sees one sum per partition.
    """
    ordered = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("part_", F.spark_partition_id()))
    sums = {r[0]: r[1] for r in ordered.groupBy("part_").agg(F.sum(value)).collect()}
    before, total = {}, 0
    for part in sorted(sums):
        before[part] = total
        total += sums[part]
    schema = df.withColumn(out, F.lit(0).cast("long")).schema
    at = ordered.columns.index(value)

    def add(batches):
        seen = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if seen is None:
                seen = before[batch.column(batch.num_columns - 1)[0].as_py()]
            values = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            upto = seen + np.cumsum(values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(upto - values)], names=schema.names)
            seen = int(upto[-1])

    return ordered.mapInArrow(add, schema)


def joined_digests(rows: DataFrame, key: str, order: list[str], texts: list[str], sums: list[str]) -> DataFrame:
    """One row for each key: `n_rows`, what the values of each text column give when joined in order, and sums.

    For a text column `x` these are `x_chars` and `x_sha256` (UTF-8). A task
    reads the sorted rows of a key one after another and holds no more than a batch.
    """
    names = [key, "n_rows", *(f"{x}_{part}" for x in texts for part in ("chars", "sha256")), *sums]
    kept = rows.select(key, *order, *texts, *sums)
    schema = pa.schema([to_arrow_schema(rows.select(key).schema).field(0),
                        *((x, pa.string() if x.endswith("_sha256") else pa.int64()) for x in names[1:])])
    at = len(order) + 1

    def result(now, count, chars, hashes, totals):
        return [now, count, *(y for n, h in zip(chars, hashes) for y in (n, h.hexdigest())), *totals]

    def digest(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or row[0] != now:
                    if state is not None:
                        done.append(result(now, *state))
                    now, state = row[0], [0, [0] * len(texts), [hashlib.sha256() for _ in texts], [0] * len(sums)]
                state[0] += 1
                for i, text in enumerate(row[at:at + len(texts)]):
                    state[1][i] += len(text)
                    state[2][i].update(text.encode())
                for i, value in enumerate(row[at + len(texts):]):
                    state[3][i] += value
            if done:
                yield record_batch(done, schema)
        if state is not None:
            yield record_batch([result(now, *state)], schema)

    return kept.repartition(key).sortWithinPartitions(key, *order).mapInArrow(digest, from_arrow_schema(schema))
