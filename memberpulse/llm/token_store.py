"""Token ids of a corpus in compressed shards that can be read at any position.

A shard is one row of a Parquet file with a piece of the id sequence. Its ids
are compressed by Re-Pair: frequent neighbouring symbols are replaced by a new
symbol, again and again. `rules` has the two symbols behind each new one,
`lengths` how many ids each new symbol stands for, `names` the symbols that are
left, most frequent first, and `ranks` the sequence of their places in `names`.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm.chunks import TokenEncoder
from memberpulse.llm.common import NO_ID, outer_id, row_slices, running_sum

#: New symbols are numbered from here; token ids lie below.
FIRST_RULE = 1 << 20
#: A shard is closed once it has so many ids.
SHARD_IDS = 2_000_000
#: Bytes of text that are encoded at once, besides a single longer document.
STEP = 4_000_000
SCHEMA = ("shard long, first_id long, doc_ids binary, doc_lengths binary, rules binary, lengths binary, "
          "names binary, ranks binary, n_ids long")


def _chosen_pairs(pairs: np.ndarray, least: int) -> np.ndarray:
    """Pairs to replace in one round, ascending: the most frequent ones that cannot overlap each other.

    A symbol is taken as first or as second of a pair, whichever its more
    frequent pair asks for, or only together with itself.
    """
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    counts = np.diff(np.r_[starts, len(ordered)])
    often = np.flatnonzero(counts >= least)
    often = often[np.argsort(-counts[often], kind="stable")]
    side: dict[int, int] = {}
    chosen = []
    for pair in ordered[starts[often]].tolist():
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a == b:
            if a not in side:
                side[a] = 2
                chosen.append(pair)
        elif side.get(a, 0) == 0 and side.get(b, 1) == 1:
            side[a], side[b] = 0, 1
            chosen.append(pair)
    return np.sort(np.array(chosen, np.uint64))


def _every_other(places: np.ndarray) -> np.ndarray:
    """Which places to keep so that no two neighbours stay: the first, third and so on of each run."""
    run_start = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, places, 0))
    return (places - run_start) % 2 == 0


def compress(ids: np.ndarray, least: int = 24, gain: float = 0.015) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, expansion lengths and remaining symbols of an id sequence.

    A round replaces pairs that occur `least` times or more. Rounds go on while
    they shorten the sequence by at least the share `gain`.
    """
    symbols, rules, lengths = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)], np.empty(0, np.uint32)
    before = np.inf
    while 1 < len(symbols) <= before * (1 - gain):
        before = len(symbols)
        pairs = symbols.astype(np.uint64)
        pairs = pairs[:-1] << np.uint64(32) | pairs[1:]
        chosen = _chosen_pairs(pairs, least)
        if not len(chosen):
            break
        made = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        leads, follows = np.zeros((2, FIRST_RULE + len(lengths)), bool)
        leads[made[:, 0]] = follows[made[:, 1]] = True
        hit = np.flatnonzero(leads[symbols[:-1]] & follows[symbols[1:]])
        at = np.minimum(np.searchsorted(chosen, pairs[hit]), len(chosen) - 1)
        found = chosen[at] == pairs[hit]
        twins = np.flatnonzero(found & (made[at, 0] == made[at, 1]))  # only these can overlap each other
        found[twins] = _every_other(hit[twins])
        hit = hit[found]
        symbols[hit] = FIRST_RULE + len(lengths) + at[found]
        stay = np.ones(len(symbols), bool)
        stay[hit + 1] = False
        symbols = symbols[stay]
        size = np.where(made >= FIRST_RULE, np.r_[lengths, 0][np.maximum(made, FIRST_RULE) - FIRST_RULE], 1)
        lengths = np.r_[lengths, size.sum(1)].astype(np.uint32)
        rules.append(made)
    return np.concatenate(rules), lengths, symbols


def _byte_planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on; small numbers leave planes that compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def packed(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """The columns `rules`, `lengths`, `names` and `ranks` of a shard."""
    counts = np.bincount(symbols)
    names = np.flatnonzero(counts)
    names = names[np.argsort(-counts[names], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[names] = np.arange(len(names))
    return _byte_planes(rules.ravel()), _byte_planes(lengths), _byte_planes(names), _byte_planes(rank[symbols])


class ShardReader:
    """Reads ids of a compressed shard from any position on."""

    def __init__(self, rules: bytes, lengths: bytes, names: bytes, ranks: bytes):
        self.symbols = _from_planes(names)[_from_planes(ranks)]
        made, sizes = _from_planes(rules).reshape(-1, 2), _from_planes(lengths)
        self.text_at = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        self.text = np.empty(self.text_at[-1], np.uint32)
        for k, pair in enumerate(made.tolist()):  # a rule only names symbols made before it
            at = self.text_at[k]
            for x in pair:
                ids = self.text[self.text_at[x - FIRST_RULE]:self.text_at[x - FIRST_RULE + 1]] if x >= FIRST_RULE else [x]
                self.text[at:at + len(ids)] = ids
                at += len(ids)
        rule = np.maximum(self.symbols, FIRST_RULE) - FIRST_RULE
        self.new = self.symbols >= FIRST_RULE
        self.sizes = np.where(self.new, np.r_[sizes, 0][rule], 1).astype(np.int64)
        self.source = np.where(self.new, self.text_at[rule], 0)
        self.ends = np.cumsum(self.sizes)

    def read(self, start: int, count: int) -> np.ndarray:
        """`count` ids from position `start`; only the symbols that cover them are expanded."""
        low, high = np.searchsorted(self.ends, [start, start + count - 1], side="right") if count else (0, -1)
        sizes = self.sizes[low:high + 1]
        if not len(sizes):
            return np.empty(0, np.uint32)
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.source[low:high + 1] - begin, sizes)
        plain = np.repeat(~self.new[low:high + 1], sizes)
        ids = self.text[np.where(plain, 0, at)] if len(self.text) else np.empty(len(at), np.uint32)
        ids[plain] = self.symbols[low:high + 1][~self.new[low:high + 1]]
        skip = start - (self.ends[low] - self.sizes[low])
        return ids[skip:skip + count]


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add `end_id`, and write the ids in ascending order of document id to `path`.

    A missing or empty text is written as its end id alone. Rows without id
    come first; rows that repeat an id follow each other, ordered by text.
    """
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def shard(number, held):
        doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held))
        return pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (number, int(doc_ids[0]), doc_ids.tobytes(), sizes.tobytes(), *packed(*compress(ids)), len(ids))],
            names=["shard", "first_id", "doc_ids", "doc_lengths", "rules", "lengths", "names", "ranks", "n_ids"])

    def encode(batches):
        encoder, number = TokenEncoder.of(definition.value), TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            for some in row_slices(batch, 1, STEP):
                ids, ends = encoder.encode(some.column(1))
                ids = np.insert(ids, ends, end_id)
                held.append((some.column(0).to_numpy(), np.diff(ends, prepend=0) + 1, ids))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield shard(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield shard(number, held)

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, start, n_tokens, ids_crc32` of each stored document, from its decoded ids.

    `start` counts the ids of all documents before it, `n_tokens` includes the
    end id, and the checksum is that of the ids as little-endian 32-bit numbers.
    """
    stored = spark.read.schema(SCHEMA).parquet(path)
    starts = running_sum(stored.select("first_id", "n_ids", "shard"), ["first_id", "shard"], "n_ids", "shard_start")

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(row["rules"], row["lengths"], row["names"], row["ranks"])
                sizes = np.frombuffer(row["doc_lengths"], np.int64)
                begin = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(reader.read(a, n).astype("<u4").tobytes()) for a, n in zip(begin.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array([row["shard"]] * len(sizes)),
                     pa.array(begin), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["id", "shard", "begin", "n_tokens", "ids_crc32"])

    decoded = stored.mapInArrow(decode, "id long, shard long, begin long, n_tokens long, ids_crc32 long")
    return decoded.join(starts.select("shard", "shard_start"), "shard").select(
        outer_id().alias("doc_id"), (F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
