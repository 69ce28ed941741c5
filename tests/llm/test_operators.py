"""Corpus operators against plain loops, libraries and round trips over a small corpus with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memberpulse.llm import (balanced_shards, benchmark_overlap, chunks, compression_quality, digest_index, line_dedup,
                             piece_codec, queries, repeated_spans, simhash, token_counts, token_store)
from tests.llm import corpus

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACES = " \t\n\r\x0b\f"


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.documents(spark).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def words(text):
    return [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def order(doc_id):
    return float("-inf") if doc_id is None else doc_id


def same(df, want):
    got = Counter(tuple(r) for r in df.collect())
    assert got == Counter(want), (list((got - Counter(want)).items())[:3], list((Counter(want) - got).items())[:3])


def test_token_counts_equal_the_library(docs, rows):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    want = []
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.append((i, len((text or "").encode()), n, n > 512))
    same(token_counts.token_counts(docs, BYTE_BPE), want)


def test_long_texts_are_cut_where_no_token_reaches():
    text = "ab  cd \x1c!   e" * 50
    parts = list(chunks.segments(text, 7))
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    assert "".join(parts) == text and len(parts) > 20
    assert [x for p in parts for x in tokenizer.encode(p).ids] == tokenizer.encode(text).ids


def test_repeated_spans(docs, rows):
    first = {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, float("inf")), order(i))
    want = []
    for i, text in rows:
        w = words(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < order(i) for j in range(13)}
        want.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    spans = repeated_spans.repeated_spans(docs)
    same(repeated_spans.remove_spans(docs, spans), want)
    text_of = {i: words(t) for i, t in rows}
    found = spans.collect()
    assert found
    for s in found:  # both coordinates name the same words
        assert text_of[s["id"]][s["start"]:][:s["n_words"]] == text_of[s["source_id"]][s["source_start"]:][:s["n_words"]]


def test_words_that_defeat_polynomial_hashes(spark):
    """Two long words that every polynomial modulo 2^64 confuses; passages with one or the other do not repeat."""
    one, other = "a", "b"
    for _ in range(12):
        one, other = one + other, other + one
    shared = " ".join(f"word{i}" for i in range(12))
    rows = [(1, f"{shared} {one}"), (2, f"{shared} {other}"), (3, f"{shared} {other}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeated_spans.remove_spans(docs, repeated_spans.repeated_spans(docs))
    assert {r["doc_id"]: r["n_removed"] for r in left.collect()} == {1: 0, 2: 0, 3: 13}


def exact(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[fold(text)].append(i)
    for i, text in rows:
        keep = max(groups[fold(text)], key=order)
        yield i, keep, len(groups[fold(text)]), i == keep, sha(fold(text))


def test_digest_index_keeps_what_it_knows(spark, docs, rows):
    index = digest_index.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)
    same(index.add(docs), exact(rows))
    same(index.add(docs), exact(rows))  # a repeated run changes nothing
    later = spark.createDataFrame([(900, "TA new text"), (901, "ta new text"), (902, rows[5][1])], "doc_id long, text string")
    found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(later).collect()}
    keep = {sha_: k for _, k, _, _, sha_ in exact(rows)}[sha(fold(rows[5][1]))]
    assert found == {900: (901, False), 901: (901, True), 902: (keep, False)}
    assert spark.table(index.table).count() == len({fold(t) for _, t in rows}) + 1


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_balanced_shards(docs, rows, shards):
    small = docs.where("octet_length(text) < 2000 or text is null")
    dimensions = [balanced_shards.text_rank(F.col("source")), F.col("n_chars"), F.log1p(F.length("text"))]
    got = balanced_shards.balanced_shards(small, dimensions, shards).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows if len((t or "").encode()) < 2000)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)


def test_token_store_reads_back_what_the_library_gives(spark, docs, rows, scratch_dir):
    path = f"{scratch_dir}/ids"
    token_store.write_token_store(docs, path, BYTE_BPE)
    tokenizer, start, want = Tokenizer.from_file(BYTE_BPE), 0, []
    for i, text in sorted(rows, key=lambda r: (order(r[0]), r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    same(token_store.read_token_store(spark, path), want)


def test_compressed_ids_are_read_from_any_position():
    rng = np.random.default_rng(3)
    for ids in (rng.choice(50, 20_000, p=np.arange(50) / 1225), np.tile([1, 2, 3, 4, 4], 3000), np.zeros(999), np.array([7])):
        ids = ids.astype(np.uint32)
        reader = token_store.ShardReader(*token_store.packed(*token_store.compress(ids)))
        assert (reader.read(0, len(ids)) == ids).all()
        for start in rng.integers(0, len(ids), 50).tolist():
            assert (reader.read(start, 17) == ids[start:start + 17]).all()
    assert len(token_store.compress(np.tile([1, 2, 3, 4, 5], 3000))[2]) < 100
    assert len(token_store.compress(np.full(100_000, 7))[2]) < 50


def test_stored_ids_take_less_room_than_two_bytes_each(spark, scratch_dir):
    rng = np.random.default_rng(9)
    known = ["".join(rng.choice([*"aeioknrst"], n)) for n in rng.integers(2, 9, 5000)]  # made-up words
    text = " ".join(known[i % 5000] for i in rng.zipf(1.3, 60_000).tolist())
    token_store.write_token_store(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{scratch_dir}/one", BYTE_BPE)
    size = sum(os.path.getsize(f"{scratch_dir}/one/{x}") for x in os.listdir(f"{scratch_dir}/one") if x.endswith(".parquet"))
    ids = Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).ids
    assert size < 1.4 * len(ids)


def test_remembered_pieces_give_the_ids_of_whole_texts():
    rng = np.random.default_rng(5)
    some = [*"aZ9.'é語 \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u3000\x00", "  ", " the", "'ll", "<|endoftext|>", "<|endof", "🙂", "\r\n"]
    texts = ["", *("".join(rng.choice(some, n)) for n in rng.integers(1, 30, 4000)), ""]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    with open(BYTE_BPE, "rb") as file:
        encoder = chunks.TokenEncoder(file.read())
    encoder.PIECES, encoder.MEMORY = 700, 20_000  # forgets and starts anew several times
    ids, ends = encoder.encode(pa.array(texts).slice(1))
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [
        x.ids for x in tokenizer.encode_batch(texts[1:], add_special_tokens=False)]


def fingerprint(text):
    w = words(fold(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def test_near_duplicates(docs, rows):
    prints = [fingerprint(t) for _, t in rows]
    links = [(a, b) for a, b in combinations(sorted(set(prints)), 2) if (a ^ b).bit_count() <= 3]
    root, least = roots_of(set(prints), links), {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[root[p]] = min(least.get(root[p], i), i)
    same(simhash.near_duplicates(docs), [(i, f"{p:016x}", least.get(root[p])) for (i, _), p in zip(rows, prints)])


@pytest.mark.parametrize("group", [4096, 3])
def test_close_fingerprints_are_all_connected(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce([np.uint64(1) << np.uint64(b) for b in rng.integers(0, 64, rng.integers(1, 6))]) for _ in range(400)]
    bits = np.unique(np.r_[base, rng.choice(base[:8], 400) ^ np.array(flips, np.uint64)]).view(np.int64).tolist()
    links = [(a, b) for a, b in combinations(bits, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    found = simhash.close_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"), 3)
    got = simhash.components(found).collect()
    want = roots_of(bits, links)
    assert {r["node"]: r["root"] for r in got} == {x: want[x] for pair in links for x in pair}


def common_lines(rows, least=5):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[fold(line.strip(SPACES))].add(order(i))
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key := fold(x.strip(SPACES))) < 40 or len(holders[key]) < least or max(holders[key]) == order(i)]
        yield i, "\n".join(stay), len(lines), len(lines) - len(stay)


def test_common_lines_go(docs, rows):
    want = list(common_lines(rows))
    assert sum(r[3] for r in want) > 10
    same(line_dedup.keep_lines(docs, line_dedup.line_keep_bitmaps(docs)), want)


def test_a_line_in_most_documents_spreads_over_partitions(spark):
    line = "this line stands in nearly all of the documents"
    made = [f"{line}\nown words of document {i} which no other has at all\n {line}" if i % 9 else f"{i}" for i in range(600)]
    many = corpus.documents(spark, made)
    same(line_dedup.keep_lines(many, line_dedup.line_keep_bitmaps(many)),
         common_lines([(i * 3 - 9, t) for i, t in enumerate(made)]))


def test_quality_on_held_out_text(spark):
    import random
    rng = random.Random(2)
    good = [corpus.sentence(rng, rng.randint(20, 200)) + "." for _ in range(400)]
    bad = [" | ".join(corpus.sentence(rng, 1).upper() for _ in range(rng.randint(20, 200))) for _ in range(200)]
    made = corpus.documents(spark, good + bad)
    labels = made.select("doc_id", (F.col("doc_id") < 400 * 3 - 9).cast("int").alias("quality"))
    model = compression_quality.fit_quality_model(made, labels.where("doc_id % 5 > 0"))
    found = compression_quality.quality_scores(made, model).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) >= 0.97 * len(found)


def test_quality_of_odd_rows(spark, docs, rows):
    labels = spark.createDataFrame([(i, n % 2) for n, (i, _) in enumerate(rows)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = compression_quality.fit_quality_model(docs, labels)
    found = compression_quality.quality_scores(docs, model).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in rows)
    assert all(0 <= r["score"] <= 1 for r in found)
    lone = compression_quality.fit_quality_model(docs, labels.where("quality = 1"))
    assert all(r["score"] > 0.5 for r in compression_quality.quality_scores(docs, lone).collect())


@pytest.mark.parametrize("part_bytes", [2_000_000, 300])
def test_benchmark_overlap(spark, docs, rows, part_bytes):
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    some = {i: t for i, t in rows if t}
    items = [(1, " ".join(words(some[81])[14:50])), (22, "Ta, RE"), (3, some[0]), (3, some[0]), (4, None), (5, "..."), (None, "no id"),
             (7, "ta re " * 12)]
    want = []
    for i, text in rows:
        w, hit, names = plain(text), set(), set()
        for item, passage in items:
            p = plain(passage)
            n = min(10, len(p))
            have = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(w) - n + 1 if n else 0):
                if tuple(w[k:k + n]) in have:
                    hit |= set(range(k, k + n))
                    names.add("" if item is None else str(item))
        want.append((i, len(w), len(hit), tuple(sorted(names)), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.benchmark_overlap(docs, benchmark, part_bytes=part_bytes)
    got = Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in found.collect())
    assert got == Counter(want) and sum(r[4] for r in want) > 5


def test_pieces_equal_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want = []
    for i, text in rows:
        ids = library.encode(text or "")
        want.append((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    same(queries.piece_round_trip(docs, PIECES), want)
    apart = piece_codec.decode_pieces(piece_codec.encode_pieces(docs, PIECES), PIECES)
    same(apart.select("doc_id", F.sha2("text", 256)), [(i, decoded) for i, _, _, decoded in want])


def test_runs_of_spaces_and_unknown_characters():
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as file:
        model = piece_codec.PieceModel(file.read())
    for n in range(70):
        for text in (" " * n, "a" + " " * n + "the", "a" + " " * n + "\n" + " " * n, "▁" * n + "日" * n, "quick" * n):
            assert model.encode(text) == ",".join(map(str, library.encode(text)))
            assert model.decode(model.encode(text)) == library.decode(library.encode(text))


def test_empty_tables(spark, scratch_dir):
    none = corpus.empty(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    token_store.write_token_store(none, f"{scratch_dir}/none", BYTE_BPE)
    for found in (
        token_counts.token_counts(none, BYTE_BPE), repeated_spans.remove_spans(none, repeated_spans.repeated_spans(none)),
        digest_index.DigestIndex(spark, f"digests_{uuid.uuid4().hex}").add(none),
        balanced_shards.balanced_shards(none, [F.col("n_chars")], 4), token_store.read_token_store(spark, f"{scratch_dir}/none"),
        simhash.near_duplicates(none), line_dedup.keep_lines(none, line_dedup.line_keep_bitmaps(none)),
        compression_quality.quality_scores(none, compression_quality.fit_quality_model(none, labels)),
        benchmark_overlap.benchmark_overlap(none, items), queries.piece_round_trip(none, PIECES),
    ):
        assert found.count() == 0
