"""The Merkle manifest against trees built in plain loops."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberpulse.llm import merkle_manifest
from tests.llm import corpus


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(hashes):
    made = [hashes]
    while len(hashes) > 1:
        hashes = [joined(*hashes[i:i + 16]) for i in range(0, len(hashes), 16)]
        made.append(hashes)
    return made


def proof(tree, at, claim):
    """Siblings from a node to the root of its tree, and what they make of a claim."""
    beside = ""
    for level in tree[:-1]:
        run, i = level[at // 16 * 16:][:16], at % 16
        beside += "".join(run[:i] + run[i + 1:])
        claim = joined(*run[:i], claim, *run[i + 1:])
        at //= 16
    return beside, claim


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["group"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for group in order:
        groups[group].sort(key=lambda r: (r["id"] is not None, r["id"] or 0, r["leaf"], r["claim"]))
    trees = [levels([r["leaf"] for r in groups[g]]) for g in order]
    top = levels([t[-1][0] for t in trees])
    root = top[-1][0]
    for k, (group, tree) in enumerate(zip(order, trees)):
        for i, row in enumerate(groups[group]):
            below, claim = proof(tree, i, row["claim"])
            above, claim = proof(top, k, claim)
            yield row["id"], row["leaf"], tree[-1][0], root, below + above, claim, claim == root


def test_leaf_hash_tells_missing_from_empty(spark):
    row = spark.createDataFrame([(12, None, "", "é")], "a long, b string, c string, d string")
    got = row.select(merkle_manifest.leaf_hash(*map(F.col, "abcd"))).first()[0]
    assert got == joined("2:12", "-", "0:", "2:é")


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 300}, {None: 3, "": 1, "a": 16, "b": 17, "é": 257},
                                   {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_manifest(spark, scratch_dir, sizes):
    """Trees of one leaf, full runs, lone last nodes and several levels; a repeated row and a missing id are leaves too."""
    rows = [(g, i, joined(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    rows += [rows[0], (rows[0][0], None, joined("no id"))] * (len(rows) > 1)
    rows = [(g, i, leaf, joined("tampered", leaf) if n % 5 == 0 else leaf) for n, (g, i, leaf) in enumerate(rows)]
    frame = spark.createDataFrame(rows[::-1], "group string, id long, leaf string, claim string").repartition(5)
    merkle_manifest.write_manifest(frame, f"{scratch_dir}/manifest")
    got = Counter(tuple(r) for r in merkle_manifest.check_rows(spark, f"{scratch_dir}/manifest").collect())
    assert got == Counter(expected([r.asDict() for r in frame.collect()]))


def test_every_node_knows_its_parent(spark, scratch_dir):
    rows = corpus.documents(spark).select(F.col("source").alias("group"), F.col("doc_id").alias("id"),
                                          merkle_manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"))
    merkle_manifest.write_manifest(rows.withColumn("claim", F.col("leaf")), f"{scratch_dir}/manifest")
    nodes = {r["id"]: r for r in spark.read.parquet(f"{scratch_dir}/manifest").collect()}
    assert sum(r["parent"] is None for r in nodes.values()) == 1
    for node in nodes.values():
        if node["parent"] is not None:
            assert nodes[node["parent"]]["children"][64 * node["slot"]:][:64] == node["hash"]
    assert all(r["verified"] for r in merkle_manifest.check_rows(spark, f"{scratch_dir}/manifest").collect())


def test_empty_table(spark, scratch_dir):
    rows = corpus.empty(spark).select(F.col("source").alias("group"), F.col("doc_id").alias("id"), F.lit("").alias("leaf"), F.lit("").alias("claim"))
    merkle_manifest.write_manifest(rows, f"{scratch_dir}/manifest")
    assert merkle_manifest.check_rows(spark, f"{scratch_dir}/manifest").count() == 0
