"""A Merkle manifest of a dataset: one root digest that vouches for every row, and a proof for each.

The rows of a group (such as a source) are the leaves of its tree, in the order
of their ids. Sixteen neighbours at a time are joined and hashed until one
digest is left, the group's root; the roots of all groups are joined in the same
way. All digests are lowercase hex text.

The manifest is a table of nodes. Each row knows its parent, its slot there and
its children's digests; leaves stand in the row of their run of sixteen. A
recursive query climbs from the runs to the root and folds what is claimed for
each leaf with the digests beside it. All leaves of a run share the way up, so
they climb in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm.common import checkpointed, running_sum

FAN_OUT = 16
#: The tree above the groups' trees, which are numbered by their first leaf.
TOP = -1

_CLIMB = """
WITH RECURSIVE climb(run, parent, slot, folded, siblings, subroot, root) AS (
    SELECT id, parent, slot,
           IF(hash = children, claims, transform(claims, (claim, i) -> sha2(
              concat(left(children, 64 * i), claim, substr(children, 64 * i + 65)), 256))),
           '', IF(width = 1, hash, NULL), hash
    FROM {nodes} WHERE claims IS NOT NULL
    UNION ALL
    SELECT c.run, n.parent, n.slot,
           transform(c.folded, below -> sha2(
              concat(left(n.children, 64 * c.slot), below, substr(n.children, 64 * c.slot + 65)), 256)),
           concat(c.siblings, left(n.children, 64 * c.slot), substr(n.children, 64 * c.slot + 65)),
           coalesce(c.subroot, IF(n.width = 1, n.hash, NULL)), n.hash
    FROM climb c JOIN (SELECT * FROM {nodes} WHERE claims IS NULL) n ON c.parent = n.id
)
SELECT run, folded, siblings, subroot, root FROM climb WHERE parent IS NULL LIMIT ALL
"""


def leaf_hash(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and its text; of a missing one `-`."""
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _node_id(tree, level, at) -> Column:
    return F.concat_ws("/", tree, level, at)


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The next level of all trees that have more than one node left."""
    runs = (nodes.where("width > 1").groupBy("tree", "width", F.expr(f"at div {FAN_OUT}").alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("below")))
    children = F.array_join("below.hash", "")
    return runs.select("tree", F.lit(level).alias("level"), F.col("run").alias("at"),
                       F.expr(f"(width + {FAN_OUT - 1}) div {FAN_OUT}").alias("width"), children.alias("children"),
                       F.sha2(children, 256).alias("hash"))


def _levels_above(nodes: DataFrame, level: int, width: int) -> list[DataFrame]:
    """All levels above `nodes`, which are those of `level`; the widest tree has `width` of them."""
    levels = []
    while width > 1:
        level, width = level + 1, -(-width // FAN_OUT)
        nodes = checkpointed(_parents(nodes, level))
        levels.append(nodes)
    return levels


def write_manifest(rows: DataFrame, path: str) -> None:
    """Write the node table of `rows`: `group`, `id`, `leaf` (a row's digest) and `claim`.

    `claim` is the digest that is to be held against the manifest, for example
    that of a copy received from elsewhere. Groups ascend bytewise, ids
    numerically, missing ones first; rows that share an id ascend by their
    digests, so the order of the input never matters. An empty table gives an
    empty manifest.
    """
    leaves = running_sum(rows.select("group", "id", "leaf", "claim", F.lit(1).cast("long").alias("one")),
                         ["group", "id", "leaf", "claim"], "one", "place")
    groups = leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("leaves"))
    placed = (leaves.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
              .withColumn("at", F.col("place") - F.col("tree")))
    runs = (placed.groupBy("tree", "leaves", F.expr(f"at div {FAN_OUT}").alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "leaf", "claim", "id"))).alias("below")))
    children = F.array_join("below.leaf", "")
    first = checkpointed(runs.select(
        "tree", F.lit(1).alias("level"), F.col("run").alias("at"),
        F.expr(f"(leaves + {FAN_OUT - 1}) div {FAN_OUT}").alias("width"), children.alias("children"),
        F.when(F.col("leaves") == 1, children).otherwise(F.sha2(children, 256)).alias("hash"),
        F.col("below.claim").alias("claims"), F.col("below.id").alias("ids")))
    trees = first
    for level in _levels_above(first, 1, first.agg(F.max("width")).first()[0] or 0):
        trees = trees.unionByName(level, allowMissingColumns=True)

    roots = running_sum(trees.where("width = 1").withColumn("one", F.lit(1).cast("long")), ["tree"], "one", "place")
    n_roots = roots.count()
    slot = F.col("at") % FAN_OUT
    top = roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("place").alias("at"),
                       F.lit(n_roots).cast("long").alias("width"), "hash")
    upper = F.when(F.col("width") > 1, _node_id("tree", F.col("level") + 1, F.expr(f"at div {FAN_OUT}")))
    nodes = [trees.where("width > 1").withColumns({"parent": upper, "slot": slot}),
             roots.withColumns({"parent": F.when(F.lit(n_roots > 1), _node_id(F.lit(TOP), F.lit(1), F.expr(f"place div {FAN_OUT}"))),
                                "slot": F.col("place") % FAN_OUT}).drop("one", "place")]
    nodes += [x.withColumns({"parent": upper, "slot": slot}) for x in _levels_above(top, 0, n_roots)]
    table = nodes[0]
    for more in nodes[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    table.select(_node_id("tree", "level", "at").alias("id"), "parent", F.col("slot").cast("int").alias("slot"), "tree",
                 "level", "width", "hash", "children", "claims", "ids").write.parquet(path)


def check_rows(spark: SparkSession, path: str) -> DataFrame:
    """Climb from each leaf of the manifest at `path` to the root.

    Returns `id, leaf, subroot, root, siblings, folded_root, verified`:
    `siblings` are the joined digests that prove the leaf, and `folded_root` is
    what they make of the leaf's claim. A claim is verified if that is the root.
    """
    nodes = spark.read.parquet(path)
    ends = spark.sql(_CLIMB, nodes=nodes)
    runs = nodes.where("claims IS NOT NULL").select(F.col("id").alias("run"), "children", F.posexplode("ids").alias("i", "id"))
    start = F.col("i") * 64 + 1
    return runs.join(ends, "run").select(
        "id", F.substr("children", start, F.lit(64)).alias("leaf"), "subroot", "root",
        F.concat(F.substr("children", F.lit(1), start - 1), F.substr("children", start + 64), "siblings").alias("siblings"),
        F.get("folded", F.col("i")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
