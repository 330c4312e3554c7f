"""A Merkle manifest of a data set: one digest for all rows, and a proof for each row.

Every row is a leaf.  The leaves of a group, such as a source, ascend by their order; every 16 neighbours become
one node, the nodes become nodes again until one is left, and the groups' last nodes are rolled up the same way to
one root.  Whoever holds the root can check a row with the row's proof alone: the digests left and right of it on
every level.

The rank of a node, written in base 16, names its place in the tree.  Nodes are dealt out in blocks of 4,096 ranks.
Within a block the digit columns are grouped away one after the other, the last one first, and each step nests the
nodes below in their parent; since the blocks are the partitioning, only the first step exchanges rows.  The tops of
the blocks are the nodes of the next round, 4,096 times fewer.  On the way back the proof of a block's top comes in
as one more row of the block, and the nested children are exploded level by level, each with its siblings: no joins,
and no task holds more than a block at a time.

Rows equal in group and order are put in the order of their digests, so the root doesn't depend on how the table
is stored.  Null groups and null orders come first.  Repeated rows are leaves of their own.  Texts of any length
are hashed whole.  An empty table has no root and gives no rows.  Further columns are not part of a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.common import numbered, saved, table

#: A parent has 16 children, so a digit of a rank is 4 bits; three levels are nested within one block.
_BITS, _LEVELS = 4, 3
_FANOUT, _BLOCK = 1 << _BITS, 1 << _BITS * _LEVELS
_DIGITS = [f"digit_{level}" for level in range(1, _LEVELS + 1)]


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values: each its number of UTF-8 bytes, a colon and itself; a null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def siblings_digest(proof: str) -> Column:
    """One digest over all siblings of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _has_level(level: int) -> Column:
    """Whether a tree still has several nodes below this level of a block; a single node stays as it is."""
    return F.col("total") > _FANOUT ** (level - 1)


def _nested(nodes: DataFrame) -> DataFrame:
    """(tree, block, total, node, above) with all nodes of a block nested in its top.

    ``nodes`` has (tree, block, total, node, above) and the digits of the rank.  Rows without digits bring ``above``,
    which is handed on unchanged.
    """
    rows = nodes.repartition("tree", "block")
    for level, digit in enumerate(_DIGITS, 1):
        child = F.when(F.col("node").isNotNull(), F.struct(F.col(digit).alias("digit"), "node"))
        rows = rows.groupBy("tree", "block", *_DIGITS[level:]).agg(
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(child)).alias("children"),
            F.first("above", ignorenulls=True).alias("above"),
        )
        digests = F.transform("children", lambda c: c["node"]["digest"])
        digest = F.when(_has_level(level), F.sha2(F.array_join(digests, ""), 256)).otherwise(F.get(digests, F.lit(0)))
        node = F.when(F.size("children") > 0, F.struct(digest.alias("digest"), "children"))
        rows = rows.select("tree", "block", *_DIGITS[level:], "total", node.alias("node"), "above")
    return rows


def _by_block(nodes: DataFrame, node: Column) -> DataFrame:
    digits = [F.shiftright("rank", _BITS * i).bitwiseAND(F.lit(_FANOUT - 1)).alias(d) for i, d in enumerate(_DIGITS)]
    return nodes.select("tree", F.shiftright("rank", _BITS * _LEVELS).alias("block"), "total", *digits, node.alias("node"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks, as the nodes of the next round."""
    rows = _by_block(nodes, F.struct("digest")).withColumn("above", F.lit(None).cast("int"))
    total = F.ceil(F.col("total") / _BLOCK)
    return _nested(rows).select("tree", F.col("block").alias("rank"), total.alias("total"), "node.digest")


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with proof and tops, from those of the tops of their blocks (tree, rank, proof, tops)."""
    rows = _by_block(nodes, F.struct("digest", "item" if "item" in nodes.columns else F.lit(None).cast("int").alias("item")))
    known = above.select("tree", F.col("rank").alias("block"), F.struct("proof", "tops").alias("above"))
    rows = _nested(rows.unionByName(known, allowMissingColumns=True))
    rows = rows.select("tree", "total", "node", "above.proof", "above.tops", F.col("block").alias("rank"))
    for level in range(_LEVELS, 0, -1):
        rows = _children(rows, level)
    return rows.select("tree", "rank", "node.digest", "node.item", "proof", "tops")


def _children(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes one level below; each adds its siblings to the proof of its parent."""
    digests = F.transform("node.children", lambda c: c["node"]["digest"])
    children = F.transform(
        "node.children",
        lambda c, i: F.struct(
            c["digit"].alias("digit"),
            c["node"].alias("node"),
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(_FANOUT)), "").alias("after"),
        ),
    )
    rows = nodes.select("tree", "total", "rank", "proof", "tops", F.explode(children).alias("child"))
    step = F.array(F.struct("child.before", "child.after"))
    return rows.select(
        "tree",
        "total",
        (F.col("rank") * _FANOUT + F.col("child.digit")).alias("rank"),
        F.when(_has_level(level), F.concat(step, "proof")).otherwise(F.col("proof")).alias("proof"),
        "tops",
        "child.node",
    )


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, round by round, until every tree has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(saved(_tops(rounds[-1]), "manifest-tops"))
    return rounds


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """(item, digest, proof, subroot, root) of every leaf.

    ``leaves`` has columns ``group``, ``order``, ``digest`` and ``item``, a struct that is handed on.  ``proof`` is an
    array with the digests before and after the leaf, or its node, on every level up to the root.
    """
    rows = numbered(saved(leaves, "manifest-leaves"), F.col("group"), F.col("order"), F.col("digest"))
    groups = rows.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("total"))
    groups = saved(numbered(groups, F.col("first")).withColumnRenamed("position", "tree"), "manifest-groups")
    placed = rows.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    nodes = placed.select("tree", (F.col("position") - F.col("first")).alias("rank"), "total", "digest", "item")
    trees = _rounds(nodes)
    subroots = trees[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(groups.count()).alias("total"), "digest"
    )
    forest = _rounds(subroots)
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    above = forest[-1].select("tree", "rank", "digest", no_steps.alias("proof"), F.array("digest").alias("tops"))
    for inner in reversed(forest[:-1]):
        above = saved(_with_proofs(inner, above), "manifest-proofs")
    # The nodes so far are the groups' subroots; each is the only node left of its group's own tree.
    tops = F.concat(F.array("digest"), "tops").alias("tops")
    above = above.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "proof", tops)
    for inner in reversed(trees[1:-1]):
        above = saved(_with_proofs(inner, above), "manifest-proofs")
    found = _with_proofs(nodes, above)
    return found.select("item", "digest", "proof", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, proof and root of every document, and whether the proof accepts the document as it is found later.

    To show that changes are noticed, every fifth document (by the hash of its id) is found in lower case.
    """
    docs = table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate("text", capitals, capitals.lower())
    later = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*_fields(lower)))
    leaves = docs.select(
        F.col("source").alias("group"),
        F.col("doc_id").alias("order"),
        row_digest(*_fields(F.col("text"))).alias("digest"),
        F.struct("doc_id", later.alias("later")).alias("item"),
    )
    found = merkle_proofs(leaves)
    return found.select(
        "item.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        siblings_digest("proof").alias("proof_sha256"),
        folded(F.coalesce("item.later", "digest"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _fields(text: Column) -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
