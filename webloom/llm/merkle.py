"""A tree of digests over a table: one root vouches for every row, and a short proof for each single one.

Rows are the leaves of one tree per group (a language, a source); the groups'
roots are the leaves of a last tree. Each level is a table of nodes numbered within
their tree. An equality join on computed sibling numbers brings the nodes of a run
together, and the first node of each run emits their parent. A level is at most half
the size of the one below it, so all levels together cost little more than the first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import running, stored


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) over the columns in order: ``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings in ``path``, from the leaf's level to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


@dataclass
class Tree:
    """All levels of the trees over some nodes: ``levels`` from the leaves up, and ``roots`` (tree, height, hash)."""

    levels: list[DataFrame]
    roots: DataFrame


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the number of each node within its ``tree`` in the given order, from 0."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    return running(stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "leaves"), "_at", F.lit(1), "place", ("tree",)).drop("_at")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``before`` and ``after``: the hashes of the other nodes of the same run, joined in order."""
    slot, linked = F.col("place") % fanout, nodes
    for step in range(1, fanout):
        number = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + step) % fanout
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("hash").alias(f"_{step}"))
        linked = linked.join(other, (F.col("tree") == F.col("_tree")) & (number == F.col("_place")), "left").drop("_tree", "_place")
    wraps = [slot + step >= fanout for step in range(1, fanout)]
    before = F.concat(*[F.when(w, F.coalesce(f"_{i}", F.lit(""))).otherwise("") for i, w in enumerate(wraps, 1)])
    after = F.concat(*[F.when(~w, F.coalesce(f"_{i}", F.lit(""))).otherwise("") for i, w in enumerate(wraps, 1)])
    return linked.select("tree", "place", "size", "hash", before.alias("before"), after.alias("after"))


def grow(leaves: DataFrame, fanout: int = 2) -> Tree:
    """Build the tree of each group of ``leaves (tree, place, hash)`` until one node is left.

    Every run of ``fanout`` nodes becomes the digest of its hashes joined in order; the last run may be shorter.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    nodes, levels, roots = leaves.select("tree", "place", "hash").join(sizes, "tree"), [], None
    while True:
        done = nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "hash")
        roots = done if roots is None else roots.union(done)
        if largest <= 1:
            return Tree(levels, stored(roots, "roots"))
        level = stored(_with_siblings(nodes.where("size > 1"), fanout), "level")
        levels.append(level)
        nodes = level.where(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"),
            F.sha2(F.concat("before", "hash", "after"), 256).alias("hash"), F.ceil(F.col("size") / fanout).alias("size"),
        )
        largest = -(-largest // fanout)


def _paths(tree: Tree, above: DataFrame, fanout: int) -> DataFrame:
    """The siblings on the way from every leaf to its root and on: ``tree, place, path``.

    ``above`` has the ``path`` from each tree's root on. Runs from the roots down, so that each level's path is moved once.
    """
    tops = tree.roots.join(above, "tree").select("tree", "height", F.lit(0).cast("long").alias("place"), "path")
    found = tops.where(F.col("height") == len(tree.levels)).drop("height")
    for height in reversed(range(len(tree.levels))):
        parents = found.select(F.col("tree").alias("_tree"), F.col("place").alias("_parent"), "path")
        run = F.array(F.struct("before", "after"))
        found = tree.levels[height].join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / fanout) == F.col("_parent")))
        found = found.select("tree", "place", F.concat(run, "path").alias("path"))
        found = found.union(tops.where(F.col("height") == height).drop("height"))
    return found


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """Vouch for every row of ``rows``: ``<order>, leaf, subroot, root, path`` and the columns in ``keep``.

    ``leaf`` is a row's digest, such as :func:`row_digest`. Leaves ascend by ``order``
    within each ``group``, repeated values by their digest; null groups form a group of
    their own, which comes first. ``subroot`` is the root of the row's group, ``root``
    that of all groups, ``path`` the siblings that :func:`fold` needs to get from the leaf
    to the root. One row per row, repeated ones too; an empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = {**(keep or {}), "tree": tree, "hash": leaf}
    leaves = stored(_numbered(rows.select(order, *[c.alias(n) for n, c in kept.items()]), order, "hash"), "numbered")
    groups = grow(leaves, fanout)
    subroots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    subroots = stored(_numbered(subroots, "group"), "subroots")
    whole = grow(subroots, fanout)
    end = whole.roots.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = _paths(whole, end, fanout).join(subroots, ["tree", "place"]).select(F.col("group").alias("tree"), "path")
    top = whole.roots.first()
    return (
        leaves.join(_paths(groups, stored(above, "above"), fanout), ["tree", "place"])
        .join(subroots.select(F.col("group").alias("tree"), F.col("hash").alias("subroot")), "tree")
        .select(order, F.col("hash").alias("leaf"), "subroot", F.lit(top["hash"] if top else None).cast("string").alias("root"), "path", *(keep or {}))
    )


def audit(rows: DataFrame, leaf: Column, found: Column, group: str, order: str) -> DataFrame:
    """Check the rows against their manifest: ``<order>, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is the digest that the manifest was made of, ``found`` the digest of the
    row as it is now. A row is verified if its path leads from ``found`` to the root.
    """
    listed = manifest(rows, leaf, group, order, {"_found": found}).withColumn("folded_root", fold(F.col("_found"), F.col("path")))
    return listed.select(
        order, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
