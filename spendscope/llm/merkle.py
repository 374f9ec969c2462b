"""Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs.

Leaves are digests of rows. Those of a group stand in the order of their ids,
and every two consecutive nodes of a level become the digest of both; the last
one may be alone. What remains of each group is its subroot, and the subroots,
in the order of the groups, lead to the root in the same way.

A tree is cut into superblocks of 4096 leaves. Each is reduced on its own
to the node above it, and these nodes form a tree that is cut again. On the way
back, each superblock's leaves meet the few nodes outside of it that its proofs
need, so that one task per superblock reduces it again, joins the proofs and
folds them. No task holds more than a superblock, however large a group is.

Digests are SHA-256 in lower-case hex, taken of text. Rows with a null group
form a group of their own, which comes first, as do null ids. Rows with equal
ids are ordered by their digests. An empty table has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spendscope.llm.frames import name_of, stored
from spendscope.sources.shipping import ship_package

#: A superblock has two to the power of its height leaves.
HEIGHT = 12
LEFT, RIGHT, ALONE = "L", "R", "-"
NODE = "tree long, at long, size long, digest string"
ABOVE = "tree long, block long, above string, subroot string, root string"


def row_digest(columns: Iterable[Column]) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: Sequence[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, for a tree of ``size`` nodes at its lowest level."""
    levels = [list(digests)]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
        size = (size + 1) // 2
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands beside the path from a node to the top, each with its side."""
    out = []
    for nodes in levels[:-1]:
        other = at ^ 1
        out.append(ALONE if other >= len(nodes) else (LEFT if other < at else RIGHT) + nodes[other])
        at >>= 1
    return out


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    at = 0
    while at < len(proof):
        side, other = proof[at], proof[at + 1 : at + 65]
        at += 1 if side == ALONE else 65
        leaf = _digest(leaf if side == ALONE else other + leaf if side == LEFT else leaf + other)
    return leaf


def _placed(nodes: DataFrame, group_col: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree`` (ascending with the group), ``at`` (the place within it) and its ``size``."""
    keys = [group_col, *order]
    ordered = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("part", F.shiftright("row", 33)), "ordered-nodes")
    parts = ordered.groupBy(group_col, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group_col)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col(group_col).alias("its_group"),
        F.col("part").alias("its_part"),
        F.min("first").over(whole).alias("tree"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    joined = ordered.join(starts, F.col(group_col).eqNullSafe(F.col("its_group")) & (F.col("part") == F.col("its_part")))
    return joined.withColumn("at", F.col("row") + F.col("shift")).drop("its_group", "its_part", "shift", "row", "part")


def _cut(nodes: DataFrame, height: int, *more: str) -> GroupedData:
    """Nodes by superblock."""
    return nodes.select("tree", "at", "size", "digest", *more, F.shiftright("at", height).alias("block")).groupBy("tree", "block")


def _reduced(nodes: DataFrame, height: int) -> DataFrame:
    """The node above each superblock; those of a tree form its next, smaller tree."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        size = int(rows["size"].iloc[0])
        digest = _levels(rows["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "at": [rows["at"].iloc[0] >> height], "size": [-(-size >> height)], "digest": [digest]})

    return _cut(nodes, height).applyInPandas(top, NODE)


def _heights(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes and those above the superblocks of each height, up to one node per tree."""
    found, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while True:
        found.append(stored(_reduced(found[-1], height), "superblocks"))
        if size <= 1 << height:
            return found
        size = -(-size >> height)


def _descended(heights: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """For each node of the lowest height, the siblings between it and the root; ``above`` has those above each tree."""

    def join(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height)
        paths = ["".join(_siblings(levels, i)) + outer["above"].iloc[0] for i in range(len(nodes))]
        return pd.DataFrame({"tree": nodes["tree"], "block": nodes["at"], "above": paths}).assign(subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])

    for nodes in reversed(heights):
        above = stored(_cut(nodes, height).cogroup(above.groupBy("tree", "block")).applyInPandas(join, ABOVE), "outer-nodes")
    return above


def prove(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf", claim_col: str | None = None, height: int = HEIGHT) -> DataFrame:
    """Per row: group, id, leaf, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    The proof lists the siblings from leaf to root, each after ``L`` or ``R``
    for its side; ``-`` stands for none. It is folded with the digest in
    ``claim_col``, which a holder of a copy would compute, or else in
    ``leaf_col``; ``verified`` tells whether that leads to the root.
    """
    ship_package(rows.sparkSession)
    leaf, claim = F.col(name_of(leaf_col)), F.col(name_of(claim_col or leaf_col))
    leaves = rows.select(F.col(name_of(group_col)).alias("group"), F.col(name_of(id_col)).alias("id"), leaf.alias("digest"), F.when(claim != leaf, claim).alias("claim"))
    # Range limits are drawn from a sample of the rows, so these are computed once before.
    leaves = stored(_placed(stored(leaves, "leaves"), "group", ["id", "digest", "claim"]), "placed-leaves")
    heights = _heights(leaves, height)

    subroots = heights[-1].select("digest", F.col("tree").alias("of"), F.lit(0).alias("group"))
    upper = _heights(stored(_placed(subroots, "group", ["of"]), "subroots"), height)
    top = upper.pop().select("tree", F.lit(0).cast("long").alias("block"), F.lit("").alias("above"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = _descended(upper, top, height).select(F.col("block").alias("at"), "above", "root")
    ends = upper[0].select("at", F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    above = ends.join(paths, "at").select("tree", F.lit(0).cast("long").alias("block"), "above", "subroot", "root")
    outer = _descended(heights[1:-1], above, height)

    def finish(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        levels, rest = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height), above["above"].iloc[0]
        proofs = ["".join(_siblings(levels, i)) + rest for i in range(len(nodes))]
        folded = [fold(leaf if claim is None else claim, proof) for leaf, claim, proof in zip(nodes["digest"], nodes["claim"], proofs)]
        return nodes[["group", "id", "digest"]].assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0], proof=proofs, folded_root=folded)

    kinds = {f.name: f.dataType.simpleString() for f in leaves.schema}
    schema = f"group {kinds['group']}, id {kinds['id']}, digest string, subroot string, root string, proof string, folded_root string"
    proved = _cut(leaves, height, "claim", "group", "id").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)
    return proved.select(
        F.col("group").alias(group_col), F.col("id").alias(id_col), F.col("digest").alias("leaf"),
        "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
