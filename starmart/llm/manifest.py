"""Builds a Merkle tree over a dataset, with a proof of membership for every row.

Rows are leaves; those of one group, such as a language, are ordered by id and numbered. The digits of a
leaf's number are columns, and they are grouped away one after the other: each step nests up to 8 neighbouring
nodes in their parent, which holds their common digest. This goes on within blocks of 512 leaves, so a row
never grows beyond that; the blocks' own digests are numbered nodes again and climb the same way. On the way
down, each nested node learns its siblings and is taken out of its parent, so leaves are never joined: only
blocks are, one row each, with what lies above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Nodes that share a parent, and levels that are nested in one row.
FAN, LEVELS = 8, 3

#: Leaves of a block.
BLOCK = FAN**LEVELS

_PATH = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself, or `-` if null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings on each level."""
    return F.aggregate(path, leaf, lambda own, level: digest(F.concat(level["left"], own, level["right"])))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def number_nodes(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add `rank`, from 0, within each `tree` and `n`, the tree's size, without sorting a tree in one task.

    Rows are sorted by range and stored; what comes before a range is known from the sizes of all ranges.
    """
    spread = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = stored(spread.withColumn("place", F.monotonically_increasing_id()), "numbered").withColumn("range", F.shiftright("place", 33))
    runs = ordered.groupBy(tree, "range").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("size").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(tree, "range", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return ordered.join(runs, [tree, "range"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes: tree, block, n (the tree's nodes on this level), digest and the nested children."""
    digits = [f"digit_{level}" for level in range(LEVELS)]
    spread = nodes.select("tree", "n", F.floor(F.col("rank") / BLOCK).alias("block"), *[(F.floor(F.col("rank") / FAN**level) % FAN).alias(digits[level]) for level in range(LEVELS)], "digest", F.col("item").alias("below"))
    spread = spread.repartition("tree", "block")
    for level in range(LEVELS):
        children = F.array_sort(F.collect_list(F.struct(digits[level], "digest", "below")))
        spread = spread.groupBy("tree", "n", "block", *digits[level + 1 :]).agg(children.alias("below"))
        together = digest(F.array_join(F.col("below")["digest"], ""))
        # A tree that has come down to one node is complete.
        spread = spread.withColumn("digest", F.when(F.col("n") > FAN**level, together).otherwise(F.col("below")[0]["digest"]))
    return spread


def _unnest(blocks: DataFrame, *above: str) -> DataFrame:
    """The nodes of each block, with the path that leads from them to the top: tree, item, path and `above`."""
    for level in reversed(range(LEVELS)):

        def with_siblings(child: Column, i: Column) -> Column:
            digests = F.col("below")["digest"]
            side = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"), F.array_join(F.slice(digests, i + 2, F.lit(FAN)), "").alias("right"))
            return F.struct(child["below"].alias("below"), side.alias("side"))

        children = F.explode(F.transform("below", with_siblings)).alias("child")
        blocks = blocks.select("tree", "n", "path", *above, children)
        own = F.when(F.col("n") > FAN**level, F.array("child.side")).otherwise(F.array().cast(_PATH))
        blocks = blocks.select("tree", "n", F.concat(own, F.col("path")).alias("path"), *above, F.col("child.below").alias("below"))
    return blocks.select("tree", F.col("below").alias("item"), "path", *above)


def climb(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame], *above: str) -> DataFrame:
    """Paths from numbered nodes (tree, rank, n, digest, item) to the top of their tree: tree, item, path and `above`.

    `largest` is the size of the largest tree. `finish` gets tree and digest of each complete tree and adds a
    path beyond it and the columns `above`.
    """
    blocks = _nest(nodes)
    if largest <= BLOCK:
        tops = finish(blocks.select("tree", "digest"))
        return _unnest(blocks.drop("digest").join(tops, "tree"), *above)
    blocks = stored(blocks, "blocks")
    upper = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest", F.col("block").alias("item"))
    paths = climb(upper, -(-largest // BLOCK), finish, *above).withColumnRenamed("item", "block")
    return _unnest(blocks.drop("digest").join(paths, ["tree", "block"]), *above)


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def build_manifest(rows: DataFrame, columns: list[str], group: str = "lang", id_col: str = "doc_id", also: dict[str, Column] | None = None) -> DataFrame:
    """Digest and proof of each row: the id, leaf, subroot, root and path, and the columns of `also`.

    A leaf is the `row_digest` of `columns`. Leaves of one group are ordered by id, and 8 neighbours at a time are
    replaced by the digest of their digests until one is left, the group's subroot. The subroots, ordered by
    group, give the root in the same way. `path` holds what stands left and right of a node on each level.

    Null is a group of its own, the first one. Rows without an id come first in their group; rows that share an
    id are ordered by digest, and equal rows are leaves of their own. Columns that are not named are ignored,
    whatever they are called; an empty table gives an empty result. A text may be of any length: it is read once
    and only its digest moves on.
    """
    carried = also or {}
    # An empty name stands for the null group, so that it sorts first and joins like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(*[F.col(c) for c in columns]).alias("digest"), F.struct(F.lit(0), *[c.alias(name) for name, c in carried.items()]).alias("also")), "leaves")
    numbered = number_nodes(leaves, "tree", "id", "digest").withColumn("item", F.struct("id", F.col("digest").alias("leaf"), "also"))

    def join_subroots(groups: DataFrame) -> DataFrame:
        subroots = stored(groups.withColumnRenamed("digest", "subroot"), "subroots")
        nodes = number_nodes(subroots.withColumn("all", F.lit("")), "all", "tree").select(F.col("all").alias("tree"), "rank", "n", F.col("subroot").alias("digest"), F.struct("tree", "subroot").alias("item"))
        whole = climb(nodes, _largest(nodes), lambda top: top.select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path")), "root")
        return whole.select("item.tree", "item.subroot", "root", "path")

    proofs = climb(numbered, _largest(numbered), join_subroots, "subroot", "root")
    return proofs.select(F.col("item.id").alias(id_col), "item.leaf", "subroot", "root", "path", *[F.col(f"item.also.{name}").alias(name) for name in carried])


def check_manifest(rows: DataFrame, columns: list[str], received: dict[str, Column], group: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Verify a received copy of each row against the manifest of the original.

    `received` names the columns that may differ in the copy and what they hold there. Returns the id, leaf,
    subroot, root, proof_sha256 (the digest of all siblings), folded_root (what follows from the copy and the
    original siblings) and verified, which tells whether that is the root.
    """
    copy = row_digest(*[received.get(c, F.col(c)) for c in columns])
    proofs = build_manifest(rows, columns, group, id_col, {"copy": copy})
    checked = proofs.withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return checked.select(id_col, "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
