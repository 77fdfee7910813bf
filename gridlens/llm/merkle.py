"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (a source) in key order are folded
16 at a time into their common digest until one is left, the group's root; the
roots of all groups are folded in the same way into the root of the dataset.
Whoever holds the root can check any row from the digests beside its path.

The leaves' ranks are split into digits of 4 bits. Within blocks of 256 leaves,
the digits are grouped away one after another, each node keeping its children
as nested structs, so that a block's whole subtree is one row and its proofs
come from exploding it again. The digests of the blocks are the leaves of the
next tree; only their few paths are joined back, one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.ranks import rank_within
from gridlens.sources.sinks import cut_lineage

#: Bits of a rank digit, children of a node, and hex characters of a digest.
_BITS, FANOUT, _WIDTH = 4, 16, 64
_PATH = "array<struct<left:string,right:string>>"


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 byte count, a colon and its value, or ``-`` if NULL."""
    texts = [field.cast("string") for field in fields]
    said = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*said), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests left and right of its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def path_text(path: Column) -> Column:
    """All digests of a path, level by level from the leaf up, each from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda child: child["digest"]), "")


def _nest(nodes: DataFrame, keys: list[str], digit: str, inner: str, size: Column) -> DataFrame:
    """Group one rank digit away: nodes become the ``children`` of their parent, which gets their common digest.

    ``size`` is the number of nodes of the whole tree on this level; a single one has no parent and stands for itself.
    """
    nested = F.sort_array(F.collect_list(F.struct(digit, "digest", inner))).alias("children")
    digest = F.when(size > 1, F.sha2(_joined(F.col("children")), 256)).otherwise(F.col("children")[0]["digest"])
    return nodes.groupBy(*keys).agg(nested).withColumn("digest", digest)


def _unnest(nodes: DataFrame, size: Column) -> DataFrame:
    """Explode the ``children`` of each node, and put the digests beside each one in front of its path."""
    held = nodes.withColumn("beside", F.when(size > 1, _joined(F.col("children"))))
    each = held.select("tree", "size", "rank", "top", "path", "beside", F.posexplode("children").alias("place", "child"))
    left = F.substring("beside", F.lit(1), F.col("place") * _WIDTH).alias("left")
    right = F.substring("beside", (F.col("place") + 1) * _WIDTH + 1, F.lit(FANOUT * _WIDTH)).alias("right")
    path = F.when(F.col("beside").isNull(), F.col("path")).otherwise(F.concat(F.array(F.struct(left, right)), F.col("path")))
    rank = F.col("rank") * FANOUT + F.col("place")
    return each.select("tree", "size", rank.alias("rank"), "top", path.alias("path"), "child.*")


def _paths(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` and ``top`` to all nodes (``tree``, ``rank``, ``size``, ``digest``, ``item``) of some trees.

    ``size`` is the number of nodes of the tree. ``crown`` takes the topmost
    digest of each tree and adds what lies above it.
    """
    digits = [F.shiftright("rank", shift).bitwiseAND(FANOUT - 1).alias(name) for name, shift in (("high", _BITS), ("low", 0))]
    dealt = nodes.select("tree", "size", F.shiftright("rank", 2 * _BITS).alias("block"), *digits, "digest", "item")
    parent_size = F.ceil(F.col("size") / FANOUT)
    parents = _nest(dealt.repartition("tree", "block"), ["tree", "block", "size", "high"], "low", "item", F.col("size"))
    blocks = cut_lineage(_nest(parents, ["tree", "block", "size"], "high", "children", parent_size))
    tops = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / FANOUT**2).alias("size"), "digest")
    if (tops.agg(F.max("size")).first()[0] or 0) > 1:
        above = _paths(tops.withColumn("item", F.lit(0)), crown).select("tree", "rank", "top", "path")
    else:
        above = crown(tops.select("tree", "rank", "digest"))
    held = blocks.drop("digest").withColumnRenamed("block", "rank").join(above, ["tree", "rank"])
    return _unnest(_unnest(held, parent_size).drop("high", "digest"), F.col("size")).drop("low")


def _crown_of_groups(tops: DataFrame) -> DataFrame:
    """Fold the roots of all groups, in the order of their names, into the root of the dataset."""
    groups = tops.select(F.lit(0).alias("all"), "tree", "digest")
    nodes = rank_within(groups, "all", ["tree"]).select(F.col("all").alias("tree"), "rank", "size", "digest", F.col("tree").alias("item"))
    whole = lambda last: last.select("tree", "rank", F.col("digest").alias("top"), F.array().cast(_PATH).alias("path"))
    top = F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top")
    return _paths(nodes, whole).select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("rank"), top, "path")


def manifest(
    docs: DataFrame,
    fields: tuple[str, ...],
    group: str = "source",
    key: str = "doc_id",
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per row: the key, its digest ``leaf``, its group's ``subroot``, the dataset's ``root`` and the ``path`` between them.

    ``path`` holds a struct per level from the leaf up, with the digests
    ``left`` and ``right`` of the way; ``fold(leaf, path)`` gives the root. The
    digest covers ``fields``. Columns in ``carry`` are computed beside it and
    kept. Groups are ordered by UTF-8 bytes, NULL first. Rows of one key are
    ordered by digest and NULL keys come first, so repeated rows and any order
    of the input give the same root. An empty table gives no rows.
    """
    name = F.col(f"`{group}`").cast("string")
    tree = F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree")
    extra = F.struct(F.col(f"`{key}`").alias("key"), *[column.alias(f"c_{label}") for label, column in (carry or {}).items()])
    leaves = cut_lineage(docs.select(tree, extra.alias("item"), row_digest([F.col(f"`{field}`") for field in fields]).alias("digest")))
    ranked = rank_within(leaves.withColumn("key", F.col("item.key")), "tree", ["key", "digest"])
    kept = [F.col(f"item.c_{label}").alias(label) for label in carry or {}]
    return _paths(ranked, _crown_of_groups).select(
        F.col("item.key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", "path", *kept
    )
