"""A Merkle manifest: one digest that stands for a whole dataset, and a proof for every row of it.

Rows are the leaves of one tree per group, the groups' roots are the leaves of a last tree. On every level
each node finds its siblings by an equijoin on their computed indices, and the nodes in slot zero emit the
parents. Proofs are handed down from the root, so a node is joined once and never meets more than its run of siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.tables import written

DIGEST_BYTES = 32
NO_PATH = "cast(array() as array<struct<slot: int, siblings: binary>>)"


def digest(*texts: Column) -> Column:
    """SHA-256 of some texts, joined without anything between them, as binary."""
    return F.unhex(F.sha2(F.concat(*texts).cast("binary"), 256))


def as_hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_digest(*values: Column) -> Column:
    """The leaf of a row: its values with their lengths in bytes, ``-`` for null, so that none can run into the next."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def merkle_manifest(
    rows: DataFrame, leaf: Column, group: str = "lang", key: str = "doc_id", keep: Sequence[str] = (), arity: int = 2
) -> DataFrame:
    """Give every row its place below one root.

    The leaves of a group ascend by ``key``, nulls first; rows equal in it ascend by leaf. Every ``arity`` nodes in a row become
    one, the last run may be shorter, and a node alone in its run is hashed as well; what remains is the group's root. The
    groups' roots, by name in UTF-8 order with null first, become the root in the same way. Returns for each row
    ``key``, the columns of ``keep``, ``leaf``, ``subroot``, ``root`` (binary) and ``path``: from the leaf up, the row's ``slot`` among its siblings
    and the siblings' digests from left to right. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = written(rows.select(tree.alias("tree"), F.col(key).alias("_key"), leaf.alias("digest"), F.struct(F.lit(0), *keep).alias("_keep")))
    levels = _levels(_numbered(leaves, ["_key", "digest"]), arity)
    roots = reduce(DataFrame.union, (_root_of(level, height) for height, level in enumerate(levels)))
    groups = _numbered(written(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "height", "digest")), ["group"])
    upper = _levels(groups, arity)
    summit = reduce(DataFrame.union, (_root_of(level, height) for height, level in enumerate(upper)))
    known = _proved(upper, summit.select("tree", "height", F.expr(NO_PATH).alias("path"), F.struct(F.col("digest").alias("root")).alias("roots")), arity)
    starts = known.select(
        F.col("group").alias("tree"), "height", "path", F.struct(F.col("digest").alias("subroot"), F.col("roots.root").alias("root")).alias("roots")
    )
    proved = _proved(levels, written(starts), arity)
    return proved.select(F.col("_key").alias(key), *(F.col(f"_keep.{name}").alias(name) for name in keep), F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path; any other than the manifest's shows that the row has changed."""

    def up(node: Column, step: Column) -> Column:
        before = step["slot"] * DIGEST_BYTES
        siblings = step["siblings"]
        left, right = F.substring(siblings, F.lit(1), before), F.substring(siblings, before + 1, F.octet_length(siblings))
        return digest(as_hex(left), as_hex(node), as_hex(right))

    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on the way to the root."""
    return digest(F.array_join(F.transform(path, lambda step: as_hex(step["siblings"])), ""))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree without gaps (``at``) and count them (``size``).

    Sorted ranges, not trees, are dealt to the tasks, so a tree may hold any part of all rows.
    """
    placed = written(
        rows.repartitionByRange(F.asc("tree"), *map(F.asc_nulls_first, order))
        .sortWithinPartitions("tree", *map(F.asc_nulls_first, order))
        .withColumn("row", F.monotonically_increasing_id())
    )
    part = F.shiftright("row", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", "first", before.alias("before"), F.sum("rows").over(tree).alias("size"))
    return placed.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("at", F.col("row") - F.col("first") + F.col("before")).drop("row", "first", "before", "part")


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """All levels from the leaves up, each node with its ``slot`` and its ``siblings``."""
    levels = []
    most = None
    while most is None or most > 1:
        most = most and -(-most // arity)
        level = written(_with_siblings(nodes, arity))
        levels.append(level)
        most = most or level.agg(F.max("size")).first()[0] or 1
        parent = digest(as_hex(F.col("digest")), as_hex(F.col("siblings")))
        nodes = level.filter("slot = 0 and size > 1").select("tree", F.expr(f"at div {arity}").alias("at"), F.ceil(F.col("size") / arity).alias("size"), parent.alias("digest"))
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join every node with the others of its run: with two to a run, the index with its last bit changed, else one join per slot offset."""
    slot = (F.col("at") % arity).cast("int")
    found = nodes.withColumn("slot", slot)
    first = F.col("at") - F.col("slot")
    for offset in range(1, arity):
        beside = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else first + (F.col("slot") + offset) % arity
        others = nodes.select("tree", F.col("at").alias("beside"), F.col("digest").alias(f"sibling{offset}"))
        found = found.withColumn("beside", beside).join(others, ["tree", "beside"], "left").drop("beside")
    nothing = F.lit(b"")
    wrapped = [F.when(F.col("slot") + k >= arity, F.col(f"sibling{k}")) for k in range(1, arity)]
    later = [F.when(F.col("slot") + k < arity, F.col(f"sibling{k}")) for k in range(1, arity)]
    siblings = F.concat(*(F.coalesce(s, nothing) for s in [*wrapped, *later]))
    return found.withColumn("siblings", siblings).drop(*(f"sibling{k}" for k in range(1, arity)))


def _root_of(level: DataFrame, height: int) -> DataFrame:
    return level.filter("size = 1").select("tree", F.lit(height).alias("height"), "digest")


def _proved(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves with their path; ``roots`` has what is known of each tree's root, to be handed down with its path."""
    above = None
    for height in reversed(range(len(levels))):
        level = levels[height]
        known = roots.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("up"), F.lit(True).alias("top"), F.col("path").alias("rest"), "roots")
        if above is not None:
            known = known.union(above.select("tree", "at", F.lit(False), "path", "roots"))
        step = F.array(F.struct("slot", "siblings"))
        met = level.withColumn("up", F.expr(f"at div {arity}")).join(known, ["tree", "up"])
        above = met.withColumn("path", F.when(F.col("top"), F.col("rest")).otherwise(F.concat(step, "rest"))).drop("up", "top", "rest")
        if height:
            above = written(above)
    return above
