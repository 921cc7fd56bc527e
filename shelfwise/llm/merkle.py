"""Prove that a record belongs to a dataset, by hash trees over all its records.

The records of each group (say, a source) are the leaves of a tree of their own, in
order. Up to ``ARITY`` consecutive nodes become one parent, the hash of their digests,
until one node is left: the group's subroot. The subroots are the leaves of one more
tree, whose top is the dataset's root. A record's proof is, for each hash on its way
to the root, the digests left and right of its own, so whoever trusts the root can
check a record without the rest of the dataset.

Each node carries the interval of leaf ranks that it covers. Nodes of a level are
bucketed by their parent's width, and a node's parent is the one of its bucket whose
interval contains its own. What the parent's interval has beyond the node's own are
the siblings. A parent has ``ARITY`` children at most, so no join meets a large key,
however large a group is. Leaves are ranked over ranges of rows, never in one task.

Values are framed by their length, so no two records have the same framing. A null
value or group is of its own, before all others. Records that repeat are leaves of
their own. An order value that repeats or is null is settled by the digest. Extra
columns are kept, and an empty table gives an empty result. Texts may have any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

ARITY = 16
_SIBLINGS = "array<struct<left: string, right: string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 over the values of ``columns``: each ``-`` if null, else its number of UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x)) for x in texts]), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, digest, row) with the ``rank`` of each in its tree and the tree's size, ``total``."""
    order = ["tree", "place", "digest"]
    placed = (leaves.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint())
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    return placed.join(starts, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "total", "digest", "row")


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _levels(ranked: DataFrame) -> list[DataFrame]:
    """Nodes by level, leaves' parents first: tree, total, low and high (ranks covered), digest and children.

    A tree's only leaf has a parent with the same digest.
    """
    child = F.struct(F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "row")
    nodes, width, levels = ranked.select("tree", "total", F.col("rank").alias("low"), child.alias("child")), 1, []
    most = None
    while most is None or width < most:
        width *= ARITY
        grouped = (nodes.groupBy("tree", F.floor(F.col("low") / width).alias("bucket"))
                   .agg(F.first("total").alias("total"), F.array_sort(F.collect_list("child"), lambda a, b: (a["low"] - b["low"]).cast("int")).alias("children")))
        digest = F.sha2(_joined(F.col("children.digest")), 256)
        level = grouped.select(
            "tree", "total", "bucket", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.when(F.col("total") == 1, F.col("children")[0]["digest"]).otherwise(digest).alias("digest"), "children").checkpoint()
        levels.append(level)
        most = most or level.agg(F.max("total")).first()[0] or 0
        nodes = level.where(F.col("total") > width).select("tree", "total", "low", F.struct("low", "high", "digest").alias("child"))
    return levels


def _tops(levels: list[DataFrame]) -> list[DataFrame]:
    """Of each level, the nodes that have no parent in their tree."""
    return [level.where(F.col("total") <= ARITY ** (k + 1)) for k, level in enumerate(levels)]


def _beside(children: Column, low: Column, high: Column) -> Column:
    """The digests of ``children`` that the interval from ``low`` to ``high`` leaves over."""
    left, right = F.filter(children, lambda x: x["high"] <= low), F.filter(children, lambda x: x["low"] >= high)
    return F.array(F.struct(_joined(left["digest"]).alias("left"), _joined(right["digest"]).alias("right")))


def _handed_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves (tree, digest, row) with their siblings on all levels; ``above`` has the roots and siblings above each tree."""
    parents = None
    for k, (level, top) in reversed(list(enumerate(zip(levels, _tops(levels))))):
        nodes = top.join(above, "tree")
        if parents is not None:
            width = ARITY ** (k + 2)
            parent = parents.select("tree", F.col("bucket").alias("above"), F.col("low").alias("from"), F.col("high").alias("to"), F.col("children").alias("all"), "roots", "siblings")
            inner = level.where(F.col("total") > ARITY ** (k + 1)).withColumn("above", F.floor(F.col("low") / width))
            held = inner.join(parent, ["tree", "above"]).where("from <= low and high <= to")
            nodes = nodes.unionByName(held.select(*level.columns, "roots", F.concat(_beside(F.col("all"), F.col("low"), F.col("high")), "siblings").alias("siblings")))
        parents = nodes
    leaves = parents.select("tree", "total", "children", "roots", "siblings", F.explode("children").alias("leaf"))
    own = F.when(F.col("total") == 1, F.col("siblings")).otherwise(F.concat(_beside(F.col("children"), F.col("leaf.low"), F.col("leaf.high")), "siblings"))
    return leaves.select("tree", "leaf.digest", "leaf.row", "roots", own.alias("siblings"))


def with_proofs(records: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``records`` and ``subroot`` (of the record's group), ``root`` and ``siblings``, which replace columns of these names.

    ``digest`` names a column with each record's digest. Groups, and records within a group, are in ascending order.
    """
    checkpoint_dir(records.sparkSession)
    # The mark keeps null groups apart from empty names, and before them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels = _levels(_ranked(records.select(tree.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct("*").alias("row"))))
    subroots = reduce(DataFrame.union, [x.select("tree", "digest") for x in _tops(levels)])
    outer = _levels(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree").alias("row"))))
    root = reduce(DataFrame.union, [x.select("tree", F.array("digest").alias("roots"), F.array().cast(_SIBLINGS).alias("siblings")) for x in _tops(outer)])
    groups = _handed_down(outer, root).select(F.col("row.tree").alias("tree"), F.concat(F.array("digest"), "roots").alias("roots"), "siblings").checkpoint()
    kept = [F.col("row")[c].alias(c) for c in records.columns if c not in ("subroot", "root", "siblings")]
    return _handed_down(levels, groups).select(*kept, F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "siblings")


def folded_root(digest: str | Column, siblings: str | Column = "siblings") -> Column:
    """The root that a record with this ``digest`` and these ``siblings`` leads to."""
    return F.aggregate(siblings, F.col(digest) if isinstance(digest, str) else digest, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def proof_digest(siblings: str | Column = "siblings") -> Column:
    """SHA-256 over all digests of a proof, level by level, left to right."""
    return F.sha2(_joined(F.transform(siblings, lambda x: F.concat(x["left"], x["right"]))), 256)
