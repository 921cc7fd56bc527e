"""Connected components of records linked in pairs or through shared values.

A value held by many records (an email, a phone) links each of them to the least
record that holds it: one link per record, never all pairs. Each round then
applies two steps to the links, both plain aggregations and joins:

    large star: link every greater neighbour of a record to its least neighbour
    small star: link a record and its lesser neighbours to the least of them

Chains shorten by a factor each round, so the number of rounds grows with the
logarithm of the longest chain and needs no limit. Partial aggregation and
adaptive skew joins spread a record with very many links. Each round's links go
to reliable storage, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links have ``a`` greater than ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    lesser = links.join(least, "a").where("b <> least").select("b", "least")
    return lesser.union(least).toDF("a", "b").distinct()


def components_of_links(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (its first two columns); component is the least node reachable."""
    checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before, links = state, _small_star(_large_star(links)).checkpoint()
    roots = links.select("b", "b").distinct()
    return links.union(roots).toDF("node", "component")


def connected_components(nodes: DataFrame, memberships: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """(node_col, component) for every node; component is the least node id it is connected to."""
    members = memberships.select(F.col(node_col).alias("a"), F.col(link_col).alias("link")).where(F.col("link").isNotNull())
    first = members.groupBy("link").agg(F.min("a").alias("b"))
    found = components_of_links(members.join(first, "link").select("a", "b"))
    return (nodes.select(node_col).distinct().join(found.withColumnRenamed("node", node_col), node_col, "left")
            .withColumn("component", F.coalesce("component", node_col)))
