"""Connected components of a graph given as a table of links, and roots of trees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.names import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns a, b); root is the smallest node reachable.

    Alternates two steps that keep the components: hang larger neighbours on a node's smallest
    neighbour, then hang smaller neighbours there too. The graph becomes a set of stars after
    a number of passes that grows with the logarithm of its size. Each pass is a group-by
    with partial sums and a join whose skewed keys Spark can split, and is written to the
    shared folder, so no pass repeats the ones before it. Links from a node to itself and
    null ends are ignored.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u <> v").distinct()
        edges = written(small, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if now == mark:
            break
        mark = now
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def tree_roots(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns node, up), a table of trees.

    Each node has one row and ``up`` leads to no circle. Every pass doubles the distance that a
    node has climbed, and nodes at their root take no further part, so a tree of depth d takes
    about log2(d) passes over ever fewer rows.
    """
    parents = links.select(F.col("node").alias("up"), F.lit(True).alias("has_up"))
    moved = written(links.join(parents, "up", "left").select("node", "up", F.col("has_up").isNull().alias("done")), "roots")
    tables = []
    while True:
        tables.append(moved.where("done"))
        climbing = moved.where("not done")
        if climbing.isEmpty():
            return reduce(DataFrame.unionByName, tables).select("node", F.col("up").alias("root"))
        above = reduce(DataFrame.unionByName, tables, climbing).select(
            F.col("node").alias("up"), F.col("up").alias("next"), "done")
        moved = written(climbing.select("node", "up").join(above, "up").select(
            "node", F.col("next").alias("up"), "done"), "roots")
