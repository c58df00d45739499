"""Connected components of a graph given as pairs, in few passes over the pairs.

Alternates two steps until nothing changes: every node's larger neighbours are
tied to its smallest neighbour, then its smaller ones are.  The number of
rounds grows with the logarithm of the longest chain.  Each step groups pairs
for a minimum only, which combines before the shuffle, and joins it back, so a
very large component never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.stages import write_stage


def component_labels(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) for each node of `pairs`; component is the
    smallest node reachable.  Pairs with a null side, and pairs of a node with
    itself, are ignored."""
    spark = pairs.sparkSession
    edges = write_stage(spark, pairs.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component_edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct())
        edges = write_stage(spark, small, "component_edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(edges: DataFrame, group: Sequence[str], left: str, right: str,
                         label: str = "component") -> DataFrame:
    """Label every left node with the smallest left id of its component.

    Edges join left nodes (e.g. memos) with right nodes (e.g. returns).
    `group` columns partition the graph (components never cross them);
    returns one row per distinct (group, left) with column `label`.
    """
    def node(side: int, column: str) -> F.Column:
        return F.struct(*group, F.lit(side).alias("side"), F.col(column).alias("id"))

    labels = component_labels(edges.select(node(0, left).alias("a"), node(1, right).alias("b")), "a", "b")
    return labels.where("node.side = 0").select(
        *(F.col(f"node.{g}").alias(g) for g in group), F.col("node.id").alias(left), F.col("component.id").alias(label))


def component_sizes(edges: DataFrame, labels: DataFrame, group: Sequence[str], left: str,
                    right: str, label: str = "component") -> DataFrame:
    """Per component: distinct left nodes and distinct right nodes."""
    g = list(group)
    lefts = labels.groupBy(*g, label).agg(F.count(F.lit(1)).alias(f"{left}_count"))
    rights = (edges.select(*g, left, right).join(labels, g + [left])
              .select(*g, label, right).distinct()
              .groupBy(*g, label).agg(F.count(F.lit(1)).alias(f"{right}_count")))
    return lefts.join(rights, g + [label])
