"""Link clusters: connected components of entities that share a link value.

Entities (clients, deals) are linked when two of them carry the same link value (a
tax number, an agreement, an account). Each link value first becomes a star: every
entity holding it is joined to the smallest such entity, which needs one aggregation
per value instead of all pairs within it. The stars are then merged transitively
with the alternating *large-star* / *small-star* rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in a logarithmic
number of rounds. Every round is checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.sources.tables import materialize


def star_edges(memberships: DataFrame, entity: str, link: str) -> DataFrame:
    """Edges ``(src, dst)`` joining each entity holding a link value to its smallest holder."""
    pairs = memberships.select(F.col(entity).alias("__e"), F.col(link).alias("__l")).filter(
        F.col("__e").isNotNull() & F.col("__l").isNotNull()
    ).distinct()
    hubs = pairs.groupBy("__l").agg(F.min("__e").alias("__hub"))
    return (
        pairs.join(hubs, "__l", "inner")
        .filter(F.col("__e") != F.col("__hub"))
        .select(F.col("__e").alias("src"), F.col("__hub").alias("dst"))
    )


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as ``(hi, lo)`` with ``hi > lo``, without self-loops or repeats."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("__m")).select("u", F.least("u", "__m").alias("m"))
    return _oriented(both.filter(F.col("v") > F.col("u")).join(smallest, "u", "inner").select(F.col("v").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    to_min = edges.join(smallest, "hi", "inner").select(F.col("lo").alias("src"), F.col("m").alias("dst"))
    self_to_min = smallest.select(F.col("hi").alias("src"), F.col("m").alias("dst"))
    return _oriented(to_min.unionByName(self_to_min))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre: no node is both, no leaf has two edges.

    Edges always point from the larger node to the smaller, so each centre is then the
    smallest node of its component and the labelling is final. One aggregation.
    """
    roles = edges.select(F.col("hi").alias("__n"), F.lit(1).alias("__h"), F.lit(0).alias("__l")).unionByName(
        edges.select(F.col("lo").alias("__n"), F.lit(0).alias("__h"), F.lit(1).alias("__l"))
    )
    per_node = roles.groupBy("__n").agg(F.sum("__h").alias("__h"), F.sum("__l").alias("__l"))
    return per_node.filter((F.col("__h") > 1) | ((F.col("__h") > 0) & (F.col("__l") > 0))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``. Returns
    ``(node, component)``. Raises if the rounds do not converge within ``max_rounds``
    rather than returning a partial labelling.
    """
    current = materialize(_oriented(edges))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = materialize(_small_star(_large_star(current)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = (
        current.select(F.col("hi").alias("__n"), F.col("lo").alias("__c"))
        .groupBy("__n")
        .agg(F.min("__c").alias("__c"))
    )
    return (
        nodes.select(F.col(node).alias("__n"))
        .distinct()
        .join(labels, "__n", "left")
        .select(F.col("__n").alias(node), F.coalesce(F.col("__c"), F.col("__n")).alias("component"))
    )


def clusters(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """``(node, cluster_id, cluster_size)``: component label and number of members."""
    labelled = connected_components(nodes, edges, node)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "component", "inner").select(
        node, F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
