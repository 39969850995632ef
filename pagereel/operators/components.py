"""Connected components using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given bigint edges (``a``, ``b``) with no self-loops.

    A component's id is one of its node ids. Each iteration merges every node into its minimum-hash neighbour,
    which removes a constant fraction of the nodes regardless of graph diameter. Once no edges remain, the
    mappings are applied in reverse to label the original nodes.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_choose_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract(edges, mapping))

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("into", "component"), "into", "left")
        components = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return materialize(components)


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``into``): the minimum-hash node among itself and its neighbours."""
    min_node = F.least(
        *[
            F.struct(F.xxhash64(c, F.lit(seed)).alias("hash"), F.col(c).alias("node"))
            for c in "ab"
        ]
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("least")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("least.node", "least.hash").alias("into")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the contracted graph's edges. Both joins reshuffle, so AQE can handle skew from high-degree nodes."""
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    non_loops = remapped.filter(F.col("new_a") != F.col("new_b"))
    return non_loops.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
