"""Connected components of a graph represented as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from hearthmart.operators.joins import lookup_join
from hearthmart.workspace import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted from the result.

    ``edge_list`` has two node columns, the larger node first. In each iteration a node's parent is
    its smallest neighbour. The edge to the parent is rewired to the grandparent, and every other
    edge to the parents of its endpoints (Liu and Tarjan 2019). The edge count never grows, path
    lengths halve, and no adjacency list is collected in a single task. Each iteration is
    materialised to truncate lineage.
    """
    edges = store(edge_list.toDF("high", "low").distinct(), "links")
    while True:
        rewired = store(_rewire_edges(edges), "links")
        edges = rewired.drop("moved")
        if rewired.filter("moved").isEmpty():
            return edges.toDF("node", "component")


def _rewire_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = lookup_join(edges, parents.toDF("high", "high_parent"), ["high"], "inner")
    joined = lookup_join(joined, parents.toDF("low", "low_parent"), ["low"])
    is_parent_edge = col("low") == col("high_parent")
    src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    dst = coalesce("low_parent", "low")
    rewired = joined.filter(src != dst).select(
        greatest(src, dst).alias("high"),
        least(src, dst).alias("low"),
        (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
