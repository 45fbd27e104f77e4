"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.storage import checkpoint_dataframe


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, as_child)")
    node_stats = endpoints.groupBy("id").agg(
        F.max("as_child").alias("is_child"), F.count("*").alias("edges")
    )
    return node_stats.filter("is_child = 1 AND edges > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``component``, the smallest reachable id.

    That smallest id has no row of its own. The number of iterations is logarithmic in the longest path.
    Neighbours are only ever aggregated, and join inputs are checkpointed so that Spark can split skewed keys.
    """
    left, right = pairs.columns
    edges = pairs.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    )
    edges = checkpoint_dataframe(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        grandparents = checkpoint_dataframe(
            _min_parents(edges).withColumnRenamed("node", "parent")
        )
        large_star = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(smallest, parent) AS parent"
        )
        large_star = checkpoint_dataframe(large_star)
        min_parents = checkpoint_dataframe(_min_parents(large_star))
        sibling_edges = (
            large_star.join(min_parents, "node")
            .filter("parent > smallest")
            .select("parent", "smallest")
        )
        edges = checkpoint_dataframe(
            min_parents.union(sibling_edges).toDF("node", "parent").distinct()
        )
    return edges.withColumnRenamed("parent", "component")
