"""Graph algorithms that converge in a logarithmic number of iterations, even on long paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillcast.operators.skew import salted_join
from tillcast.storage.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves get no row.

    `edges_df` has the columns `node` and `neighbour`. Implements the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and no node's neighbours are collected in a single task.
    """
    current_df = materialize(
        edges_df.filter(col("node") != col("neighbour"))
        .select(
            greatest("node", "neighbour").alias("node"),
            least("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(current_df):
        current_df = materialize(_small_star(materialize(_large_star(current_df))))
    return current_df.withColumnRenamed("neighbour", "root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        least(F.min("neighbour"), col("node")).alias("lowest"),
        count("*").alias("degree"),
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.selectExpr("neighbour AS node", "node AS neighbour")
    min_neighbours_df = _min_neighbours(edges_df.unionByName(reversed_df))
    joined_df = salted_join(reversed_df, min_neighbours_df, ["node"], size="degree")
    return joined_df.selectExpr("neighbour AS node", "lowest AS neighbour").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = salted_join(
        edges_df, _min_neighbours(edges_df), ["node"], size="degree"
    )
    node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    return joined_df.select(
        node.alias("node"), col("lowest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, links_down)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("links_down").alias("links_down"), count("*").alias("degree")
    )
    return degrees_df.filter(col("links_down") & (col("degree") > 1)).isEmpty()


def ancestor_closure(parents_df: DataFrame) -> DataFrame:
    """Return the transitive closure of `parent`: each `node` with itself and every `ancestor`.

    A parent that is not a node ends the path, and cycles are traversed once. Pointer jumping
    doubles the path length covered in each iteration.
    """
    jumps_df = parents_df.selectExpr("node", "parent AS via")
    closure_df = parents_df.selectExpr("node", "node AS ancestor")
    row_count = closure_df.count()
    while True:
        reachable_df = jumps_df.join(
            closure_df.withColumnRenamed("node", "via"), "via"
        ).drop("via")
        closure_df = materialize(closure_df.unionByName(reachable_df).distinct())
        previous_count = row_count
        row_count = closure_df.count()
        if row_count == previous_count:
            return closure_df
        next_jumps_df = jumps_df.selectExpr("node AS via", "via AS beyond")
        jumps_df = materialize(
            jumps_df.join(next_jumps_df, "via").selectExpr("node", "beyond AS via")
        )
