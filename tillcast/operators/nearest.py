"""Exact 2D k-nearest-neighbour search without a cross join.

Targets are aggregated into a hierarchical grid of square cells. Each query descends from the
coarsest level, pruning cells that cannot contain one of its nearest targets. This leaves only a
few cells per level, regardless of group size or how the points are clustered.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    sqrt,
    struct,
    when,
)

from tillcast.operators.skew import hash_repartition
from tillcast.storage.workspace import as_table

# Targets in the same cell of this width (about 2e-10) are treated as equidistant from any query.
_RESOLUTION = 2.0**-32
# Each level splits a cell four ways per axis, until it holds at most _LEAF_SIZE targets.
_BITS_PER_LEVEL = 2
_LEAF_SIZE = 48


def nearest_neighbours(
    queries_df: DataFrame, targets_df: DataFrame, count: int
) -> DataFrame:
    """Find the `count` nearest targets to each query within its group, by Euclidean distance.

    Both inputs have a unique `id`, a `group`, and coordinates `x` and `y` below 1e9 in magnitude.
    The result has `id`, a 1-based `rank`, the target row as a `neighbour` struct, and `distance`.
    """
    quantized_df = targets_df.withColumns(
        {f"g{a}": floor(col(a) / _RESOLUTION) for a in "xy"}
    )
    # At most `count` targets at the same grid position can be selected, so drop the rest.
    position_window = Window.partitionBy("group", "gx", "gy").orderBy("id")
    points_df = as_table(
        quantized_df.withColumn("place", row_number().over(position_window)).filter(
            col("place") <= count
        )
    )

    frontier_df = hash_repartition(queries_df, "id").withColumn("cell", _cell(None))
    parent_level = None
    for level in _choose_grid_levels(points_df):
        frontier_df = _prune_boxes(
            frontier_df.join(
                _bounding_boxes(points_df, level, parent_level), ["group", "cell"]
            ),
            count,
        )
        parent_level = level

    leaves_df = points_df.select(
        "group",
        _cell(parent_level).alias("cell"),
        struct(*targets_df.columns).alias("neighbour"),
    )
    rank_window = Window.partitionBy("id").orderBy("distance", "neighbour.id")
    return (
        frontier_df.join(leaves_df, ["group", "cell"])
        .withColumn(
            "distance", _euclidean_norm(*(col(a) - col(f"neighbour.{a}") for a in "xy"))
        )
        .select(
            "id", row_number().over(rank_window).alias("rank"), "neighbour", "distance"
        )
        .filter(col("rank") <= count)
    )


def _cell(level: int | None) -> Column:
    """Return a target's cell ID by dropping the lowest `level` grid bits. None is the root cell."""
    if level is None:
        return lit(0)
    return array(shiftright("gx", level), shiftright("gy", level))


def _choose_grid_levels(points_df: DataFrame) -> list[int]:
    """Choose levels from about the data's extent down to where no cell exceeds `_LEAF_SIZE`."""
    extents = (F.max(axis) - F.min(axis) for axis in ("gx", "gy"))
    max_extent = points_df.agg(greatest(*extents)).first()[0] or 0
    levels = [max(max_extent.bit_length() - _BITS_PER_LEVEL, 0)]
    while levels[-1] > 0:
        max_occupancy = (
            points_df.groupBy("group", _cell(levels[-1]))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if max_occupancy <= _LEAF_SIZE:
            break
        # Even uniformly distributed points need this many more levels, so skip counting at those.
        extra_levels = math.ceil(
            math.log(max_occupancy / _LEAF_SIZE, 4**_BITS_PER_LEVEL)
        )
        for _ in range(extra_levels):
            levels.append(max(levels[-1] - _BITS_PER_LEVEL, 0))
    return levels


def _bounding_boxes(
    points_df: DataFrame, level: int, parent_level: int | None
) -> DataFrame:
    """Compute the count and bounding box of the targets in each `subcell` of each `cell`."""
    return points_df.groupBy(
        "group", _cell(parent_level).alias("cell"), _cell(level).alias("subcell")
    ).agg(
        F.count("*").alias("targets"),
        *(F.min(axis).alias(f"low_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"high_{axis}") for axis in "xy"),
    )


def _prune_boxes(boxes_df: DataFrame, count: int) -> DataFrame:
    """Drop boxes that lie entirely outside a radius known to contain `count` targets."""
    offsets = [(col(f"low_{a}") - col(a), col(a) - col(f"high_{a}")) for a in "xy"]
    min_distance = _euclidean_norm(
        *(greatest(below, above, lit(0.0)) for below, above in offsets)
    )
    max_distance = _euclidean_norm(*(least(below, above) for below, above in offsets))
    query_window = Window.partitionBy("id")
    candidate_radius = when(col("enclosed") >= count, col("farthest"))
    return (
        boxes_df.withColumns({"nearest": min_distance, "farthest": max_distance})
        .withColumn("enclosed", F.sum("targets").over(query_window.orderBy("farthest")))
        .withColumn("radius", F.min(candidate_radius).over(query_window))
        .filter(col("radius").isNull() | (col("nearest") <= col("radius")))
        .select("id", "group", "x", "y", col("subcell").alias("cell"))
    )


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)
