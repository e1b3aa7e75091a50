"""Joint price optimisation across all items, subject to a minimum sales volume.

This is a multiple-choice knapsack problem. Each item starts at its most profitable price, and volume
is recovered greedily in order of lowest profit loss per unit, along each item's upper concave hull
of profit against units. That solves the linear relaxation, so rounding up the last increment loses
at most one item's profit range (Sinha and Zoltners, 1979).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillcast.operators.asof import get_latest_per_key
from tillcast.operators.running import global_running_totals
from tillcast.pricing.formula import formula_price_sweep
from tillcast.pricing.sweep import OUTCOME_COLUMNS
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Source

_CHOICE_COLUMNS = ("step", *OUTCOME_COLUMNS)


def volume_constrained_prices(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    keep_percent: int = 90,
) -> DataFrame:
    """Select prices for the listed items to maximise total profit, subject to a volume floor.

    Total unit sales under the demand formula stay at or above `keep_percent` of current sales.
    """
    return optimise_with_volume_floor(
        formula_price_sweep(spark, source, run_day=run_day), keep_percent
    )


def optimise_with_volume_floor(sweep: DataFrame, keep_percent: int) -> DataFrame:
    """Select one sweep row per item, retaining at least `keep_percent` of total units at step 0."""
    if not 0 <= keep_percent <= 100:
        raise ValueError(f"keep_percent must be from 0 to 100, got {keep_percent}")
    increments = global_running_totals(
        _hull_increments(sweep),
        ["cost", "item_id", "predicted_sales"],
        ["gained", "owed"],
    )
    is_below_floor = 100 * col("gained_before") < keep_percent * col("owed_total")
    selected_df = increments.filter((col("cost") <= 0) | is_below_floor)
    columns = ["item_id", *_CHOICE_COLUMNS, "current_sales"]
    return get_latest_per_key(
        selected_df.select(columns), ["item_id"], ["predicted_sales"]
    ).select(columns)


def _hull_increments(sweep: DataFrame) -> DataFrame:
    """Return each item's hull points by ascending units, with units `gained` and `cost` per unit.

    The first point has a cost of -inf, so it is always selected. It stores the item's current unit
    sales in `owed`.
    """
    negated_profit = (-col("profit")).alias("loss")
    point = struct("predicted_sales", negated_profit, "step", "web_price", "profit")
    items = sweep.groupBy("item_id").agg(
        # The collected list is bounded: one entry per price step.
        sort_array(collect_list(point)).alias("points"),
        min_by("predicted_sales", "step").alias("current_sales"),
    )
    initial_hull = array(col("points")[0].withField("cost", lit(float("-inf"))))
    position = col("place")
    previous_units = zeroifnull(get("hull.predicted_sales", position - 1))
    return (
        items.withColumn("hull", aggregate("points", initial_hull, _extend_hull))
        .select(
            "item_id",
            "current_sales",
            "hull",
            posexplode("hull").alias("place", "point"),
        )
        .select(
            "item_id",
            "current_sales",
            *(f"point.{name}" for name in (*_CHOICE_COLUMNS, "cost")),
            (col("point.predicted_sales") - previous_units).alias("gained"),
            when(position == 0, col("current_sales")).otherwise(0).alias("owed"),
        )
    )


def _extend_hull(hull: Column, point: Column) -> Column:
    """Append `point` if it adds units, dropping hull points that would violate concavity."""

    def marginal_cost_from(vertex: Column) -> Column:
        units_gained = point["predicted_sales"] - vertex["predicted_sales"]
        return (vertex["profit"] - point["profit"]) / units_gained

    pruned_hull = F.filter(
        hull, lambda vertex: vertex["cost"] < marginal_cost_from(vertex)
    )
    extended_hull = array_append(
        pruned_hull,
        point.withField("cost", marginal_cost_from(element_at(pruned_hull, -1))),
    )
    adds_units = point["predicted_sales"] > element_at(hull, -1)["predicted_sales"]
    return when(adds_units, extended_hull).otherwise(hull)
