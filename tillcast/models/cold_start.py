"""Nearest-neighbour demand proxies for cold-start items with no sales history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from tillcast.features.prices import get_prices_as_of
from tillcast.features.sales import sum_units_by_item
from tillcast.operators.nearest import nearest_neighbours
from tillcast.snapshots import DEFAULT_RUN_DAY, YESTERDAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table


def cold_start_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    count: int = 5
) -> DataFrame:
    """For each item with no sales, find its nearest neighbours among same-type items with sales.

    Uses exact Euclidean distance over ln(yesterday's list price) and ln(volume).
    """
    sources = open_sources(spark, source)
    prices_df = get_prices_as_of(
        sources["item_history"], run_day - timedelta(YESTERDAY), ["start_price"]
    )
    items_df = as_table(
        sources["catalog_item"]
        .join(prices_df, "item_id")
        .join(
            sum_units_by_item(sources["order_event"].filter(col("qty") > 0)),
            "item_id",
            "left",
        )
        .filter(col("type_id").isNotNull())
        .filter((col("start_price") > 0) & (col("volume_liter") > 0))
        .select(
            col("item_id").alias("id"),
            col("type_id").alias("group"),
            log("start_price").alias("x"),
            log("volume_liter").alias("y"),
            "units",
        )
    )
    cold_start_df = items_df.filter(col("units").isNull()).drop("units")
    return nearest_neighbours(
        cold_start_df, items_df.dropna(subset=["units"]), count
    ).selectExpr(
        "id AS item_id",
        "rank AS neighbour_rank",
        "neighbour.id AS neighbour_item_id",
        "neighbour.units AS neighbour_units",
        "distance AS neighbour_distance",
    )
