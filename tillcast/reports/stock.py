"""Stockout risk and reorder quantities based on lead-time demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    element_at,
    greatest,
    lit,
    sort_array,
)

from tillcast.features.catalog import free_stock
from tillcast.features.panel import Panel
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS
from tillcast.sources.tables import Source


def stockout_risk(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    lead_days: int = 7,
    service_level: float = 0.95,
) -> DataFrame:
    """Estimate the lead-time stockout probability and order quantity for each sellable SKU.

    Each rolling window of `lead_days` is one scenario, which preserves bulk orders and weekly
    seasonality. `stockout_share` is the fraction of scenarios whose demand exceeds current free
    stock, and `reorder_point` is the `service_level` quantile of scenario demand.
    """
    if not 1 <= lead_days <= days:
        raise ValueError(
            f"the lead time must be from 1 to {days} days, got {lead_days}"
        )
    panel = Panel(spark, source, run_day, days)
    lead_window = (
        Window.partitionBy("sku").orderBy("snapshot_date").rowsBetween(0, lead_days - 1)
    )
    demand = col("demand")
    stock = col("free_stock")
    rank = greatest(ceil(F.round(service_level * count("*"), 9)), lit(1)).cast("int")
    reorder_point = element_at(sort_array(collect_list(demand)), rank)
    return (
        panel.grid(panel.units())
        .withColumn("demand", greatest(F.sum("units").over(lead_window), lit(0)))
        .filter(date_add("snapshot_date", lead_days) <= run_day)
        .join(free_stock(panel.sources), "sku")
        .groupBy("sku", stock)
        .agg(
            avg(demand).alias("mean_demand"),
            avg((demand > stock).cast("int")).alias("stockout_share"),
            reorder_point.alias("reorder_point"),
            greatest(reorder_point - stock, lit(0)).alias("order_qty"),
        )
    )
