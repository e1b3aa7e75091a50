"""Units sold on each snapshot date and in the nested trailing windows before it."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, when

from tillcast.features.catalog import get_item_skus, sellable_items
from tillcast.functions.dates import closed_window_dates, is_midnight, within_days
from tillcast.operators.skew import hash_repartition
from tillcast.snapshots import (
    DEFAULT_RUN_DAY,
    HISTORY_OFFSETS,
    TRAILING_WINDOWS,
    Snapshots,
)
from tillcast.sources.tables import Source, Sources, open_sources

# Order action code for a sale; reservations, shipments and cancellations have other codes.
SALE_ACTION_CODE = 179832750000

TRAILING_SALES_COLUMNS = tuple(f"sales_{window}" for window in TRAILING_WINDOWS)
SALES_COLUMNS = ("sales", *TRAILING_SALES_COLUMNS)


def sale_events(orders_df: DataFrame) -> DataFrame:
    return orders_df.filter(col("action_code") == SALE_ACTION_CODE)


def sum_units_by_item(orders_df: DataFrame) -> DataFrame:
    """Sum net `units` sold per item over all the given order events."""
    return sale_events(orders_df).groupBy("item_id").agg(F.sum("qty").alias("units"))


def sum_units_by_sku(sources: Sources) -> DataFrame:
    """Sum all-time net `units` sold per SKU, sellable or not, keeping only positive totals."""
    return (
        sum_units_by_item(sources["order_event"])
        .join(get_item_skus(sources), "item_id")
        .groupBy("sku")
        .agg(F.sum("units").alias("units"))
        .filter(col("units") > 0)
    )


def sum_units_by_item_day(orders_df: DataFrame, first: date, last: date) -> DataFrame:
    """Sum net `units` sold per item and calendar day (`snapshot_date`) from `first` to `last`."""
    event_time = col("event_time")
    return (
        sale_events(orders_df)
        .filter(within_days(event_time, first, last))
        .groupBy("item_id", event_time.cast("date").alias("snapshot_date"))
        .agg(F.sum("qty").alias("units"))
    )


def build_sales_features(
    orders_df: DataFrame,
    items_df: DataFrame,
    snapshots: Snapshots,
    columns: Sequence[str] = SALES_COLUMNS,
) -> DataFrame:
    """Aggregate all requested sales windows for all dates in one scan of the orders.

    A date and SKU get a row if any window contains a sale; an empty window is null. Orders are
    pre-aggregated to one row per item and day. Units sold at midnight are tracked separately,
    because a closed window also includes the midnight that ends its last day.
    """
    trailing_lags = {
        f"sales_{window}": lags for window, lags in snapshots.trailing_lags.items()
    }
    window_lags = {
        name: (0, 0) if name == "sales" else trailing_lags[name] for name in columns
    }
    min_lag = min(lower for lower, _ in window_lags.values())
    max_lag = max(upper for _, upper in window_lags.values())

    event_time = col("event_time")
    is_double_counted = is_midnight(event_time) & lit(snapshots.closed_days)
    first = snapshots.first - timedelta(max_lag)
    last = snapshots.last - timedelta(min_lag)
    daily_df = (
        sale_events(orders_df)
        .filter(within_days(event_time, first, last, snapshots.closed_days))
        .groupBy("item_id", event_time.cast("date").alias("day"))
        .agg(
            F.sum("qty").alias("units"),
            F.sum(when(is_double_counted, col("qty"))).alias("midnight_units"),
            F.max(is_double_counted).alias("sold_at_midnight"),
        )
    )
    exploded_df = snapshots.on_dates_between(
        hash_repartition(daily_df, "item_id").join(
            items_df.select("item_id", "sku"), "item_id"
        ),
        date_add("day", min_lag - 1),
        date_add("day", max_lag),
    )

    lag = datediff("snapshot_date", "day")
    conditions, aggregations = [], []
    for name, (lower, upper) in window_lags.items():
        in_window = lag.between(lower, upper)
        at_window_end = (lag == lower - 1) & col("sold_at_midnight")
        conditions.append(in_window | at_window_end)
        units = when(in_window, col("units")).when(at_window_end, col("midnight_units"))
        aggregations.append(F.sum(units).alias(name))
    return (
        exploded_df.filter(reduce(or_, conditions))
        .groupBy("snapshot_date", "sku")
        .agg(*aggregations)
    )


def daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the units sold per sellable SKU and day, which is the demand model's target.

    A day includes both midnight boundaries, so a sale at exactly midnight counts for two dates.
    Product returns are negative quantities, and rows are not deduplicated.
    """
    sources = open_sources(spark, source)
    return (
        sale_events(sources["order_event"])
        .withColumn("snapshot_date", explode(closed_window_dates(col("event_time"))))
        .groupBy("snapshot_date", "item_id")
        .agg(F.sum("qty").alias("units"))
        .join(sellable_items(sources), "item_id")
        .groupBy("snapshot_date", "sku")
        .agg(F.sum("units").alias("sales"))
    )


def trailing_sales(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 7,
) -> DataFrame:
    """Sum each sellable SKU's units over the N, 2N, 3N and 4N days before each snapshot date.

    The windows are nested and all end at 00:00 on the day before the snapshot date.
    """
    sources = open_sources(spark, source)
    snapshots = Snapshots(run_day, offsets, span)
    return build_sales_features(
        sources["order_event"],
        sellable_items(sources),
        snapshots,
        TRAILING_SALES_COLUMNS,
    )
