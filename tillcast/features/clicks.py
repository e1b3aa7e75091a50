"""View and add-to-cart counts per SKU, from the site tracker's clickstream."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, datediff, explode, when

from tillcast.functions.tracker import is_add_to_cart, parse_sku
from tillcast.operators.skew import hash_repartition
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS, Snapshots
from tillcast.sources.tables import Source, open_sources

CLICK_COLUMNS = ("views_qty", "cart_qty")


def with_sku(clicks_df: DataFrame) -> DataFrame:
    """Add a `sku` column parsed from `action_object`, or null if the object is not a SKU."""
    # The generator blocks predicate pushdown, so the text is parsed once, not once per filter.
    return clicks_df.withColumn("sku", explode(array(parse_sku(col("action_object")))))


def filter_sku_clicks(clicks_df: DataFrame) -> DataFrame:
    """Return the click events that reference a SKU, with the parsed `sku` column."""
    return with_sku(clicks_df).filter(col("sku").isNotNull())


def filter_sku_views(clicks_df: DataFrame) -> DataFrame:
    """Return the events from `filter_sku_clicks` that belong to a page view."""
    return filter_sku_clicks(clicks_df.filter(col("page_view_id").isNotNull()))


def aggregate_daily_clicks(clicks_df: DataFrame) -> DataFrame:
    cart_count = F.sum(when(is_add_to_cart(col("action_type")), 1))
    return (
        filter_sku_clicks(clicks_df)
        .groupBy("event_date", "sku")
        .agg(count("page_view_id").alias("views_qty"), cart_count.alias("cart_qty"))
    )


def build_click_features(clicks_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    daily_df = aggregate_daily_clicks(
        clicks_df.filter(snapshots.contains(col("event_date")))
    )
    return daily_df.withColumnRenamed("event_date", "snapshot_date")


def click_feature_matrix(
    spark: SparkSession, source: Source, *, dates: Sequence[date] | None = None
) -> DataFrame:
    """Count views and add-to-cart events per day and SKU, optionally filtered to the given dates.

    Any action within a page view counts as a view. `cart_qty` is null if there are no add-to-cart
    events. SKUs are normalized before grouping and do not have to exist in the catalog.
    """
    clicks_df = open_sources(spark, source)["click_event"]
    if dates is not None:
        clicks_df = clicks_df.filter(col("event_date").isin(list(dates)))
    return aggregate_daily_clicks(clicks_df)


def trailing_click_counts(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 7,
) -> DataFrame:
    """Sum each SKU's views and add-to-cart events over the same four windows as trailing sales."""
    snapshots = Snapshots(run_day, offsets, span)
    min_lag, max_lag = max(snapshots.trailing_lags.values())
    in_lookback = col("event_date").between(
        snapshots.first - timedelta(max_lag), snapshots.last - timedelta(min_lag)
    )
    snapshot_clicks_df = snapshots.on_dates_between(
        hash_repartition(
            aggregate_daily_clicks(
                open_sources(spark, source)["click_event"].filter(in_lookback)
            ),
            "sku",
        ),
        date_add("event_date", min_lag),
        date_add("event_date", max_lag),
    )
    lag = datediff("snapshot_date", "event_date")
    agg_exprs = [
        F.sum(when(lag.between(*lag_bounds), col(column))).alias(f"{prefix}_{window}")
        for prefix, column in zip(("views", "carts"), CLICK_COLUMNS, strict=True)
        for window, lag_bounds in snapshots.trailing_lags.items()
    ]
    return snapshot_clicks_df.groupBy("snapshot_date", "sku").agg(*agg_exprs)
