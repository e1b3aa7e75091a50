"""Baseline forecasts that use only a SKU's own sales history, for benchmarking trained models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    count,
    datediff,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    zeroifnull,
)

from tillcast.datasets.imputation import impute_target
from tillcast.features.catalog import sellable_items
from tillcast.features.matrix import build_feature_matrix
from tillcast.features.panel import Panel
from tillcast.features.registry import MULTI_VALUED_FEATURES, TARGET
from tillcast.features.sales import build_sales_features
from tillcast.models.errors import mean_absolute_error, with_segment
from tillcast.operators.skew import hash_repartition
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS, HISTORY_OFFSETS, Snapshots
from tillcast.sources.tables import Source, open_sources

SMOOTHING_WEIGHTS = [tenths / 10 for tenths in range(1, 10)]

# Smoothing weights whose errors are within this tolerance are treated as tied.
ERROR_TOLERANCE = 1e-9


def recent_average(span: int) -> Column:
    """Return mean daily sales over the longest trailing window."""
    return zeroifnull("sales_4n") / (4 * span)


def naive_segment_mae(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Compute the moving-average forecast's daily MAE and bias for selling and non-selling SKUs.

    As with the random forest, metrics are over feature rows, so SKUs with more rows weigh more.
    """
    features = [TARGET, "sales_4n", *MULTI_VALUED_FEATURES]
    features_df = impute_target(
        build_feature_matrix(spark, source, Snapshots(run_day, offsets, span), features)
    )
    return (
        with_segment(features_df)
        .groupBy("snapshot_date", "segment")
        .agg(
            count("*").alias("row_count"),
            mean_absolute_error(recent_average(span)).alias("mae"),
            avg(recent_average(span) - col(TARGET)).alias("bias"),
        )
    )


def naive_sku_mae(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Compute the moving-average forecast's error per SKU to identify hard-to-predict SKUs."""
    sources = open_sources(spark, source)
    snapshots = Snapshots(run_day, offsets, span)
    items_df = sellable_items(sources)
    # Dates missing here have zero sales and a zero forecast, so they contribute no error.
    sales_df = build_sales_features(
        sources["order_event"], items_df, snapshots, [TARGET, "sales_4n"]
    )
    abs_error = F.abs(recent_average(span) - zeroifnull(TARGET))
    errors_df = sales_df.groupBy("sku").agg(
        F.sum(TARGET).alias("total_sales"),
        (F.sum(abs_error) / len(snapshots.offsets)).alias("mae"),
        F.max(abs_error).alias("max_error"),
    )
    return items_df.select("sku").distinct().join(errors_df, "sku", "left").fillna(0)


def smoothed_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast each SKU's demand for the run day by exponential smoothing.

    Each SKU uses the alpha (0.1 to 0.9) with the lowest historical MAE. Ties go to the smallest.
    """
    if days < 2:
        raise ValueError("smoothing needs at least two days to compare weights on")
    panel = Panel(spark, source, run_day, days)
    day_idx = datediff("snapshot_date", lit(panel.snapshots.first))
    # collect_list is bounded: each SKU has at most one entry per day.
    units_by_day = map_from_entries(collect_list(struct(day_idx, "units")))
    daily_units = transform(
        lit(list(range(days))), lambda day: zeroifnull(col("sold")[day])
    )
    fits = transform(
        lit(SMOOTHING_WEIGHTS),
        lambda alpha: _exponential_smoothing(col("daily"), alpha),
    )
    mae_threshold = array_min("fits.mae") + ERROR_TOLERANCE
    best_fit_df = (
        hash_repartition(panel.units(), "sku")
        .groupBy("sku")
        .agg(units_by_day.alias("sold"))
        .withColumn("daily", daily_units)
        .withColumn("fits", fits)
        .select(
            "sku",
            F.filter("fits", lambda fit: fit["mae"] <= mae_threshold)[0].alias("best"),
        )
        .select("sku", "best.*")
    )
    no_sales_defaults = {"alpha": SMOOTHING_WEIGHTS[0], "mae": 0.0, "forecast": 0.0}
    return (
        panel.skus()
        .select("sku")
        .join(best_fit_df, "sku", "left")
        .fillna(no_sales_defaults)
    )


def _exponential_smoothing(series: Column, alpha: Column) -> Column:
    """Smooth a series and return a struct of `alpha`, one-day-ahead `mae` and final `forecast`."""
    num_steps = size(series) - 1

    def make_state(level: Column, error: Column) -> Column:
        return struct(level.alias("level"), error.alias("error"))

    def update_state(acc: Column, units: Column) -> Column:
        level = acc["level"]
        return make_state(
            alpha * units + (1 - alpha) * level, acc["error"] + F.abs(units - level)
        )

    def finish(acc: Column) -> Column:
        mae = acc["error"] / num_steps
        return struct(
            alpha.alias("alpha"), mae.alias("mae"), acc["level"].alias("forecast")
        )

    initial_state = make_state(series[0].cast("double"), lit(0.0))
    return aggregate(F.slice(series, 2, num_steps), initial_state, update_state, finish)
