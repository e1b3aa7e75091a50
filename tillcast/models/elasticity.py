"""Price elasticity estimation from daily unit sales and prices."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillcast.features.panel import Panel
from tillcast.functions.prices import is_cheaper
from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS
from tillcast.sources.tables import Source
from tillcast.storage.workspace import as_table

ELASTICITY_LIMIT = 10.0

# Each grid search pass splits a type's bracket into this many intervals. Two passes narrow it from
# 20 to 0.0125, over which the log-likelihood gradient is close enough to linear to interpolate.
_SEARCH_INTERVALS = 40
_SEARCH_PASSES = 2


def sku_price_elasticity(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Fit a linear regression of ln(1 + units) on ln(price) per SKU, including zero-sales days.

    The fit is null if the price is constant. `r_squared` is also null if units are constant.
    """
    x, y = log("web_price"), log1p("units")
    stats_df = (
        _filter_priced_days(Panel(spark, source, run_day, days))
        .groupBy("sku")
        .agg(
            count("*").alias("day_count"),
            is_cheaper(F.min("web_price"), F.max("web_price")).alias("price_moved"),
            (F.min("units") < F.max("units")).alias("units_moved"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            var_pop(x).alias("xx"),
            var_pop(y).alias("yy"),
            covar_pop(x, y).alias("xy"),
        )
    )
    both_vary = col("price_moved") & col("units_moved")
    slope = when(both_vary, try_divide("xy", "xx")).when(col("price_moved"), 0.0)
    return stats_df.select(
        "sku",
        "day_count",
        slope.alias("slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        when(both_vary, slope * try_divide("xy", "yy")).alias("r_squared"),
    )


def type_price_elasticity(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Estimate one elasticity per product type by Poisson regression with SKU fixed effects.

    Daily units are Poisson with mean `level * price^elasticity`. The per-SKU levels have a closed
    form, which leaves a concave profile log-likelihood in the elasticity. A grid search brackets
    its maximum within [-10, 10], possibly at a bound, for all types at once.
    """
    prices = as_table(_aggregate_sku_prices(Panel(spark, source, run_day, days)))
    types_df = prices.groupBy("type_id").agg(
        count("*").alias("sku_count"), F.sum("day_count").alias("day_count")
    )
    brackets_df = types_df.select(
        "type_id",
        lit(-ELASTICITY_LIMIT).alias("low"),
        lit(ELASTICITY_LIMIT).alias("high"),
    )
    for _ in range(_SEARCH_PASSES):
        brackets_df = as_table(_narrow_brackets(brackets_df, prices))
    interpolation_weight = zeroifnull(col("rise") / (col("rise") + col("fall")))
    elasticity = col("low") + interpolation_weight * (col("high") - col("low"))
    return types_df.join(
        brackets_df.select("type_id", elasticity.alias("elasticity")), "type_id"
    )


def _filter_priced_days(panel: Panel) -> DataFrame:
    """Return SKU-days with a positive price and non-negative net units, partitioned by SKU."""
    sku_days_df = panel.with_prices(panel.grid(panel.units()))
    return sku_days_df.filter((col("web_price") > 0) & (col("units") >= 0))


def _aggregate_sku_prices(panel: Panel) -> DataFrame:
    """Aggregate days and units by price into `prices`, for each SKU with sales and a price change.

    Each price is stored as its log ratios to the SKU's minimum and maximum prices.
    """
    sku_window = Window.partitionBy("sku")
    price = col("web_price")
    min_price = F.min(price).over(sku_window)
    max_price = F.max(price).over(sku_window)
    price_stats = struct("days", "units", "over_lowest", "over_highest")
    return (
        _filter_priced_days(panel)
        .groupBy("sku", "web_price")
        .agg(count("*").alias("days"), F.sum("units").alias("units"))
        .select(
            "sku",
            "days",
            "units",
            log(price / min_price).alias("over_lowest"),
            log(price / max_price).alias("over_highest"),
            (
                is_cheaper(min_price, max_price) & (F.sum("units").over(sku_window) > 0)
            ).alias("informative"),
        )
        .filter("informative")
        .groupBy("sku")
        .agg(
            F.sum("days").alias("day_count"), collect_list(price_stats).alias("prices")
        )
        .join(panel.skus(), "sku")
    )


def _narrow_brackets(brackets_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Narrow each type's bracket to the adjacent grid points where the gradient changes sign."""
    candidate = col("tried")
    gradient = col("slope")
    lower_bound = when(gradient > 0, candidate)
    upper_bound = when(gradient <= 0, candidate)
    return (
        hash_repartition(
            salted_join(prices, brackets_df, ["type_id"], deal_by=["sku"]), "sku"
        )
        .select("type_id", "low", "high", "prices")
        .mapInArrow(_partial_gradients, "type_id long, tried double, slope double")
        .groupBy("type_id", "tried")
        .agg(F.sum("slope").alias("slope"))
        .groupBy("type_id")
        .agg(
            coalesce(F.max(lower_bound), F.min(candidate)).alias("low"),
            coalesce(F.min(upper_bound), F.max(candidate)).alias("high"),
            max_by(gradient, lower_bound).alias("rise"),
            min_by(-gradient, upper_bound).alias("fall"),
        )
    )


def _partial_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each SKU batch's contribution to the log-likelihood gradient by type and grid point.

    The gradient is the log price summed over units sold, minus its expected value under the
    candidate elasticity. Prices are relative to the one that maximises `price^elasticity`, which
    prevents overflow and preserves the sign when the gradient is close to 0.
    """
    for batch in batches:
        days, units, log_ratio_to_min, log_ratio_to_max = (
            field.to_numpy() for field in batch["prices"].flatten().flatten()
        )
        sku_idx = np.repeat(
            np.arange(len(batch)), batch["prices"].value_lengths().to_numpy()
        )
        type_ids, first_idx, type_idx = np.unique(
            batch["type_id"].to_numpy(), return_index=True, return_inverse=True
        )
        low = batch["low"].to_numpy()
        high = batch["high"].to_numpy()
        total_units = np.bincount(sku_idx, units)
        for step in range(_SEARCH_INTERVALS + 1):
            candidates = low + step * ((high - low) / _SEARCH_INTERVALS)
            x = np.where(candidates[sku_idx] < 0, log_ratio_to_min, log_ratio_to_max)
            weight = days * np.exp(candidates[sku_idx] * x)
            expected = (
                total_units
                * np.bincount(sku_idx, weight * x)
                / np.bincount(sku_idx, weight)
            )
            gradient = np.bincount(type_idx, np.bincount(sku_idx, units * x) - expected)
            yield pa.record_batch(
                {"type_id": type_ids, "tried": candidates[first_idx], "slope": gradient}
            )
