"""Cross-price elasticity of demand between a SKU and its co-viewed substitutes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, datediff, log, log1p, var_pop

from tillcast.features.panel import PANEL_KEY, Panel
from tillcast.operators.daily_grid import join_spans, explode_spans
from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.reports.substitutes import co_viewed_substitutes
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS
from tillcast.sources.tables import Source
from tillcast.storage.workspace import as_table

# Ridge penalty on both slopes, equivalent to one day where a 10% price change had no effect.
PRIOR_VARIATION = 0.1**2


def substitute_cross_elasticity(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    substitutes: int = 10,
) -> DataFrame:
    """Estimate each SKU's own-price and cross-price elasticity.

    Fits a ridge regression of ln(1 + units) on the SKU's log price and a price index of its
    `co_viewed_substitutes`: the similarity-weighted average of their mean-centred log prices.
    A positive `cross_elasticity` means demand rises with substitute prices. Only days with no net
    returns and with a price for both the SKU and at least one substitute are included.
    """
    panel = Panel(spark, source, run_day, days)
    spans_df = as_table(panel.price_spans().filter(col("web_price") > 0))
    pairs_df = co_viewed_substitutes(spark, panel.sources, count=substitutes)
    grid_df = panel.grid(
        panel.units(), _substitute_price_index(as_table(pairs_df), spans_df, panel)
    )
    observations_df = (
        join_spans(grid_df, spans_df, "sku")
        .filter(col("units") >= 0)
        .dropna(subset=["web_price", "index"])
    )

    log_price = log("web_price")
    index = col("index")
    log_units = log1p("units")
    count = F.count("*")
    sxx_own, sxx_index = (
        count * var_pop(x) + PRIOR_VARIATION for x in (log_price, index)
    )
    sxy_own, sxy_index = (count * covar_pop(x, log_units) for x in (log_price, index))
    sxx_cross = count * covar_pop(log_price, index)
    determinant = sxx_own * sxx_index - sxx_cross * sxx_cross
    return observations_df.groupBy("sku").agg(
        count.alias("day_count"),
        ((sxy_own * sxx_index - sxy_index * sxx_cross) / determinant).alias(
            "own_elasticity"
        ),
        ((sxy_index * sxx_own - sxy_own * sxx_cross) / determinant).alias(
            "cross_elasticity"
        ),
    )


def _substitute_price_index(
    pairs_df: DataFrame, spans_df: DataFrame, panel: Panel
) -> DataFrame:
    """Compute the daily price index, mean-centred so a newly priced substitute causes no jump."""
    span_days = datediff("last_date", "first_date") + 1
    log_price = log("web_price")
    mean_prices_df = spans_df.groupBy("sku").agg(
        (F.sum(log_price * span_days) / F.sum(span_days)).alias("usual")
    )
    substitute_prices_df = spans_df.join(mean_prices_df, "sku").withColumnRenamed(
        "sku", "substitute_sku"
    )
    pair_prices_df = hash_repartition(
        salted_join(pairs_df, substitute_prices_df, ["substitute_sku"]), "sku"
    )
    index = F.sum((log_price - col("usual")) * col("similarity")) / F.sum("similarity")
    return (
        explode_spans(pair_prices_df, panel.snapshots)
        .groupBy(PANEL_KEY)
        .agg(index.alias("index"))
    )
