"""Demand and profit predictions at candidate prices from +0% to +100% of the current price."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    explode,
    expr,
    floor,
    lit,
    reverse,
    row_number,
    sequence,
    transform,
)

from tillcast.functions.prices import MONEY_TOLERANCE

# A step is one percent of the current price.
LAST_STEP = 100

OUTCOME_COLUMNS = ("web_price", "predicted_sales", "profit")


class Demand(Protocol):
    """Interface for predicting unit sales, implemented by trained models and formulas."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to the DataFrame."""


def sweep_prices(
    df: DataFrame,
    demand_model: Demand,
    whole_units: bool = True,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Explode each row into one row per `step` and predict demand at the increased `web_price`.

    Adds the raw `prediction`, `predicted_sales` (rounded down by default) and `profit`, using
    `base_price` as the unit cost. Rows are exploded within each partition, with no join or shuffle.

    Args:
        thresholds: Ascending split thresholds, if demand is piecewise constant in price, as with a
            forest. Demand changes only when the price exceeds a threshold, so steps between two
            consecutive thresholds share one prediction.
    """
    if thresholds is None:
        exploded_df = df.withColumn("step", explode(_all_steps()))
        predictions = demand_model.predict(
            exploded_df.withColumn("web_price", _price_at_step(col("step")))
        )
    else:
        predictions = _predict_by_band(df, demand_model, thresholds)
    units = floor("prediction") if whole_units else col("prediction")
    # Adding 0.0 normalises the -0.0 produced by zero units at a negative margin.
    profit = units * (col("web_price") - col("base_price")) + 0.0
    return predictions.withColumns({"predicted_sales": units, "profit": profit})


def select_best_step(sweep: DataFrame, key: str) -> DataFrame:
    """Select each key's lowest-step row with profit within `MONEY_TOLERANCE` of the maximum."""
    window = Window.partitionBy(key)
    is_best = F.max("profit").over(window) - col("profit") <= MONEY_TOLERANCE
    best_steps = sweep.withColumn("is_best", is_best).filter("is_best")
    ranked_df = best_steps.withColumn(
        "place", row_number().over(window.orderBy("step"))
    )
    return ranked_df.filter(col("place") == 1).select(sweep.columns)


def _all_steps() -> Column:
    return sequence(lit(0), lit(LAST_STEP))


def _price_at_step(step: Column, price_col: str = "web_price") -> Column:
    return col(price_col) * (1 + step / 100)


def _predict_by_band(
    df: DataFrame, demand_model: Demand, thresholds: Sequence[float]
) -> DataFrame:
    """Predict once per price band, at its first step, then explode to all steps in the band."""
    bands = expr(f"transform(_prices, price -> {_band_search_sql(thresholds)})")
    band_start = array_position("_bands", col("_band")) - 1
    band_end = LAST_STEP + 1 - array_position(reverse("_bands"), col("_band"))
    bands_df = (
        df.withColumn(
            "_prices", transform(_all_steps(), lambda step: _price_at_step(step))
        )
        .withColumns({"_bands": bands, "_current_price": col("web_price")})
        .withColumn("_band", explode(array_distinct("_bands")))
        .withColumns(
            {"step": band_start.cast("int"), "_last_step": band_end.cast("int")}
        )
        .withColumn("web_price", _price_at_step(col("step")))
        .drop("_prices", "_bands", "_band")
    )
    return (
        demand_model.predict(bands_df)
        .withColumn("step", explode(sequence("step", "_last_step")))
        .withColumn("web_price", _price_at_step(col("step"), "_current_price"))
        .drop("_current_price", "_last_step")
    )


def _band_search_sql(thresholds: Sequence[float], offset: int = 0) -> str:
    """Build a SQL binary search that counts the thresholds below `price` (0 for a null price)."""
    if not thresholds:
        return str(offset)
    middle = len(thresholds) // 2
    upper_sql = _band_search_sql(thresholds[middle + 1 :], offset + middle + 1)
    lower_sql = _band_search_sql(thresholds[:middle], offset)
    return f"if(price > double('{thresholds[middle]}'), {upper_sql}, {lower_sql})"
