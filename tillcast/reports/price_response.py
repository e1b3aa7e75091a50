"""Model-free reports on how sales respond to price and discount changes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.features.prices import (
    filter_price_changes,
    get_price_records,
    price_spans,
)
from tillcast.features.sales import sum_units_by_item_day, sale_events
from tillcast.functions.dates import (
    DAY_MICROS,
    HOUR_MICROS,
    epoch_micros,
    floor_to,
    within_days,
)
from tillcast.functions.prices import is_same_price
from tillcast.operators.adjacent import with_previous
from tillcast.operators.running import running_totals
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS, Snapshots
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table

BAND_WIDTH = 10


def price_change_response(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    window_days: int = 7,
) -> DataFrame:
    """Compare an item's units sold in the `window_days` before and after each web price change.

    Both windows must fall within the observation period. `arc_elasticity` is the change in units
    divided by the change in price, each relative to its midpoint.
    """
    sources = open_sources(spark, source)
    snapshots = Snapshots.last_days(run_day, days)
    window = timedelta(window_days)
    old, new = col("old_price"), col("new_price")
    price_history = filter_price_changes(get_price_records(sources["item_history"]))
    changes = as_table(
        with_previous(price_history, "item_id", "moment", "old_price", col("web_price"))
        .filter(
            within_days(
                col("moment"), snapshots.first + window, snapshots.last - window, True
            )
        )
        .selectExpr(
            "item_id", "moment AS changed_at", "old_price", "web_price AS new_price"
        )
        .filter((old > 0) & (new > 0) & ~is_same_price(old, new))
    )
    sales = sale_events(sources["order_event"]).filter(
        within_days(col("event_time"), snapshots.first, snapshots.last)
    )
    before = col("units_before")
    after = col("units_after")
    elasticity = try_divide(after - before, after + before) / (
        (new - old) / (new + old)
    )
    return _with_units_before_and_after(
        changes, sales, window_days * DAY_MICROS
    ).withColumn("arc_elasticity", when((before >= 0) & (after >= 0), elasticity))


def discount_band_demand(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute daily demand per product type and discount band.

    Each item-day is bucketed by its discount at midnight, rounded up to a multiple of 10%.
    Day counts come from the length of each discount span, without exploding it into daily rows.
    """
    sources = open_sources(spark, source)
    snapshots = Snapshots.last_days(run_day, days)
    clamped = least(greatest("discount", lit(0.0)), lit(100.0))
    spans = (
        price_spans(
            sources["item_history"], snapshots.first, snapshots.last, ["discount"]
        )
        .join(sources["catalog_item"].select("item_id", "type_id"), "item_id")
        .withColumn(
            "discount_band", (ceil(clamped / BAND_WIDTH) * BAND_WIDTH).cast("int")
        )
    )
    daily_units = sum_units_by_item_day(
        sources["order_event"], snapshots.first, snapshots.last
    )
    join_condition = (col("sold_item_id") == col("item_id")) & col(
        "snapshot_date"
    ).between(col("first_date"), col("last_date"))
    return (
        spans.join(
            daily_units.withColumnRenamed("item_id", "sold_item_id"),
            join_condition,
            "left",
        )
        .groupBy(spans.columns)
        .agg(
            count_if(col("units") > 0).alias("selling_days"),
            F.sum("units").alias("units"),
        )
        .groupBy("type_id", "discount_band")
        .agg(
            F.sum(datediff("last_date", "first_date") + 1).alias("item_days"),
            F.sum("selling_days").alias("selling_days"),
            zeroifnull(F.sum("units")).alias("units"),
        )
        .withColumn("units_per_item_day", col("units") / col("item_days"))
    )


def _with_units_before_and_after(
    changes: DataFrame, sales: DataFrame, window_micros: int
) -> DataFrame:
    """Add the units sold in the `window_micros` before each change and starting at each change.

    Reads the item's running total of units at the three window boundaries, which avoids a range
    join between changes and sales.
    """
    sides = [-1, 0, 1]
    boundaries = (
        changes.withColumn("side", explode(lit(sides)))
        .withColumn("at", epoch_micros(col("changed_at")) + col("side") * window_micros)
        .withColumn("units", lit(0))
    )
    units_sold = sales.groupBy(
        "item_id", epoch_micros(col("event_time")).alias("at")
    ).agg(F.sum("qty").alias("units"))
    timeline = boundaries.unionByName(units_sold, allowMissingColumns=True).withColumn(
        "is_sale", col("side").isNull()
    )
    hour = floor_to(col("at"), HOUR_MICROS)
    start, middle, end = (
        F.max(when(col("side") == side, col("units_before"))) for side in sides
    )
    return (
        running_totals(
            as_table(timeline), ["item_id"], ["at", "is_sale"], ["units"], block=hour
        )
        .filter(~col("is_sale"))
        .groupBy(changes.columns)
        .agg(
            (middle - start).alias("units_before"), (end - middle).alias("units_after")
        )
    )
