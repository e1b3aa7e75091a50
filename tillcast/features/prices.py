"""Point-in-time prices and discounts, derived from the price history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillcast.features.catalog import sellable_items
from tillcast.functions.dates import DAY_MICROS, epoch_micros, timestamp_literal
from tillcast.functions.prices import (
    PRICE_COLUMNS,
    effective_discount,
    is_same_price,
    web_price,
)
from tillcast.operators.adjacent import with_next, with_previous
from tillcast.operators.asof import asof_join, build_daily_spans, get_latest_per_key
from tillcast.operators.daily_grid import explode_spans, trim_span_overlaps
from tillcast.operators.skew import hash_repartition
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS, Snapshots
from tillcast.sources.tables import Source, open_sources

# If two records share a timestamp, the one saved later is a correction and takes precedence.
PRICE_RECORD_ORDER = ("moment", "history_id")


def get_price_records(
    history: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return each record's ID, item and timestamp with the requested discount and price columns."""
    derived_columns = {
        "discount": effective_discount(),
        "web_price": web_price(),
        "start_price": col("price"),
    }
    return history.withColumns(derived_columns).select(
        "history_id", "item_id", "moment", *columns
    )


def filter_price_changes(records_df: DataFrame) -> DataFrame:
    """Keep the records that start a price interval: an item's first, and any that change a price."""
    valid_df = records_df.dropna(subset=["item_id", "moment"])
    latest_df = get_latest_per_key(valid_df, ["item_id", "moment"], ["history_id"])
    lagged_df = with_previous(
        latest_df, "item_id", "moment", "previous", struct(*PRICE_COLUMNS)
    )
    is_unchanged = col("previous").isNotNull()
    for name in PRICE_COLUMNS:
        is_unchanged &= is_same_price(col(name), col(f"previous.{name}"))
    return lagged_df.filter(~is_unchanged).select("item_id", "moment", *PRICE_COLUMNS)


def build_price_intervals(records_df: DataFrame) -> DataFrame:
    """Build contiguous intervals from `valid_from` (inclusive) to `valid_to` (exclusive or null)."""
    intervals_df = with_next(
        filter_price_changes(records_df), "item_id", "moment", "valid_to", col("moment")
    )
    return intervals_df.select(
        "item_id", col("moment").alias("valid_from"), "valid_to", *PRICE_COLUMNS
    )


def price_spans(
    history: DataFrame, first: date, last: date, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return each item's spans (`first_date` to `last_date`) with the same start-of-day record."""
    spans_df = build_daily_spans(
        get_price_records(history, columns), "item_id", PRICE_RECORD_ORDER, first, last
    )
    return spans_df.select("item_id", "first_date", "last_date", *columns)


def get_prices_as_of(
    history: DataFrame, day: date, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return each item's prices at the start of the given day."""
    return price_spans(history, day, day, columns).select("item_id", *columns)


def join_prices_as_of(
    events_df: DataFrame, time_column: str, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the `history_id` and requested prices of each event's item as of the event time."""
    return asof_join(
        events_df,
        get_price_records(history, columns),
        "item_id",
        time_column,
        PRICE_RECORD_ORDER,
    )


def price_features(
    history: DataFrame, items: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Return each SKU's distinct prices, with the date spans in which any of its items had them."""
    spans_df = price_spans(history, snapshots.first, snapshots.last)
    sku_spans_df = spans_df.join(items.select("item_id", "sku"), "item_id").drop(
        "item_id"
    )
    return trim_span_overlaps(sku_spans_df)


def web_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the discount and the price shown on the site for every price record."""
    return get_price_records(
        open_sources(spark, source)["item_history"], ["discount", *PRICE_COLUMNS]
    )


def price_asof(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
) -> DataFrame:
    """Return the cost, web price and list price of each sellable SKU at the start of each day.

    Items that share a SKU produce one row per distinct set of prices. A price missing from the
    effective record stays null; it is not forward-filled from an older record.
    """
    sources = open_sources(spark, source)
    snapshots = Snapshots(run_day, offsets)
    spans_df = price_features(
        sources["item_history"], sellable_items(sources), snapshots
    )
    return explode_spans(spans_df, snapshots).select(
        "snapshot_date", "sku", *PRICE_COLUMNS
    )


def trailing_avg_discount(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 7,
) -> DataFrame:
    """Compute each item's time-weighted average discount over the N-day window before each date.

    `covered_days` is the portion of the window since the item's first price record.
    """
    snapshots = Snapshots(run_day, offsets, span)
    min_lag, max_lag = snapshots.trailing_lags["n"]
    daily_df = _compute_daily_discounts(
        open_sources(spark, source)["item_history"],
        first=snapshots.first - timedelta(max_lag),
        last=snapshots.last - timedelta(min_lag),
    )
    window = (
        Window.partitionBy("item_id")
        .orderBy("day")
        .rowsBetween(1 - span, Window.currentRow)
    )
    covered_micros = F.sum("covered").over(window)
    return daily_df.select(
        date_add("day", min_lag).alias("snapshot_date"),
        "item_id",
        (covered_micros / DAY_MICROS).alias("covered_days"),
        (F.sum("weighted").over(window) / covered_micros).alias("avg_discount_n"),
    ).filter(snapshots.contains(col("snapshot_date")))


def _compute_daily_discounts(history: DataFrame, first: date, last: date) -> DataFrame:
    """Compute microseconds `covered` by a record and the time-weighted discount sum per item and day."""
    item_window = Window.partitionBy("item_id").orderBy("changed_on")
    end_date = coalesce(date_sub(lead("changed_on").over(item_window), 1), lit(last))
    daily_df = (
        hash_repartition(_aggregate_discount_changes(history, first, last), "item_id")
        .withColumns(
            {"opening": lag("closing").over(item_window), "holds_until": end_date}
        )
        .withColumn("day", explode(sequence("changed_on", "holds_until")))
    )
    is_unchanged = col("day") > col("changed_on")
    micros_before_change = col("first_change")
    uncovered_micros = when(is_unchanged | col("opening").isNotNull(), 0).otherwise(
        micros_before_change
    )
    weighted_sum = when(is_unchanged, col("closing") * DAY_MICROS).otherwise(
        zeroifnull("opening") * micros_before_change + col("weighted_after")
    )
    return daily_df.select(
        "item_id",
        "day",
        (DAY_MICROS - uncovered_micros).alias("covered"),
        weighted_sum.alias("weighted"),
    )


def _aggregate_discount_changes(
    history: DataFrame, first: date, last: date
) -> DataFrame:
    """Aggregate price records per item and change date, clamping earlier timestamps to `first`."""
    records_df = (
        get_price_records(history, ["discount"])
        .filter(
            col("item_id").isNotNull()
            & (col("moment") < timestamp_literal(last + timedelta(1)))
        )
        .withColumn("since", greatest("moment", timestamp_literal(first)))
    )
    latest_df = get_latest_per_key(
        records_df, ["item_id", "since"], PRICE_RECORD_ORDER
    ).select(
        "item_id",
        "discount",
        col("since").cast("date").alias("changed_on"),
        pmod(epoch_micros(col("since")), lit(DAY_MICROS)).alias("clock"),
    )
    intraday_window = Window.partitionBy("item_id", "changed_on").orderBy("clock")
    duration_micros = coalesce(
        lead("clock").over(intraday_window), lit(DAY_MICROS)
    ) - col("clock")
    return (
        latest_df.withColumn("held", duration_micros)
        .groupBy("item_id", "changed_on")
        .agg(
            F.min("clock").alias("first_change"),
            F.sum(col("discount") * col("held")).alias("weighted_after"),
            max_by("discount", "clock").alias("closing"),
        )
    )
