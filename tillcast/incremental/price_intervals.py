"""Incrementally maintain item price intervals, handling changes, corrections and backdated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillcast.features.prices import build_price_intervals, get_price_records
from tillcast.operators.skew import salted_join
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.layered import LayeredTable
from tillcast.storage.workspace import as_table, resolve_output_folder

_PRICE_SCHEMA = "base_price double, web_price double, start_price double"


class PriceIntervalTable:
    """Persisted price intervals and the log of price records they are derived from.

    The log is needed because a redundant record can become a price change once a backdated
    record is inserted before it. Each batch recomputes and writes intervals only for its items.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        interval_schema = f"item_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, {_PRICE_SCHEMA}"
        log_schema = (
            f"history_id bigint, item_id bigint, moment timestamp_ntz, {_PRICE_SCHEMA}"
        )
        self.intervals = LayeredTable(
            spark,
            f"{folder}/price_intervals",
            f"{interval_schema}, batch_id bigint",
            _get_latest_intervals,
        )
        self.log = LayeredTable(
            spark, f"{folder}/price_settings", log_schema, lambda df: df
        )

    def merge(self, batch_id: int, history_df: DataFrame) -> None:
        """Merge a batch of price history rows. Previously merged rows have no effect."""
        if self.intervals.has_merged(batch_id):
            return
        price_records_df = get_price_records(history_df).dropna(
            subset=["item_id", "moment"]
        )
        self.log.merge(batch_id, price_records_df)
        affected_items_df = as_table(price_records_df.select("item_id").distinct())
        recomputed_df = build_price_intervals(
            self.log.read().join(affected_items_df, "item_id", "left_semi")
        )
        self.intervals.merge(
            batch_id, recomputed_df.withColumn("batch_id", lit(batch_id))
        )

    def read(self) -> DataFrame:
        return self.intervals.read().drop("batch_id")


def _get_latest_intervals(periods: DataFrame) -> DataFrame:
    """Return each item's intervals from the latest batch that updated the item."""
    item_stats_df = periods.groupBy("item_id").agg(
        F.max("batch_id").alias("newest"), count("*").alias("rows")
    )
    return salted_join(periods, item_stats_df, ["item_id"], size="rows").filter(
        "batch_id = newest"
    )


def price_interval_merge(
    spark: SparkSession, source: Source, *, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Merge new price history into the stored price interval table and return the result.

    Records added since the last merged batch are split into at most `batches` ascending
    `history_id` ranges. Each range's upper bound is used as its batch ID.
    """
    history_df = open_sources(spark, source)["item_history"]
    table = PriceIntervalTable(spark, resolve_output_folder(spark, output))
    if (last_batch_id := table.intervals.last_load()) is not None:
        history_df = history_df.filter(col("history_id") > last_batch_id)
    min_id, max_id = history_df.agg(F.min("history_id"), F.max("history_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, range_size):
            end = min(start + range_size - 1, max_id)
            table.merge(end, history_df.filter(col("history_id").between(start, end)))
    return table.read()
