"""Streaming job that matches sales to preceding add-to-cart events."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tillcast.features.catalog import get_item_skus
from tillcast.features.clicks import filter_sku_clicks
from tillcast.features.sales import sale_events
from tillcast.functions.dates import HOUR_MICROS, epoch_micros, floor_to
from tillcast.functions.tracker import is_add_to_cart
from tillcast.operators.skew import Lanes, salted_join, hash_repartition
from tillcast.session import map_concurrently
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.layered import LayeredTable
from tillcast.storage.partitioned import AppendOnlyTable
from tillcast.storage.workspace import cached, resolve_output_folder
from tillcast.streaming.feeds import REPLAY_BATCHES, LiveTable, replay

_SALE_KEYS = ["event_id", "sku", "sale_time"]
_SKU_HOUR_KEYS = ["sku", "hour"]


class LiveCartMatches(LiveTable):
    """Sales matched to their SKU's add-to-cart events in the preceding hour, in any arrival order.

    Both inputs are stored by date and hour bucket. Each micro-batch reads the affected hours and
    writes matches for its own sales and for existing sales that match its cart events. Match
    values never decrease, so versions are merged by taking the maximum.
    """

    def __init__(self, sources: Sources, output: str) -> None:
        super().__init__(f"{output}/live_cart_matches")
        spark = sources.spark
        sale_ddl = "event_id bigint, sku bigint, sale_time timestamp_ntz"
        cart_ddl = "sku bigint, cart_time timestamp_ntz, additions bigint"
        bucket_ddl = "hour bigint, sale_date date"
        self.skus = get_item_skus(sources)
        self.sales = AppendOnlyTable(
            spark, f"{self.folder}/sales", f"{sale_ddl}, {bucket_ddl}", "sale_date"
        )
        self.carts = AppendOnlyTable(
            spark, f"{self.folder}/carts", f"{cart_ddl}, {bucket_ddl}", "sale_date"
        )
        schema = f"{sale_ddl}, cart_count bigint, last_cart_time timestamp_ntz"
        self.matches = LayeredTable(
            spark, f"{self.folder}/matches", schema, _merge_matches
        )

    @staticmethod
    def feed_of(orders: DataFrame, clicks: DataFrame) -> DataFrame:
        """Union sales and cart events so a single checkpoint tracks the offsets of both streams."""
        purchases = sale_events(orders).filter(
            (col("qty") > 0) & col("event_time").isNotNull()
        )
        is_cart = is_add_to_cart(col("action_type")) & col("event_time").isNotNull()
        carts = filter_sku_clicks(clicks.filter(is_cart)).selectExpr(
            "sku", "event_time AS cart_time"
        )
        sales = purchases.selectExpr("event_id", "item_id", "event_time AS sale_time")
        return sales.unionByName(carts, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            sale_events = cached_batch.select(
                "event_id", "item_id", "sale_time"
            ).dropna()
            sales = salted_join(sale_events, self.skus, ["item_id"]).select(_SALE_KEYS)
            cart_events = cached_batch.filter(col("cart_time").isNotNull())
            carts = cart_events.groupBy("sku", "cart_time").agg(
                count("*").alias("additions")
            )
            self.sales.append(batch_id, _with_hour_bucket(sales, "sale_time"))
            self.carts.append(batch_id, _bucket_carts_by_hour(carts))
            affected = _with_hour_bucket(sale_events, "sale_time").unionByName(
                _bucket_carts_by_hour(cart_events), allowMissingColumns=True
            )
            dates, hours = affected.agg(
                collect_set("sale_date"), collect_set("hour")
            ).first()
        sales, carts = (
            table.read(dates).filter(col("hour").isin(hours))
            for table in (self.sales, self.carts)
        )
        self.matches.merge(
            batch_id, match_carts(sales, carts, col("load_id") == batch_id)
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def match_carts(
    sales: DataFrame, carts: DataFrame, is_new: Column | bool = True
) -> DataFrame:
    """Compute `cart_count` and `last_cart_time` for each distinct sale without a range join.

    Each cart event belongs to its own `hour` bucket and the next. In both, it increments its SKU's
    running count at event time and decrements it once it is over an hour old, so each bucket can
    be aggregated independently.

    Args:
        is_new: Flags new rows in both inputs. A sale is returned only if it or one of its matching
            cart events is new.
    """
    new_flag = lit(is_new).alias("is_new")
    sale_rows = sales.select(
        *_SKU_HOUR_KEYS, col("sale_time").alias("time"), "event_id", new_flag
    )
    cart_rows = carts.select(
        *_SKU_HOUR_KEYS, col("cart_time").alias("time"), "additions", new_flag
    )
    lanes = Lanes.between(sale_rows, cart_rows, _SKU_HOUR_KEYS)
    salted = lanes.deal(sale_rows).unionByName(
        lanes.copy(cart_rows), allowMissingColumns=True
    )
    is_cart = col("event_id").isNull()
    sign = col("sign")
    # Explode cart events into +1 and -1 rows after repartitioning to reduce shuffle volume.
    timeline = hash_repartition(salted, *_SKU_HOUR_KEYS, "_lane").withColumn(
        "sign", explode(when(is_cart, lit([1, -1])).otherwise(lit([0])))
    )
    effective_time = epoch_micros(col("time")) + when(
        sign < 0, HOUR_MICROS + 1
    ).otherwise(0)
    window = Window.partitionBy(*_SKU_HOUR_KEYS, "_lane").orderBy("at")
    delta = sign * col("additions")
    cart_count = zeroifnull(F.sum(delta).over(window))
    new_cart_count = F.sum(when(col("is_new"), delta)).over(window)
    last_cart_time = when(
        cart_count > 0, F.max(when(is_cart, col("time"))).over(window)
    )
    matched = timeline.withColumn("at", effective_time).select(
        "event_id",
        "sku",
        col("time").alias("sale_time"),
        cart_count.alias("cart_count"),
        last_cart_time.alias("last_cart_time"),
        (col("is_new") | (new_cart_count > 0)).alias("has_changed"),
    )
    return matched.filter(~is_cart & col("has_changed")).drop("has_changed").distinct()


def _bucket_carts_by_hour(carts: DataFrame) -> DataFrame:
    cart_time = col("cart_time")
    bucket_time = explode(array(cart_time, cart_time + expr("INTERVAL 1 HOUR")))
    return _with_hour_bucket(carts.withColumn("reached", bucket_time), "reached").drop(
        "reached"
    )


def _with_hour_bucket(df: DataFrame, time_column: str) -> DataFrame:
    hour = floor_to(epoch_micros(col(time_column)), HOUR_MICROS)
    return df.withColumns({"hour": hour, "sale_date": col(time_column).cast("date")})


def _merge_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(_SALE_KEYS).agg(
        *(F.max(name).alias(name) for name in ("cart_count", "last_cart_time"))
    )


def stream_cart_to_sale(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream orders and clicks into a table of sales matched to add-to-cart events.

    Each sale gets the count and latest timestamp of its SKU's add-to-cart events in the preceding
    hour, with both bounds inclusive. Sales with no matching events are retained.
    """
    sources = open_sources(spark, source)
    table = LiveCartMatches(sources, resolve_output_folder(spark, output))
    replay_table = partial(
        replay, sources, folder=table.folder, batches=batches, by_arrival=False
    )
    orders, clicks = map_concurrently(
        spark, replay_table, ["order_event", "click_event"]
    )
    return table.catch_up(table.feed_of(orders, clicks))
