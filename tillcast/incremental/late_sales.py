"""Sales feature table that merges late-arriving order events without a full rebuild."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when
from pyspark.sql.types import StructType

from tillcast.features.catalog import sellable_items
from tillcast.features.registry import FEATURE_SCHEMA
from tillcast.features.sales import SALES_COLUMNS, sale_events, build_sales_features
from tillcast.functions.dates import timestamp_literal, within_days
from tillcast.operators.changes import compute_fingerprints
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS, Snapshots
from tillcast.sources.tables import Source, open_sources
from tillcast.storage import files
from tillcast.storage.partitioned import UpsertTable
from tillcast.storage.workspace import resolve_output_folder

_KEY = ["snapshot_date", "sku"]


class SalesFeatureTable:
    """The five sales aggregates per date and SKU, with the ID of the load that last changed each row.

    A fingerprint of each day's sales is stored with the aggregates. A load recomputes only the
    snapshot dates affected by a changed day. Change detection does not rely on load timestamps.
    """

    def __init__(self, path: str, items: DataFrame, snapshots: Snapshots) -> None:
        self.items = items
        self.snapshots = snapshots
        schema = StructType([FEATURE_SCHEMA[name] for name in (*_KEY, *SALES_COLUMNS)])
        schema.add("changed_by", "long").add("change", "string")
        self.table = UpsertTable(items.sparkSession, path, schema, "snapshot_date")
        window_config = repr(snapshots)
        if (
            files.get_or_create_json(
                items.sparkSession, f"{path}/_windows.json", lambda: window_config
            )
            != window_config
        ):
            raise ValueError(f"{path} holds sums for other dates or another span")

    def is_built(self) -> bool:
        return bool(self.table.merged_loads())

    def merge(self, orders: DataFrame) -> None:
        """Update the aggregates from the full set of order events. No-op if there are no new events."""
        load_ids = self.table.merged_loads()
        lookback_days = self.snapshots.reach
        event_time = col("event_time")
        start_date = self.snapshots.first - timedelta(lookback_days)
        sales = sale_events(orders).filter(
            within_days(event_time, start_date, self.snapshots.last, closed=True)
        )
        fingerprints = dict(
            compute_fingerprints(
                sales, event_time.cast("date").cast("string")
            ).collect()
        )
        stored_fingerprints = self.table.details_of(load_ids[-1]) if load_ids else {}
        changed_days = [
            date.fromisoformat(day)
            for day in fingerprints
            if fingerprints[day] != stored_fingerprints.get(day)
        ]
        stale_offsets = [
            offset
            for offset in self.snapshots.offsets
            if any(
                -1 <= (self.snapshots.date_at(offset) - day).days <= lookback_days
                for day in changed_days
            )
        ]
        if stale_offsets or not load_ids:
            snapshots = self.snapshots.with_offsets(
                stale_offsets or self.snapshots.offsets
            )
            features = build_sales_features(orders, self.items, snapshots)
            self.table.merge(
                len(load_ids),
                features,
                partial(_mark_changes, load_id=len(load_ids)),
                fingerprints,
            )

    def read(self) -> DataFrame:
        """Return all rows with the `merge_action` of the latest load, excluding the initial build."""
        latest_load = self.table.merged_loads()[1:][-1:]
        action = when(col("changed_by").isin(latest_load), col("change")).otherwise(
            "unchanged"
        )
        return self.table.read().select(
            *_KEY, *SALES_COLUMNS, action.alias("merge_action")
        )


def late_sales_merge(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
    built_days_ago: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Merge late-arriving order events into the sales feature table and flag the changed rows.

    A new table is first built from the events loaded up to midnight `built_days_ago` days before
    the run day. All later arrivals are then merged in, regardless of their event time.
    """
    sources = open_sources(spark, source)
    path = f"{resolve_output_folder(spark, output)}/{run_day}sales_features"
    table = SalesFeatureTable(
        path, sellable_items(sources), Snapshots(run_day, offsets, span)
    )
    orders = sources["order_event"]
    built_at = timestamp_literal(run_day - timedelta(built_days_ago))
    if not table.is_built():
        table.merge(orders.filter(col("loaded_at") <= built_at))
    table.merge(orders)
    return table.read()


def _mark_changes(stored: DataFrame, sums: DataFrame, load_id: int) -> DataFrame:
    previous_df = stored.select(
        *_KEY, "changed_by", "change", array(*SALES_COLUMNS).alias("sums")
    )
    change_type = when(col("sums").isNull(), "inserted").when(
        col("sums") != array(*SALES_COLUMNS), "updated"
    )
    audit_columns = {
        "changed_by": when(change_type.isNull(), col("changed_by")).otherwise(load_id),
        "change": coalesce(change_type, "change"),
    }
    return sums.join(previous_df, _KEY, "left").withColumns(audit_columns)
