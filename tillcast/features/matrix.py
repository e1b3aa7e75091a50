"""The wide feature table: the selected features, left-joined to every SKU on every date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, lit

from tillcast.features.catalog import get_base_items
from tillcast.features.registry import (
    FEATURE_NAMES,
    MULTI_VALUED_FEATURES,
    WAREHOUSE_FEATURES,
    WEEKDAY,
    FeatureFamily,
    Feature,
    FeatureScope,
    build_families,
    get_feature_columns,
    select_features,
    with_weekday,
)
from tillcast.operators.daily_grid import (
    collect_date_map,
    explode_spans,
    fill_span_gaps,
)
from tillcast.operators.skew import HotKeySalter, hash_repartition
from tillcast.session import map_concurrently
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS, YESTERDAY, Snapshots
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.workspace import as_table

# Items per salt bucket. A SKU has (prices x sizes) rows per date, so SKUs with many items cause skew.
ITEMS_PER_LANE = 100


def build_feature_scope(
    sources: Sources, snapshots: Snapshots, base: str = "training"
) -> FeatureScope:
    """Build a scope with the base items materialized once, as every feature family joins to them."""
    return FeatureScope(sources, as_table(get_base_items(sources, base)), snapshots)


class FeatureAssembler:
    """Joins features for many dates in one plan that scans each event table once.

    A feature is null for SKUs it has no row for. No family contains duplicates, so neither does the
    result. Joins run per SKU and price span, with daily features held in maps keyed by date. Spans
    are exploded last, so the resulting daily rows are never joined, sorted or shuffled. SKUs with
    many items are salted into several buckets by price and size; all other SKUs use one bucket.

    Args:
        reused: Materialize the multi-valued features. Use when `rows` is called more than once.
        days_reused: Materialize the daily features. Use when the same dates are requested again.
    """

    def __init__(
        self,
        scope: FeatureScope,
        features: Sequence[str],
        reused: bool = False,
        days_reused: bool = False,
    ) -> None:
        self.scope = scope
        self.features = select_features(features)
        variant_dfs = {
            feature.name: feature.family(scope, feature.columns)
            for feature in self.features
            if feature.name in MULTI_VALUED_FEATURES
        }
        if "prices" in variant_dfs:
            variant_dfs["prices"] = fill_span_gaps(
                scope.skus, variant_dfs["prices"], scope.snapshots
            )
        if reused:
            materialized_dfs = map_concurrently(
                scope.sources.spark, as_table, variant_dfs.values()
            )
            variant_dfs = dict(zip(variant_dfs, materialized_dfs, strict=True))
        self._variants = variant_dfs
        self._stored_calendars = {}
        if days_reused:
            date_map_dfs = self._calendars(scope, self.features)
            materialized_dfs = map_concurrently(
                scope.sources.spark, as_table, date_map_dfs.values()
            )
            self._stored_calendars = dict(
                zip(date_map_dfs, materialized_dfs, strict=True)
            )
        item_counts_df = scope.items.groupBy("sku").count()
        self._lanes = HotKeySalter(item_counts_df, "sku", col("count") / ITEMS_PER_LANE)

    def rows(
        self, snapshots: Snapshots | None = None, only: Sequence[str] = FEATURE_NAMES
    ) -> DataFrame:
        """Build the feature rows, optionally for a subset of the scope's dates and features."""
        scope = replace(self.scope, snapshots=snapshots or self.scope.snapshots)
        selected_features = [
            feature for feature in self.features if feature.name in only
        ]
        variant_dfs = {name: df for name, df in self._variants.items() if name in only}
        salter = self._lanes
        join_keys = self._lanes.partitioning
        # Both sides cover every SKU and date. A disabled feature falls back to the SKU list.
        # Materialize it, or Spark would drop `hash_repartition` as redundant and coalesce the tasks.
        prices_df = variant_dfs.pop("prices", scope.skus)
        sizes_df = (
            variant_dfs.pop("sizes") if "sizes" in variant_dfs else as_table(scope.skus)
        )
        date_map_dfs, daily_columns = [], {}
        for index, date_map_df in enumerate(
            self._calendars(scope, selected_features).values()
        ):
            map_column = f"_calendar_{index}"
            date_map_dfs.append(date_map_df.withColumnRenamed("calendar", map_column))
            for name in date_map_df.schema["calendar"].dataType.valueType.names:
                daily_columns[name] = expr(f"{map_column}[snapshot_date].{name}")
        spans_df = hash_repartition(salter.tile(sizes_df, across=False), *join_keys)
        # Spark underestimates the size of map columns, so force a sort-merge join to avoid a broadcast.
        for feature_df in (*date_map_dfs, *variant_dfs.values()):
            spans_df = spans_df.join(
                salter.copy(feature_df).hint("merge"), join_keys, "left"
            )
        spans_df = spans_df.join(
            hash_repartition(salter.tile(prices_df, across=True), *join_keys).hint(
                "merge"
            ),
            join_keys,
        )
        daily_df = explode_spans(spans_df, scope.snapshots).withColumns(daily_columns)
        return with_weekday(daily_df, scope.snapshots).select(
            "snapshot_date", "sku", *get_feature_columns(selected_features)
        )

    def _calendars(
        self, scope: FeatureScope, features: Sequence[Feature]
    ) -> dict[FeatureFamily, DataFrame]:
        """Return a DataFrame per daily feature family, with a date-keyed `calendar` map per SKU."""
        daily_features = [
            f
            for f in features
            if f is not WEEKDAY and f.name not in MULTI_VALUED_FEATURES
        ]
        if self._stored_calendars:
            return {
                feature.family: self._stored_calendars[feature.family]
                for feature in daily_features
            }
        families = build_families(scope, daily_features).items()
        return {
            family: collect_date_map(df, "sku", "calendar") for family, df in families
        }


def build_feature_matrix(
    spark: SparkSession,
    source: Source,
    snapshots: Snapshots,
    features: Sequence[str] = FEATURE_NAMES,
    base: str = "training",
) -> DataFrame:
    """Build the feature table for the given dates, features and SKU base ('training' or 'scoring')."""
    return FeatureAssembler(
        build_feature_scope(open_sources(spark, source), snapshots, base), features
    ).rows()


def selected_feature_matrix(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = ("sales", "prices", "sizes"),
    run_day: date = DEFAULT_RUN_DAY,
    offset: int = 3,
    span: int = 1,
) -> DataFrame:
    """Build the feature table for one past day using only the selected features.

    Columns are in standard order. A disabled feature adds no rows and reads no table.
    """
    snapshots = Snapshots(run_day, [offset], span)
    return build_feature_matrix(spark, source, snapshots, features).drop(
        "snapshot_date"
    )


def warehouse_feature_matrix(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offset: int = YESTERDAY,
    span: int = 1,
) -> DataFrame:
    """Build one day's sales, price, size, competitor and category features for each sellable SKU.

    A SKU with several prices, sizes or category sizes has one row for each combination.
    """
    features = [feature.name for feature in WAREHOUSE_FEATURES]
    return selected_feature_matrix(
        spark, source, features=features, run_day=run_day, offset=offset, span=span
    )


def scoring_feature_matrix(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    span: int = 1,
    base: str = "scoring",
) -> DataFrame:
    """Build all of yesterday's features for the SKUs to reprice, even unsellable or unknown ones.

    `base='training'` returns the same table for the sellable SKUs instead.
    """
    snapshots = Snapshots(run_day, [YESTERDAY], span)
    return build_feature_matrix(spark, source, snapshots, base=base).drop(
        "snapshot_date"
    )


def calendar_feature_matrix(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Build all features for past dates using calendar days, so that they are additive over time.

    Unlike in the standard table, a sale or quote at midnight counts once, and `day_of_week` is
    derived from each snapshot date, so that a model can learn from it.
    """
    snapshots = Snapshots(run_day, offsets, span, closed_days=False, own_weekday=True)
    return build_feature_matrix(spark, source, snapshots)


def sku_fanout_audit(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offset: int = YESTERDAY,
) -> DataFrame:
    """Report which SKUs fan out to multiple feature rows, gaining extra training weight, and why.

    Row counts are the product of the variant counts; the feature matrix itself is never built.
    """
    scope = build_feature_scope(
        open_sources(spark, source), Snapshots(run_day, [offset])
    )
    family_dfs = build_families(scope, select_features(MULTI_VALUED_FEATURES)).values()
    audit_df = scope.items.groupBy("sku").agg(count("*").alias("item_count"))
    matrix_rows = lit(1)
    for name, family_df in zip(("price", "size", "peer"), family_dfs, strict=True):
        variant_counts_df = family_df.groupBy("sku").agg(
            count("*").alias(f"{name}_variants")
        )
        audit_df = audit_df.join(variant_counts_df, "sku", "left").fillna(
            {f"{name}_variants": 0}
        )
        matrix_rows *= greatest(f"{name}_variants", lit(1))
    return audit_df.withColumn("matrix_rows", matrix_rows).filter(
        col("matrix_rows") > 1
    )
