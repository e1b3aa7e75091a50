"""One narrow table per feature, for use when the joined feature table is too large."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.features.catalog import get_base_items
from tillcast.features.matrix import build_feature_scope
from tillcast.features.registry import (
    FEATURE_NAMES,
    FeatureFamily,
    Feature,
    FeatureScope,
    build_families,
    select_features,
)
from tillcast.operators.daily_grid import SPAN_COLUMNS, explode_spans
from tillcast.session import map_concurrently
from tillcast.snapshots import DEFAULT_RUN_DAY, YESTERDAY, Snapshots
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.results import ResultTables
from tillcast.storage.workspace import materialize


def build_feature_table(
    spark: SparkSession,
    source: Source,
    name: str,
    snapshots: Snapshots,
    base: str = "training",
) -> DataFrame:
    """Build a single feature for the SKUs that have a value. Click features cover any clicked SKU."""
    (feature,) = select_features([name])
    sources = open_sources(spark, source)
    scope = FeatureScope(sources, get_base_items(sources, base), snapshots)
    df = feature.family(scope, feature.columns)
    return _select_feature(
        explode_spans(df, snapshots) if "first_date" in df.columns else df, feature
    )


def feature_tables_export(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = FEATURE_NAMES,
    run_day: date = DEFAULT_RUN_DAY,
    offset: int = YESTERDAY,
    span: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Write one table per feature for one day, overwriting existing tables.

    Returns the written data in long format: one row per distinct non-null value of a column and SKU.
    """
    selected_features = select_features(features)
    if not selected_features:
        raise ValueError("at least one feature is needed")
    scope = build_feature_scope(
        open_sources(spark, source), Snapshots(run_day, [offset], span)
    )
    families = build_families(scope, selected_features)
    tables = ResultTables(spark, output)

    def export_family(family: FeatureFamily) -> list[DataFrame]:
        family_df = materialize(families[family].drop("snapshot_date", *SPAN_COLUMNS))
        family_features = [
            feature for feature in selected_features if feature.family is family
        ]
        return [
            tables.save(_select_feature(family_df, f), "feature", f.name)
            for f in family_features
        ]

    written_dfs = chain.from_iterable(map_concurrently(spark, export_family, families))
    return reduce(DataFrame.unionByName, map(_unpivot_features, written_dfs)).distinct()


def _select_feature(family_df: DataFrame, feature: Feature) -> DataFrame:
    key_columns = [
        name for name in ("snapshot_date", "sku") if name in family_df.columns
    ]
    return family_df.select(*key_columns, *feature.columns).dropna(
        "all", subset=feature.columns
    )


def _unpivot_features(table: DataFrame) -> DataFrame:
    long_df = table.unpivot("sku", None, "feature_name", "feature_value").dropna()
    return long_df.select("feature_name", "sku", col("feature_value").cast("double"))
