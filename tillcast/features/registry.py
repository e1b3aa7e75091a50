"""Registry of feature names, their standard order and their builder functions.

Features that read the same table form a family and are computed in one pass over it.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tillcast.features.catalog import SIZE_COLUMNS, build_size_features
from tillcast.features.categories import build_peer_features
from tillcast.features.clicks import CLICK_COLUMNS, build_click_features
from tillcast.features.competitors import (
    COMPETITOR_PRICE_COLUMNS,
    build_competitor_features,
    aggregate_quotes,
)
from tillcast.features.prices import price_features
from tillcast.features.sales import SALES_COLUMNS, build_sales_features
from tillcast.functions.prices import PRICE_COLUMNS
from tillcast.operators.daily_grid import build_daily_grid
from tillcast.snapshots import YESTERDAY, Snapshots
from tillcast.sources.tables import Sources


@dataclass(frozen=True)
class FeatureScope:
    """Inputs to feature computation: the source tables, base items and snapshot dates."""

    sources: Sources
    items: DataFrame
    snapshots: Snapshots

    @property
    def skus(self) -> DataFrame:
        return self.items.select("sku").distinct()


# Returns at least the requested columns per `sku`. A row applies to its `snapshot_date`, to the span
# from its `first_date` to its `last_date`, or to every date if it has neither.
FeatureFamily = Callable[[FeatureScope, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Feature:
    name: str
    columns: tuple[str, ...]
    data_type: DataType
    family: FeatureFamily


def with_weekday(df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Add `day_of_week`, from Sunday = 1 to Saturday = 7."""
    day = (
        col("snapshot_date")
        if snapshots.own_weekday
        else lit(snapshots.date_at(YESTERDAY))
    )
    return df.withColumn("day_of_week", dayofweek(day))


def _build_sales_family(scope: FeatureScope, columns: Sequence[str]) -> DataFrame:
    return build_sales_features(
        scope.sources["order_event"], scope.items, scope.snapshots, columns
    )


def _prices(scope: FeatureScope, _: Sequence[str]) -> DataFrame:
    return price_features(scope.sources["item_history"], scope.items, scope.snapshots)


def _build_size_family(scope: FeatureScope, _: Sequence[str]) -> DataFrame:
    return build_size_features(scope.items)


def _build_weekday_family(scope: FeatureScope, _: Sequence[str]) -> DataFrame:
    return with_weekday(
        build_daily_grid(scope.skus, [], scope.snapshots), scope.snapshots
    )


def _build_competitor_family(scope: FeatureScope, _: Sequence[str]) -> DataFrame:
    quotes_df = scope.sources["competitor_price"]
    return build_competitor_features(
        aggregate_quotes(quotes_df, scope.items, scope.snapshots)
    )


def _build_peer_family(scope: FeatureScope, _: Sequence[str]) -> DataFrame:
    return build_peer_features(scope.sources["nav_category"], scope.items)


def _build_click_family(scope: FeatureScope, _: Sequence[str]) -> DataFrame:
    return build_click_features(scope.sources["click_event"], scope.snapshots)


_COUNT, _MEASURE = LongType(), DoubleType()

WEEKDAY = Feature("day_of_week", ("day_of_week",), IntegerType(), _build_weekday_family)
WAREHOUSE_FEATURES = (
    *(Feature(name, (name,), _COUNT, _build_sales_family) for name in SALES_COLUMNS),
    Feature("prices", PRICE_COLUMNS, _MEASURE, _prices),
    Feature("sizes", SIZE_COLUMNS, _MEASURE, _build_size_family),
    WEEKDAY,
    Feature("competitor_qty", ("competitor_qty",), _COUNT, _build_competitor_family),
    *(
        Feature(name, (name,), _MEASURE, _build_competitor_family)
        for name in COMPETITOR_PRICE_COLUMNS
    ),
    Feature("peer_qty", ("peer_qty",), _COUNT, _build_peer_family),
)
CLICK_FEATURES = tuple(
    Feature(name, (name,), _COUNT, _build_click_family) for name in CLICK_COLUMNS
)
FEATURES = WAREHOUSE_FEATURES + CLICK_FEATURES

FEATURE_NAMES = tuple(feature.name for feature in FEATURES)
FEATURE_COLUMNS = tuple(column for feature in FEATURES for column in feature.columns)
FEATURE_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("sku", LongType()),
        *(
            StructField(column, feature.data_type)
            for feature in FEATURES
            for column in feature.columns
        ),
    ]
)

TARGET = "sales"
INPUT_COLUMNS = tuple(column for column in FEATURE_COLUMNS if column != TARGET)

# These features can have multiple values per SKU and date, which fans out to multiple rows.
MULTI_VALUED_FEATURES = ("prices", "sizes", "peer_qty")
VARIANT_COLUMNS = (*PRICE_COLUMNS, *SIZE_COLUMNS, "peer_qty")


def select_features(names: Iterable[str]) -> list[Feature]:
    """Return the named features in standard order. Raise `ValueError` for unknown names."""
    requested = set(names)
    if unknown := sorted(requested.difference(FEATURE_NAMES)):
        raise ValueError(
            f"unknown features {unknown}; choose from {', '.join(FEATURE_NAMES)}"
        )
    return [feature for feature in FEATURES if feature.name in requested]


def get_feature_columns(features: Iterable[Feature]) -> list[str]:
    return [column for feature in features for column in feature.columns]


def get_input_columns(df: DataFrame) -> list[str]:
    """Return the model input columns present in `df`, in standard order."""
    return [name for name in INPUT_COLUMNS if name in df.columns]


def build_families(
    scope: FeatureScope, features: Sequence[Feature]
) -> dict[FeatureFamily, DataFrame]:
    """Build one DataFrame for each family that the features belong to."""
    return {
        family: family(
            scope, get_feature_columns(f for f in features if f.family is family)
        )
        for family in dict.fromkeys(feature.family for feature in features)
    }


@dataclass(frozen=True)
class Recipe:
    """Feature build options. Rows from different configs must never be mixed in a table or model.

    Attributes:
        features: The enabled features. Always includes the target.
        span: N, the length in days of the shortest trailing window.
        calendar_days: Whether an event at midnight counts only toward the day that starts then.
        own_weekday: Whether `day_of_week` is derived from each snapshot date instead of yesterday.
    """

    features: Sequence[str] = FEATURE_NAMES
    span: int = 1
    calendar_days: bool = False
    own_weekday: bool = False

    def __post_init__(self) -> None:
        names = tuple(
            feature.name for feature in select_features([TARGET, *self.features])
        )
        object.__setattr__(self, "features", names)

    @property
    def schema(self) -> StructType:
        columns = [
            "snapshot_date",
            "sku",
            *get_feature_columns(select_features(self.features)),
        ]
        return StructType([FEATURE_SCHEMA[name] for name in columns])

    def snapshots(self, run_day: date, offsets: Sequence[int]) -> Snapshots:
        return Snapshots(
            run_day, offsets, self.span, not self.calendar_days, self.own_weekday
        )
