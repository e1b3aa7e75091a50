"""Expected schemas and schema validation for the raw source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "catalog_item": _build_schema(
        item_id=_ID,
        sku=_ID,
        brand_id=_ID,
        type_id=_ID,
        enabled_for_sale=_INT,
        free_qty=_INT,
        width_cm=_DOUBLE,
        height_cm=_DOUBLE,
        depth_cm=_DOUBLE,
        weight_kg=_DOUBLE,
        volume_liter=_DOUBLE,
    ),
    "brand": _build_schema(brand_id=_ID, brand_name=_TEXT),
    "item_type": _build_schema(type_id=_ID, type_name=_TEXT, parent_type_id=_ID),
    "scoring_sku": _build_schema(sku=_ID),
    "nav_category": _build_schema(sku=_ID, nav_category_id=_ID),
    "item_history": _build_schema(
        history_id=_ID,
        item_id=_ID,
        moment=_TIME,
        special_price=_DOUBLE,
        discount_on_special_price=_INT,
        item_discount=_DOUBLE,
        virtual_discount=_DOUBLE,
        price=_DOUBLE,
        base_price=_DOUBLE,
    ),
    "order_event": _build_schema(
        event_id=_ID,
        item_id=_ID,
        action_code=_ID,
        event_time=_TIME,
        qty=_INT,
        loaded_at=_TIME,
    ),
    "competitor_price": _build_schema(item_id=_ID, price=_DOUBLE, price_time=_TIME),
    "click_event": _build_schema(
        action_object=_TEXT,
        page_view_id=_ID,
        action_type=_TEXT,
        event_date=_DATE,
        event_time=_TIME,
    ),
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
